"""Customer segmentation by drink category mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import ratio, total
from marginflow.operators.columns import aggregate_by
from marginflow.operators.joins import lookup_small
from marginflow.sources.scratch import stage

SHARE_FEATURES = {
    f"share_{category.lower()}": category for category in rules.DRINK_CATEGORIES
}
_CUSTOMERS_PER_PARTITION = 20_000


def category_shares(records: DataFrame, materials: DataFrame) -> DataFrame:
    """Compute each drink category's share of purchased case volume per customer."""
    purchases = records.filter("physical_case_qty > 0").dropna(subset="customer")
    is_drink = F.col("category").isin(*rules.DRINK_CATEGORIES)
    drinks = materials.filter(is_drink).select("material", "category")
    quantity_col = "physical_case_qty"
    shares = {
        name: ratio(
            total(quantity_col, where=F.col("category") == category),
            total(quantity_col),
        )
        for name, category in SHARE_FEATURES.items()
    }
    return aggregate_by(
        lookup_small(purchases, drinks, ["material"], "inner"), ["customer"], **shares
    )


def segment_customers(
    shares: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each customer a `segment` using k-means on the category shares."""
    shares = stage(shares, "category-shares")
    has_variance_expr = " OR ".join(
        f"min({name}) < max({name})" for name in SHARE_FEATURES
    )
    num_customers, has_variance = shares.selectExpr(
        "count(*)", has_variance_expr
    ).first()
    if not has_variance:
        return shares.withColumn("segment", F.lit(0))
    # Seeded initialization is reproducible only with deterministic partitioning and row order.
    num_partitions = -(-num_customers // _CUSTOMERS_PER_PARTITION)
    sorted_shares = shares.repartition(num_partitions, "customer").sortWithinPartitions(
        "customer"
    )
    assembler = VectorAssembler(inputCols=list(SHARE_FEATURES), outputCol="features")
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
    )
    model = kmeans.fit(assembler.transform(sorted_shares))
    return model.transform(assembler.transform(shares)).drop("features")
