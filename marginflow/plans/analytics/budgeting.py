"""Allocation of the annual budget to customers and brands by iterative proportional fitting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import quantity_total, ratio
from marginflow.functions.periods import fiscal_year
from marginflow.operators.columns import derive_columns, union_by_name, aggregate_by
from marginflow.operators.joins import lookup, lookup_small
from marginflow.sources.inputs import feed
from marginflow.sources.scratch import stage

# The budget sets an annual target for each value of these dimensions, which are fitted in turn.
MARGINAL_KEYS = ("sales_grp_desc", "major_brand")
BLOCK_KEYS = ("fisc_year", *MARGINAL_KEYS)


def allocate_budget(
    records: DataFrame,
    feeds: DataFrame,
    outlets: DataFrame,
    materials: DataFrame,
    num_iterations: int = 10,
) -> DataFrame:
    """Scale each customer's actual volume per brand to fit the sales group and brand budgets.

    Each step applies the same factor to all customers in a (sales group, brand) block. Fitting
    therefore runs on block totals, and customer rows are scaled once regardless of `num_iterations`.
    """
    brands_df = materials.select("material", "major_brand").dropna()
    actuals_df = aggregate_by(
        lookup_small(records, brands_df, ["material"], "inner"),
        ["fisc_year", "customer", "major_brand"],
        actual_uc=quantity_total("unit_case_qty"),
    ).filter("actual_uc > 0")
    sales_groups_df = outlets.select("customer", "sales_grp_desc").dropna()
    cells_df = stage(
        lookup(actuals_df, sales_groups_df, ["customer"], "inner"), "budget-cells"
    )

    budget_df = feed(feeds, "budget").select(
        fiscal_year().alias("fisc_year"), "sales_grp_desc", "material", "mgsv_ucs"
    )
    budget_df = lookup_small(
        budget_df.dropna(subset="sales_grp_desc"), brands_df, ["material"], "inner"
    )
    blocks_df = aggregate_by(
        union_by_name(cells_df, budget_df),
        BLOCK_KEYS,
        actual="sum(actual_uc)",
        planned="sum(mgsv_ucs)",
    )
    with_factors_df = lookup_small(
        cells_df,
        stage(_fit_scale_factors(blocks_df, num_iterations), "budget-factors"),
        BLOCK_KEYS,
    )
    return with_factors_df.selectExpr(
        *actuals_df.columns, "actual_uc * factor AS budget_uc"
    )


def _fit_scale_factors(blocks_df: DataFrame, num_iterations: int) -> DataFrame:
    """Compute the scale factor to apply to each block's actual volume."""
    windows = {key: Window.partitionBy("fisc_year", key) for key in MARGINAL_KEYS}
    target_exprs = {
        f"{key}_target": F.sum("planned").over(windows[key]).cast("double")
        for key in MARGINAL_KEYS
    }
    # A year has only one block per sales group and brand. Partition by year to avoid further shuffles.
    blocks_df = derive_columns(
        blocks_df.repartition("fisc_year"), fitted="double(actual)", **target_exprs
    )
    for key in MARGINAL_KEYS * num_iterations:
        target = F.col(f"{key}_target")
        factor = F.when(target > 0, ratio(target, F.sum("fitted").over(windows[key])))
        blocks_df = blocks_df.withColumn(
            "fitted", F.col("fitted") * factor.otherwise(1.0)
        )
    return blocks_df.select(*BLOCK_KEYS, ratio("fitted", "actual").alias("factor"))
