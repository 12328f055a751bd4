"""Price elasticity of demand, estimated from ordered quantity and net price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import ratio
from marginflow.functions.records import is_priced_sale, net_revenue
from marginflow.operators.columns import aggregate_by


def estimate_price_elasticity(
    records: DataFrame, min_observations: int = 10, min_stddev: float = 0.001
) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price for each material.

    The slope is the elasticity: the percent change in quantity per percent change in price.
    Materials with too few sales, or with near-constant price or quantity, are excluded. The fit
    needs only moments, which support map-side aggregation.
    """
    observations = records.filter(is_priced_sale() & (net_revenue() > 0)).select(
        "material",
        F.ln(ratio(net_revenue(), "physical_case_qty")).alias("x"),
        F.ln("physical_case_qty").alias("y"),
    )
    moments = aggregate_by(
        observations,
        ["material"],
        observations="count(*)",
        mean_x="avg(x)",
        mean_y="avg(y)",
        var_x="var_pop(x)",
        var_y="var_pop(y)",
        covariance="covar_pop(x, y)",
    )
    is_estimable = (F.col("observations") >= min_observations) & (
        F.sqrt(F.least("var_x", "var_y")) > min_stddev
    )
    return moments.filter(is_estimable).selectExpr(
        "material",
        "observations",
        "covariance / var_x AS elasticity",
        "mean_y - elasticity * mean_x AS intercept",
        "elasticity * covariance / var_y AS r_squared",
    )
