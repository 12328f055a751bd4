"""Customer profitability and cost-to-serve analysis by fiscal year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import LOSS_THRESHOLD, ratio
from marginflow.functions.periods import fiscal_year
from marginflow.operators.columns import (
    derive_columns,
    select_by_name,
    aggregate_by,
    sums,
)
from marginflow.operators.joins import lookup
from marginflow.operators.running import sliced_running_totals

# Volumes below this threshold are residuals from returns offsetting sales.
NEGLIGIBLE_VOLUME = 0.001

RANKING_MEASURES = ("revenue_after_curve", "operating_profit")
COST_TO_SERVE = {
    "logistics_cost": "0 - delivery_total - warehouse_total",
    "commercial_cost": "tme + selling_expenses",
    "equipment_cost": "cold_drink_operations",
}
COST_TO_SERVE_MEASURES = (
    "mktg_vol_uc",
    *RANKING_MEASURES,
    "delivery_total",
    "warehouse_total",
    "tme",
    "selling_expenses",
    "cold_drink_operations",
)
MARGIN_MEASURES = ("fdm_after_curve", "mktg_vol_uc")


def customer_years(
    fact_df: DataFrame, measure_cols: tuple[str, ...], *extra_keys: str
) -> DataFrame:
    """Sum the fact table's measures by fiscal year, customer and any extra grouping keys."""
    keys = [fiscal_year().alias("fisc_year"), "customer", *extra_keys]
    return aggregate_by(fact_df, keys, **sums(*measure_cols))


def rank_customers_by_profit(fact_df: DataFrame) -> DataFrame:
    """Rank each year's customers by descending operating profit and add cumulative profit."""
    customer_totals_df = customer_years(
        fact_df.dropna(subset="customer"), RANKING_MEASURES
    )
    ranked_df = sliced_running_totals(
        customer_totals_df.withColumn("to_the_cent", F.round("operating_profit", 2)),
        ["fisc_year"],
        [F.desc("to_the_cent"), "customer"],
        {"profit_rank": F.lit(1), "cumulative_profit": F.col("operating_profit")},
    )
    customer_share = ratio("profit_rank", "profit_rank_total").alias("customer_share")
    return ranked_df.select(
        *customer_totals_df.columns, "profit_rank", "cumulative_profit", customer_share
    )


def cost_to_serve(fact_df: DataFrame, outlets: DataFrame) -> DataFrame:
    """Aggregate logistics, commercial and equipment costs by year, channel and service model."""
    channels_df = outlets.select("customer", "channel", "service_model")
    totals_df = aggregate_by(
        lookup(
            customer_years(fact_df, COST_TO_SERVE_MEASURES), channels_df, ["customer"]
        ),
        ["fisc_year", "channel", "service_model"],
        customers="count(customer)",
        **sums("mktg_vol_uc", *RANKING_MEASURES),
        **{name: f"sum({expr})" for name, expr in COST_TO_SERVE.items()},
    )
    cost_per_case = ratio(F.expr(" + ".join(COST_TO_SERVE)), "mktg_vol_uc")
    return derive_columns(
        totals_df,
        cost_per_uc=F.when(F.abs("mktg_vol_uc") >= NEGLIGIBLE_VOLUME, cost_per_case),
    )


def top_loss_making_materials(
    fact_df: DataFrame, outlets: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` materials with the largest delivered margin loss per sales group and year."""
    customer_materials_df = customer_years(
        fact_df.dropna(subset="material"), MARGIN_MEASURES, "material"
    )
    sales_groups_df = outlets.select("customer", "sales_grp").dropna()
    losses_df = aggregate_by(
        lookup(customer_materials_df, sales_groups_df, ["customer"], "inner"),
        ["fisc_year", "sales_grp", "material"],
        **sums(*MARGIN_MEASURES),
        customers="count(*)",
    ).filter(F.col("fdm_after_curve") < LOSS_THRESHOLD)
    rank_window = Window.partitionBy("fisc_year", "sales_grp").orderBy(
        F.round("fdm_after_curve", 2), "material"
    )
    ranked_df = losses_df.withColumn("loss_rank", F.row_number().over(rank_window))
    output_cols = (
        "fisc_year",
        "sales_grp",
        "material",
        "loss_rank",
        *MARGIN_MEASURES,
        "customers",
    )
    return select_by_name(ranked_df.filter(F.col("loss_rank") <= top_n), *output_cols)
