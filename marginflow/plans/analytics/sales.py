"""Sales analytics: volume, price and distinct buyers of the materials sold."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    checked_cast_sql,
    ratio,
    total,
)
from marginflow.functions.periods import fiscal_year, year_to_date_window
from marginflow.functions.records import is_finished_good, is_priced_sale, net_revenue
from marginflow.operators.columns import derive_columns, aggregate_by
from marginflow.operators.joins import lookup_small

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def revenue_bridge(records: DataFrame) -> DataFrame:
    """Decompose each material's year-over-year revenue change into volume, mix and price effects.

    The volume effect reflects the combined growth of all comparable materials, the mix effect the
    material's growth beyond that, and the price effect the remainder. They sum to the total change.
    """
    sales_df = aggregate_by(
        records.filter(is_finished_good()).dropna(subset="material"),
        ["fisc_per", "material"],
        cases=total("physical_case_qty"),
        revenue=total(net_revenue()),
    ).filter("cases > 0")
    # Narrow the decimal types so the cross products stay exact, as they nearly cancel when subtracted.
    sales_df = derive_columns(
        sales_df,
        cases=checked_cast_sql("cases", "decimal(18,3)"),
        revenue=checked_cast_sql("revenue", "decimal(19,2)"),
    )
    yoy_window = Window.partitionBy("material", F.substring("fisc_per", 5, 3)).orderBy(
        "fisc_per"
    )
    comparable_df = derive_columns(
        sales_df,
        years_since=fiscal_year() - F.lag(fiscal_year()).over(yoy_window),
        prior_cases=F.lag("cases").over(yoy_window),
        prior_revenue=F.lag("revenue").over(yoy_window),
    ).filter("years_since = 1")

    # Each period now has only one row per material, so these window partitions are small.
    with_totals_df = derive_columns(
        comparable_df,
        all_cases=checked_cast_sql(
            "sum(cases) OVER (PARTITION BY fisc_per)", "decimal(19,3)"
        ),
        all_prior=checked_cast_sql(
            "sum(prior_cases) OVER (PARTITION BY fisc_per)", "decimal(19,3)"
        ),
    )
    overall_growth = ratio(F.expr("all_cases - all_prior"), "all_prior")
    excess_growth = ratio(
        F.expr("cases * all_prior - prior_cases * all_cases"),
        F.expr("prior_cases * all_prior"),
    )
    price_effect = ratio(
        F.expr("revenue * prior_cases - prior_revenue * cases"), "prior_cases"
    )
    return with_totals_df.select(
        "fisc_per",
        "material",
        F.col("prior_revenue").cast(MONEY_TOTAL_TYPE),
        F.col("revenue").cast(MONEY_TOTAL_TYPE),
        (overall_growth * F.col("prior_revenue")).alias("volume_effect"),
        (excess_growth * F.col("prior_revenue")).alias("mix_effect"),
        price_effect.alias("price_effect"),
    )


def estimate_distinct_buyers(
    records: DataFrame, materials: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the distinct buyers of each brand, per period and year to date.

    Theta sketches are exact up to 2^sketch_bits buyers, with a relative error of about
    2^(-sketch_bits/2) beyond that. They retain the smallest hashes, so row order and duplicates do
    not affect them. Year-to-date counts union the period sketches to avoid rescanning the records.
    """
    purchases_df = records.filter("physical_case_qty > 0").dropna(subset="customer")
    brands_df = materials.select("material", "major_brand").dropna()
    # Hash the customer code first, because the sketch ignores empty strings.
    sketches_df = aggregate_by(
        lookup_small(purchases_df, brands_df, ["material"], "inner"),
        ["fisc_per", "major_brand"],
        sketch=F.theta_sketch_agg(F.xxhash64("customer"), sketch_bits),
    )

    def estimate_buyers(window: WindowSpec) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg("sketch", sketch_bits).over(window)
        )

    ytd_window = year_to_date_window("major_brand")
    return sketches_df.select(
        "fisc_per",
        "major_brand",
        estimate_buyers(ytd_window.rowsBetween(0, 0)).alias("buyers"),
        estimate_buyers(ytd_window).alias("buyers_ytd"),
    )


def net_price_quantiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute the approximate p10, p50 and p90 net price per case for each material and year.

    Each quantile is an observed price with a relative rank error of at most 1/accuracy.
    """
    price_per_case = ratio(net_revenue(), "physical_case_qty")
    quantiles_df = aggregate_by(
        records.filter(is_priced_sale()),
        ["fisc_year", "material"],
        row_count="count(*)",
        prices=F.percentile_approx(
            price_per_case, list(PRICE_QUANTILES.values()), accuracy
        ),
    )
    quantile_exprs = {
        name: f"prices[{index}]" for index, name in enumerate(PRICE_QUANTILES)
    }
    return derive_columns(quantiles_df, **quantile_exprs).drop("prices")
