"""Allocate haulage, delivery and warehouse costs to lines in proportion to rate-card cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import exact_product, ratio
from marginflow.functions.periods import fiscal_year
from marginflow.operators.columns import (
    derive_columns,
    select_by_name,
    union_by_name,
    aggregate_by,
)
from marginflow.operators.joins import lookup_small
from marginflow.plans.lines.volumes import filter_line_records, sum_marketing_cases
from marginflow.sources.inputs import sheet

# Sign of each activity in the P&L statement. The keys are also the rate sheet names.
ACTIVITY_SIGNS = {"haulage": 1, "delivery": -1, "warehouse": -1}
LOGISTICS_MEASURES = (
    *(
        f"{name}_{suffix}"
        for name in ACTIVITY_SIGNS
        for suffix in ("std", "total", "under_over")
    ),
    "logistics_opex",
)
_RATE_KEY = ("material", "plant", "fisc_year")


def rate_cards(sheets: DataFrame, materials: DataFrame) -> DataFrame:
    """Return each activity's highest rate per case by material, plant and year."""
    pack_key = ["package", "pack_size", "quantity"]
    rate_exprs = {
        f"{name}_rate": F.max(F.when(F.col("sheet") == name, F.col("cost_pc")))
        for name in ACTIVITY_SIGNS
    }
    rates = sheet(sheets, *ACTIVITY_SIGNS).withColumn("pack_size", F.upper("pack_size"))
    rates = aggregate_by(rates, ["fisc_year", "plant", *pack_key], **rate_exprs)
    material_packs = materials.select("material", *pack_key)
    return select_by_name(
        lookup_small(rates, material_packs, pack_key, "inner"), *_RATE_KEY, *rate_exprs
    )


def with_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Join rates on material, plant and the fiscal year of each row's period."""
    df = df.withColumn("fisc_year", fiscal_year())
    return lookup_small(df, rates, _RATE_KEY).drop("fisc_year")


def build_activity_pools(haulage_pool: DataFrame, period_pools: DataFrame) -> DataFrame:
    """Union the cost pools. Each `<activity>_pool` column sums to the activity's period cost."""
    return union_by_name(
        haulage_pool.selectExpr("fisc_per", "total_costs AS haulage_pool"),
        period_pools.select("fisc_per", "delivery_pool", "warehouse_pool"),
    )


def cost_factors(records: DataFrame, rates: DataFrame, pools: DataFrame) -> DataFrame:
    """Compute the ratio of actual to rate-card cost per period and activity.

    The ratio is null if either cost is missing or 0. Rate-card cost is computed from records
    aggregated by plant and material, which avoids an extra pass over the lines.
    """
    shipped_cases = aggregate_by(
        filter_line_records(records),
        ["fisc_per", "plant", "material"],
        cases=sum_marketing_cases(),
    )
    factor_exprs = {
        f"{name}_factor": ratio(
            F.sum(f"{name}_pool"), F.sum(exact_product("cases", f"{name}_rate"))
        )
        for name in ACTIVITY_SIGNS
    }
    return aggregate_by(
        union_by_name(with_rates(shipped_cases, rates), pools),
        ["fisc_per"],
        **factor_exprs,
    )


def with_logistics(lines: DataFrame, rates: DataFrame, factors: DataFrame) -> DataFrame:
    """Add each activity's rate-card cost, actual cost and variance, or 0 if there is no rate."""
    exprs = {}
    for name, sign in ACTIVITY_SIGNS.items():
        exprs[f"{name}_std"] = (
            f"coalesce({sign} * double(mktg_vol_pc) * {name}_rate, 0D)"
        )
        exprs[f"{name}_total"] = f"coalesce({name}_std * {name}_factor, 0D)"
        exprs[f"{name}_under_over"] = f"{name}_total - {name}_std"
    exprs["logistics_opex"] = " + ".join(f"{name}_total" for name in ACTIVITY_SIGNS)
    return derive_columns(
        lookup_small(with_rates(lines, rates), factors, ["fisc_per"]), **exprs
    )
