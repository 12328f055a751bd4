"""Cost variances and their allocation to materials within each period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import (
    exact_product,
    money_total,
    quantity_total,
    ratio,
    ratio_or_zero,
)
from marginflow.functions.records import (
    is_domestic_drink,
    is_finished_good,
    is_free_goods,
)
from marginflow.operators.columns import (
    derive_columns,
    as_doubles,
    select_by_name,
    aggregate_by,
)
from marginflow.operators.joins import lookup_small
from marginflow.plans.costing.standard import MATERIAL_PERIOD_KEYS, UNIT_CASE_FACTOR
from marginflow.sources.inputs import feed

# Map each variance type to its period total column and its source feeds.
VARIANCE_TOTALS = {
    "ppv": "total_ppv",
    "uv": "total_uv",
    "srmv": "total_srmv",
    "absorption": "total_abs",
}
VARIANCE_FEEDS = {
    "ppv": ("ppv",),
    "uv": ("uv",),
    "srmv": ("srmv",),
    "absorption": ("absorption", "tolling"),
}
COMPONENT_MEASURES = (
    "std_cost",
    "mix",
    "uv",
    "ppv",
    "srmv",
    "absorption",
    "brand_adj",
    "cogs",
    "cogs_rate",
)
MATERIAL_MEASURES = (
    "financial_vol_pc",
    "financial_vol_uc",
    "marketing_vol_uc",
    "mix_total_uc",
    "mix_marketing_uc",
    "std_total_cogs",
    "uv_total_cogs",
    "ppv_total_cogs",
    "srmv_total_cogs",
    "total_absorption",
    "total_variances",
    "total_cogs_over_under",
    "total_cogs_over_under_rate",
    "total_cogs",
    "cogs_rate_total_cogs",
)

# Rows are small but need hundreds of expressions. Size-based partitioning would use a single task.
_COSTING_PARTITIONS = 8


def aggregate_variances(feeds: DataFrame) -> DataFrame:
    """Sum purchase price, usage, revaluation and absorption variances per period and component."""
    agg_exprs = {
        VARIANCE_TOTALS[variance_type]: money_total(
            "amount", where=F.col("feed").isin(*names)
        )
        for variance_type, names in VARIANCE_FEEDS.items()
    }
    df = feed(feeds, *(name for names in VARIANCE_FEEDS.values() for name in names))
    return aggregate_by(df, ["fisc_per", "component"], **agg_exprs)


def aggregate_brand_adjustments(feeds: DataFrame) -> DataFrame:
    """Sum concentrate price adjustments per period and brand."""
    df = feed(feeds, "brand_adj")
    return aggregate_by(
        df, ["fisc_per", "major_brand"], adjustment=money_total("amount")
    )


def material_volumes(records: DataFrame) -> DataFrame:
    """Sum physical cases of finished domestic drinks per period and material.

    Financial volume excludes free goods; marketing volume includes them.
    """
    return aggregate_by(
        records.filter(is_finished_good() & is_domestic_drink()),
        ["fisc_per", "material"],
        financial_vol_pc=quantity_total("physical_case_qty", where=~is_free_goods()),
        marketing_vol_pc=quantity_total("physical_case_qty"),
    )


def material_costs(
    volumes: DataFrame,
    costs: DataFrame,
    feeds: DataFrame,
    brand_mix: DataFrame,
    components: Sequence[str] = rules.COST_COMPONENTS,
) -> DataFrame:
    """Compute volume shares, standard cost, variances and actual cost per period and material.

    The `components` array holds the per-component measures in the order given, so one set of
    expressions handles any number of components. Flatten it to rows with `unpivot_components`
    or to columns with `build_component_exprs`.
    """
    df = _join_standard_costs(volumes, costs, components)
    pools = _build_component_pools(df, feeds, components)
    df = _with_volume_shares(df.repartition(_COSTING_PARTITIONS, "fisc_per"))
    df = lookup_small(df, pools, ["fisc_per"], bounded_by=volumes)
    brand_shares = _allocate_brand_adjustments(feeds, brand_mix)
    df = lookup_small(df, brand_shares, MATERIAL_PERIOD_KEYS, bounded_by=brand_mix)
    df = derive_columns(
        df,
        standard_costs="transform(rates, rate -> coalesce(cases * rate, 0D))",
        support="coalesce(cases * support_rate, 0D)",
        **as_doubles("brand_share"),
    )

    def sum_components(measure: str) -> str:
        return f"aggregate(components.{measure}, 0D, (so_far, part) -> so_far + part)"

    df = derive_columns(
        df.withColumn(
            "components",
            F.zip_with("standard_costs", "pools", _build_component_measures),
        ),
        uv_total_cogs=sum_components("uv"),
        ppv_total_cogs=sum_components("ppv"),
        srmv_total_cogs=sum_components("srmv"),
        total_absorption=sum_components("absorption"),
        total_variances=f"uv_total_cogs + ppv_total_cogs + srmv_total_cogs + {sum_components('brand_adj')}",
        total_cogs_over_under="total_variances + total_absorption",
        total_cogs="std_total_cogs + total_cogs_over_under",
        total_cogs_over_under_rate=ratio("total_cogs_over_under", "cases"),
        cogs_rate_total_cogs=ratio("total_cogs", "cases"),
    )
    return select_by_name(df, "fisc_per", "material", *MATERIAL_MEASURES, "components")


def unpivot_components(materials: DataFrame) -> DataFrame:
    """Explode the output of `material_costs` to one row per period, material and component."""
    df = materials.selectExpr(
        "fisc_per", "material", "financial_vol_pc", "inline(components)"
    )
    return select_by_name(
        df, "fisc_per", "material", "component", "financial_vol_pc", *COMPONENT_MEASURES
    )


def build_component_exprs(
    components: Sequence[str] = rules.COST_COMPONENTS,
) -> dict[str, str]:
    """Build SQL expressions that extract `<measure>_<component>` columns from `material_costs`."""
    return {
        f"{measure}_{component}": f"components[{position}].{measure}"
        for position, component in enumerate(components)
        for measure in COMPONENT_MEASURES
    }


def _join_standard_costs(
    volumes: DataFrame, costs: DataFrame, components: Sequence[str]
) -> DataFrame:
    # Concentrate, its management fee and haulage are allocated to billing lines separately.
    production_rate = "total_cogs_pc - management_fee_pc - concentrate_pc - haulage_pc"
    return lookup_small(volumes, costs, MATERIAL_PERIOD_KEYS).selectExpr(
        *volumes.columns,
        "double(financial_vol_pc) AS cases",
        f"{UNIT_CASE_FACTOR} AS uc_factor",
        f"coalesce(cases * double({production_rate}), 0D) AS std_total_cogs",
        "concentrate_support_pc AS support_rate",
        f"array({', '.join(f'{component}_pc' for component in components)}) AS rates",
    )


def _with_volume_shares(df: DataFrame) -> DataFrame:
    """Add shares of period volume. Each window partition has only one row per material."""
    period_window = Window.partitionBy("fisc_per")
    financial_vol, marketing_vol = (
        F.zeroifnull(exact_product(volume_col, "uc_factor"))
        for volume_col in ("financial_vol_pc", "marketing_vol_pc")
    )
    return derive_columns(
        df,
        financial_vol_uc=financial_vol.cast("double"),
        marketing_vol_uc=marketing_vol.cast("double"),
        mix_total_uc=ratio_or_zero(
            financial_vol, F.sum(financial_vol).over(period_window)
        ),
        mix_marketing_uc=ratio_or_zero(
            marketing_vol, F.sum(marketing_vol).over(period_window)
        ),
    )


def _build_component_pools(
    df: DataFrame, feeds: DataFrame, components: Sequence[str]
) -> DataFrame:
    """Build a per-period array of each component's variances per peso of allocation base.

    The allocation base is the component's standard cost, except for the concentrate price
    variance, which is allocated by supplier support payments from its cutover period onward.
    """
    rates = df.select("*", F.posexplode("rates").alias("position", "rate"))
    rates = rates.withColumn("component", F.get(F.lit(list(components)), "position"))
    is_concentrate = F.col("component") == "concentrate"
    support_rate = F.when(is_concentrate, F.col("support_rate"))
    allocation_bases = aggregate_by(
        rates,
        ["fisc_per", "position", "component"],
        standard=F.sum(exact_product("financial_vol_pc", "rate")),
        support=F.sum(exact_product("financial_vol_pc", support_rate)),
    )
    uses_support_base = is_concentrate & (
        F.col("fisc_per") >= rules.PRICE_VARIANCE_BY_SUPPORT_FROM
    )
    pool = _named_struct(
        position=F.col("position"),
        component=F.col("component"),
        mix=ratio_or_zero(F.lit(1), "standard"),
        uv=ratio_or_zero("total_uv", "standard"),
        ppv=ratio_or_zero(F.when(~uses_support_base, F.col("total_ppv")), "standard"),
        ppv_by_support=ratio_or_zero(
            F.when(uses_support_base, F.col("total_ppv")), "support"
        ),
        srmv=ratio_or_zero("total_srmv", "standard"),
        absorption=ratio_or_zero("total_abs", "standard"),
        takes_brand_share=is_concentrate,
    )
    pools = allocation_bases.join(
        aggregate_variances(feeds), ["fisc_per", "component"], "left"
    )
    return aggregate_by(pools, ["fisc_per"], pools=F.sort_array(F.collect_list(pool)))


def _build_component_measures(standard: Column, pool: Column) -> Column:
    """Build a material's measures for one component from its standard cost and the period pool."""
    variances = {
        "uv": standard * pool["uv"],
        "ppv": standard * pool["ppv"] + F.col("support") * pool["ppv_by_support"],
        "srmv": standard * pool["srmv"],
        "absorption": standard * pool["absorption"],
        "brand_adj": F.when(pool["takes_brand_share"], F.col("brand_share")).otherwise(
            0.0
        ),
    }
    actual_cost = sum(variances.values(), standard)
    return _named_struct(
        component=pool["component"],
        std_cost=standard,
        mix=standard * pool["mix"],
        **variances,
        cogs=actual_cost,
        cogs_rate=ratio_or_zero(actual_cost, "cases"),
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _allocate_brand_adjustments(feeds: DataFrame, brand_mix: DataFrame) -> DataFrame:
    df = brand_mix.join(aggregate_brand_adjustments(feeds), ["fisc_per", "major_brand"])
    return df.selectExpr(
        *MATERIAL_PERIOD_KEYS, "adjustment * mix_brand_uc_ytd AS brand_share"
    )
