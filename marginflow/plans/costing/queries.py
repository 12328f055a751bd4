"""Product cost queries over all periods of the input tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from marginflow.functions.arithmetic import QUANTITY_TOTAL_TYPE
from marginflow.functions.periods import ALL_PERIODS, PeriodRange
from marginflow.plans import jobs
from marginflow.plans.books import Books
from marginflow.plans.costing import standard, variances
from marginflow.sources.inputs import Inputs

HEADLINE_RATES = (
    "conv_full_case",
    "conv_to_unit_case",
    "incidence_rate_pc",
    "concentrate_pc",
    "excise_tax_pc",
    "commodities_cogs_pc",
    "conversion_cost_pc",
    "total_cogs_pc",
)


def standard_cost_asof(
    spark: SparkSession, folder: str, periods: PeriodRange = ALL_PERIODS
) -> DataFrame:
    """Return the cost version effective at period end for each material sold in the period."""
    inputs = Inputs(spark, folder, periods)
    costs = standard.costs_at_period_end(
        inputs.cost_versions, inputs.calendar, HEADLINE_RATES
    )
    return standard.costs_of_sold_materials(inputs.records, costs)


def standard_cost_closed_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Value each period's sales at every cost version that had closed by then or is still open."""
    inputs = Inputs(spark, folder)
    return standard.value_sales_by_cost_version(
        inputs.records, inputs.cost_versions, inputs.calendar
    )


def standard_cost_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find sold materials with missing or overlapping standard costs at period end."""
    return Books.open(spark, folder).cost_coverage_problems()


def variance_feed_totals(
    spark: SparkSession, folder: str, periods: PeriodRange = ALL_PERIODS
) -> DataFrame:
    """Aggregate the variance feeds per period and cost component."""
    return variances.aggregate_variances(Inputs(spark, folder, periods).feeds)


def brand_adjustment_totals(
    spark: SparkSession, folder: str, periods: PeriodRange = ALL_PERIODS
) -> DataFrame:
    """Aggregate concentrate price adjustments per period and brand."""
    return variances.aggregate_brand_adjustments(Inputs(spark, folder, periods).feeds)


def material_component_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return standard cost, variances and actual cost per material and component."""
    return Books.open(spark, folder).component_costs()


def vol_mix_material(spark: SparkSession, folder: str) -> DataFrame:
    """Return the material cost table's totals per period and material."""
    quantity_col, *other_measures = variances.MATERIAL_MEASURES
    return jobs.MATERIAL_COSTS.trial(spark, folder).selectExpr(
        "fisc_per",
        "material",
        f"CAST({quantity_col} AS {QUANTITY_TOTAL_TYPE}) AS {quantity_col}",
        *(f"double({name}) AS {name}" for name in other_measures),
    )
