"""Standard costs as of period end."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import (
    exact_product,
    checked_cast_sql,
    quantity_total,
)
from marginflow.operators.columns import (
    derive_columns,
    as_doubles,
    select_by_name,
    aggregate_by,
)
from marginflow.operators.joins import lookup_small
from marginflow.operators.quality import assert_empty
from marginflow.sources.schemas import COST_RATE_COLUMNS

MATERIAL_PERIOD_KEYS = ("material", "fisc_per")
UNIT_CASE_FACTOR = checked_cast_sql(
    "conv_full_case * conv_to_unit_case", "decimal(18,8)"
)


def _started_versions(versions: DataFrame, calendar: DataFrame) -> DataFrame:
    periods = calendar.select("fisc_year", "fisc_per", "period_end")
    return lookup_small(versions, periods, ["fisc_year"], "inner").filter(
        "start_at <= period_end"
    )


def valid_versions(versions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join each period to the cost versions of its fiscal year that are valid at period end."""
    return _started_versions(versions, calendar).filter(
        "end_at IS NULL OR end_at >= period_end"
    )


def costs_at_period_end(
    versions: DataFrame,
    calendar: DataFrame,
    rate_cols: Sequence[str] = COST_RATE_COLUMNS,
) -> DataFrame:
    """Return the latest valid cost version per material and period, filling null rates with 0.

    Date ranges are resolved between the two small tables, so large tables can look up costs
    with an equi-join that neither drops nor duplicates rows.
    """
    latest_first = Window.partitionBy(*MATERIAL_PERIOD_KEYS).orderBy(F.desc("start_at"))
    ranked = valid_versions(versions, calendar).withColumn(
        "age", F.row_number().over(latest_first)
    )
    rate_exprs = (f"coalesce({rate}, 0) AS {rate}" for rate in rate_cols)
    return ranked.filter("age = 1").selectExpr(
        "fisc_per", "material", "fisc_year", "start_at", "end_at", *rate_exprs
    )


def unit_case_factors(costs: DataFrame) -> DataFrame:
    """Return `uc_factor` (unit cases per physical case) per material and period in `costs`."""
    return costs.selectExpr(*MATERIAL_PERIOD_KEYS, f"{UNIT_CASE_FACTOR} AS uc_factor")


def with_material_rates(
    df: DataFrame, rate_table: DataFrame, *rate_cols: str
) -> DataFrame:
    """Join rates as doubles from a table unique on material and period, defaulting to 0."""
    lookup = derive_columns(
        select_by_name(rate_table, *MATERIAL_PERIOD_KEYS, *rate_cols),
        **as_doubles(*rate_cols),
    )
    return derive_columns(
        lookup_small(df, lookup, MATERIAL_PERIOD_KEYS), **as_doubles(*rate_cols)
    )


def sold_materials(records: DataFrame) -> DataFrame:
    """Count billing rows and sum billed cases per period and material."""
    return aggregate_by(
        records.dropna(subset="material"),
        ["fisc_per", "material"],
        row_count="count(*)",
        physical_case_qty=quantity_total("physical_case_qty"),
    )


def costs_of_sold_materials(records: DataFrame, costs: DataFrame) -> DataFrame:
    """Return period-end costs for the materials billed in each period."""
    sold_keys = select_by_name(sold_materials(records), *MATERIAL_PERIOD_KEYS)
    return select_by_name(
        lookup_small(sold_keys, costs, MATERIAL_PERIOD_KEYS, "inner"), *costs.columns
    )


def value_sales_by_cost_version(
    records: DataFrame, versions: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Value each period's sales at every started version that is open-ended or ended by then."""
    eligible = _started_versions(versions, calendar).filter(
        "end_at IS NULL OR end_at <= period_end"
    )
    eligible = eligible.select(
        "fisc_per", "material", "start_at", "end_at", "total_cogs_pc"
    )
    cost = exact_product("physical_case_qty", "total_cogs_pc").cast("double")
    return lookup_small(
        sold_materials(records), eligible, MATERIAL_PERIOD_KEYS, "inner"
    ).select(*eligible.columns, "physical_case_qty", cost.alias("cost_at_version"))


def find_coverage_issues(
    records: DataFrame, versions: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find sold materials with missing or overlapping cost versions at period end."""
    version_counts = aggregate_by(
        valid_versions(versions, calendar),
        MATERIAL_PERIOD_KEYS,
        valid_versions="count(*)",
    )
    coverage = lookup_small(
        sold_materials(records), version_counts, MATERIAL_PERIOD_KEYS
    )
    issues = derive_columns(
        coverage.fillna(0, "valid_versions").filter("valid_versions <> 1"),
        problem="if(valid_versions = 0, 'missing', 'overlap')",
    )
    return issues.select(
        "fisc_per",
        "material",
        "problem",
        "valid_versions",
        "row_count",
        "physical_case_qty",
    )


def assert_no_overlap(issues: DataFrame) -> None:
    """Raise if cost versions overlap, for runs that should fail rather than use the latest."""
    assert_empty(issues.filter("problem = 'overlap'"), "standard cost versions overlap")
