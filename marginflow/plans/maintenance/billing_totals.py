"""Maintain stored billing totals: reload periods and restate them for late-arriving records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import money_total, quantity_total
from marginflow.functions.periods import PeriodRange, utc_date
from marginflow.operators.columns import aggregate_by
from marginflow.operators.joins import lookup, lookup_small
from marginflow.sources.schemas import INT, LONG, MONEY_SUM, QUANTITY_SUM, TEXT, struct
from marginflow.sources.warehouse import Table, TableSpec

CUSTOMER_PERIOD_KEY = ("customer", "fisc_per")
_MEASURE_TYPES = {
    "row_count": LONG,
    "physical_case_qty": QUANTITY_SUM,
    "net_share": MONEY_SUM,
}

SALES_SUMMARY = TableSpec(
    "sales_summary",
    "Billed rows, cases and revenue per period, customer and material, and the load behind them",
    struct(fisc_per=TEXT, customer=TEXT, material=TEXT, **_MEASURE_TYPES, load_no=INT),
    partition_by=("fisc_per",),
    key=("fisc_per", "customer", "material"),
)
CUSTOMER_TOTALS = TableSpec(
    "customer_totals",
    "Billed rows, cases and revenue per period and customer",
    struct(fisc_per=TEXT, customer=TEXT, **_MEASURE_TYPES),
    partition_by=("fisc_per",),
)


def _aggregate_totals(records: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return aggregate_by(
        records,
        keys,
        row_count="count(*)",
        physical_case_qty=quantity_total("physical_case_qty"),
        net_share=money_total("net_share"),
    )


def write_sales_summary(
    table: Table, records: DataFrame, periods: PeriodRange, load_no: int
) -> None:
    """Overwrite a range of periods in `SALES_SUMMARY`, deleting those that have no records."""
    summary = _aggregate_totals(periods.select(records), SALES_SUMMARY.key)
    table.replace_periods(summary.withColumn("load_no", F.lit(load_no)), periods)


def with_late_arrival_flag(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `is_late`, true for records loaded after period close and false for unknown periods."""
    df = lookup_small(records, calendar.select("fisc_per", "period_end"), ["fisc_per"])
    days_after_end = F.datediff(utc_date("loaded_at"), "period_end")
    is_late = F.coalesce(days_after_end > rules.CLOSE_GRACE_DAYS, F.lit(False))
    return df.withColumn("is_late", is_late).drop("period_end")


def write_customer_totals(
    table: Table, records: DataFrame, periods: PeriodRange
) -> None:
    """Overwrite a range of periods in `CUSTOMER_TOTALS`."""
    table.replace_periods(
        _aggregate_totals(periods.select(records), CUSTOMER_PERIOD_KEY), periods
    )


def restate_late_periods(
    table: Table, records: DataFrame, late_records: DataFrame
) -> None:
    """Fully recompute only the `CUSTOMER_TOTALS` partitions that have late-arriving records."""
    affected_periods = late_records.agg(F.collect_set("fisc_per")).first()[0]
    totals = _aggregate_totals(
        records.filter(F.col("fisc_per").isin(affected_periods)), CUSTOMER_PERIOD_KEY
    )
    table.overwrite(totals.hint("rebalance", "fisc_per"))


def build_restatement_report(closed: DataFrame, restated: DataFrame) -> DataFrame:
    """Compare closed and restated totals for each customer and period that gained rows."""

    def nest_measures(totals: DataFrame, alias: str) -> DataFrame:
        return totals.select(
            *CUSTOMER_PERIOD_KEY, F.struct(*_MEASURE_TYPES).alias(alias)
        )

    joined = lookup(
        nest_measures(restated, "now"),
        nest_measures(closed, "was"),
        CUSTOMER_PERIOD_KEY,
        nulls_match=True,
    )
    return joined.selectExpr(
        "fisc_per",
        "customer",
        "now.row_count - coalesce(was.row_count, 0) AS late_rows",
        "coalesce(was.physical_case_qty, 0) AS closed_cases",
        "now.physical_case_qty AS restated_cases",
        "coalesce(was.net_share, 0) AS closed_net_share",
        "now.net_share AS restated_net_share",
    ).filter("late_rows > 0")
