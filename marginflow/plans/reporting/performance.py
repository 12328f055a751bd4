"""Identify customers with negative year-to-date performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import LOSS_THRESHOLD
from marginflow.functions.periods import (
    FIRST_PERIOD,
    LAST_PERIOD,
    PeriodRange,
    year_start,
)
from marginflow.operators.columns import derive_columns, aggregate_by, sums
from marginflow.operators.joins import lookup_small

# Map each monitored measure to its source fact column, and each flag to its measure.
MONITORED_MEASURES = {
    "revenue_after_curve": "revenue_after_curve",
    "gross_profit": "gross_revenue",
    "fdm_after_curve": "fdm_after_curve",
    "operating_profit": "operating_profit",
}
MEASURE_BY_FLAG = dict(
    zip(
        ("negative_revenue", "negative_gp", "negative_fdm", "negative_op"),
        MONITORED_MEASURES,
    )
)

# `sieve` is a single-hash Bloom filter of flagged keys, capped at 2^19 words so it can always be
# broadcast. It prunes most non-matching P&L rows at the scan; the join removes false positives.
# Outlets are joined to the small flags table first, so the P&L rows are shuffled at most once.
NEGATIVE_PERFORMANCE_DETAIL_SQL = """
WITH sieve AS (
  SELECT shiftrightunsigned(xxhash64(customer, fisc_per), 45) AS word,
         bit_or(shiftleft(1L, int(xxhash64(customer, fisc_per) & 63))) AS bits
  FROM {flags}
  GROUP BY ALL
), candidates AS (
  SELECT /*+ BROADCAST(sieve) */ pnl.*
  FROM {long_table} AS pnl
  LEFT SEMI JOIN sieve
    ON word = shiftrightunsigned(xxhash64(customer, fisc_per), 45)
    AND getbit(bits, int(xxhash64(customer, fisc_per) & 63)) = 1
)
SELECT pnl.* EXCEPT (written_by),
       flags.negative_revenue, flags.negative_gp, flags.negative_fdm, flags.negative_op,
       outlet.* EXCEPT (customer, trade_grp, plant),
       outlet.trade_grp AS outlet_trade_grp, outlet.plant AS outlet_plant,
       product.* EXCEPT (material),
       period.* EXCEPT (fisc_per)
FROM {flags} AS flags
LEFT JOIN {outlets} AS outlet ON outlet.customer = flags.customer
JOIN candidates AS pnl ON pnl.customer = flags.customer AND pnl.fisc_per = flags.fisc_per
LEFT JOIN {materials} AS product ON product.material = pnl.material
JOIN {calendar} AS period ON period.fisc_per = pnl.fisc_per
"""


def get_billed_periods(
    calendar: DataFrame, records: DataFrame, periods: PeriodRange
) -> DataFrame:
    """Return the run's calendar periods between the first and last billed periods, inclusive.

    Only the run's records are fully scanned. Periods outside the range get a single-row existence
    check, and only if the corresponding boundary period has no records.
    """
    period = F.col("fisc_per")
    run_calendar = periods.select(calendar)
    records = records.select("fisc_per")
    billed_periods = periods.select(records).distinct()
    first, last = billed_periods.agg(F.min(period), F.max(period)).first()
    if periods.start not in (FIRST_PERIOD, first) and records.filter(
        period < periods.start
    ).take(1):
        first = periods.start
    if periods.end not in (LAST_PERIOD, last) and records.filter(
        period > periods.end
    ).take(1):
        last = periods.end
    return run_calendar.filter(period.between(F.lit(first), F.lit(last))).select(
        "fisc_per"
    )


def customer_year_to_date(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute year-to-date totals of the monitored measures per customer and period.

    Customers remain in the output for the rest of the year after their last row. Each period total
    is therefore fanned out to that year's later periods and aggregated without another shuffle.
    """
    period_totals = aggregate_by(
        fact,
        [
            "customer",
            F.col("fisc_per").alias("booked_in"),
            year_start().alias("year_start"),
        ],
        **{name: f"sum({measure})" for name, measure in MONITORED_MEASURES.items()},
    ).repartition("customer", "year_start")
    reporting_periods = periods.select("fisc_per", year_start().alias("year_start"))
    expanded = lookup_small(
        period_totals, reporting_periods, ["year_start"], "inner"
    ).filter("booked_in BETWEEN year_start AND fisc_per")
    ytd_totals = aggregate_by(
        expanded, ["fisc_per", "customer", "year_start"], **sums(*MONITORED_MEASURES)
    )
    return ytd_totals.drop("year_start")


def filter_negative_performance(ytd_totals: DataFrame) -> DataFrame:
    """Flag and return rows with at least one negative measure. Each flag is 'X' or empty."""
    flags = {
        flag: f"if({name} < {LOSS_THRESHOLD}, 'X', '')"
        for flag, name in MEASURE_BY_FLAG.items()
    }
    return derive_columns(ytd_totals, **flags).filter(
        f"'X' IN ({', '.join(MEASURE_BY_FLAG)})"
    )
