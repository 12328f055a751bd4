"""Determine the fiscal periods to process for each daily load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.periods import utc_date, year_start
from marginflow.operators.columns import aggregate_by
from marginflow.operators.joins import lookup_small


def explode_calendar_days(calendar_df: DataFrame) -> DataFrame:
    """Explode the calendar to one row per day, so dates map to periods with an equi-join."""
    days_df = calendar_df.filter("period_start <= period_end").select(
        F.explode(F.sequence("period_start", "period_end")).alias("day"), "fisc_per"
    )
    return aggregate_by(days_df, ["day"], fisc_per="min(fisc_per)")


def summarise_periods_by_load_date(
    records_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Return the default run periods and the earliest period loaded for each UTC load date."""
    loads_df = aggregate_by(
        records_df,
        [utc_date("loaded_at").alias("run_date"), "fisc_per", "fisc_year"],
        n="count(*)",
    )
    days_df = explode_calendar_days(calendar_df)
    for period_col, lag_days in (
        ("current_period", 0),
        ("lagged_period", rules.EQUIPMENT_LAG_DAYS),
    ):
        periods_df = days_df.selectExpr(
            f"date_add(day, {lag_days}) AS run_date", f"fisc_per AS {period_col}"
        )
        loads_df = lookup_small(loads_df, periods_df, ["run_date"])
    ytd_start = year_start("current_period").alias("ytd_start")
    return aggregate_by(
        loads_df,
        ["run_date", "current_period", "lagged_period", ytd_start],
        loaded_rows="sum(n)",
        late_rows="sum(if(fisc_per < current_period, n, 0))",
        restate_from="min(fisc_per)",
        years_touched="count(DISTINCT fisc_year)",
    )
