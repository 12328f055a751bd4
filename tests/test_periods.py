"""Tests for resolving and filtering fiscal periods."""

from datetime import date

import pytest

from marginflow.functions.periods import (
    ALL_PERIODS,
    InvalidPeriodError,
    PeriodRange,
    resolve_periods,
    utc_date,
)
from marginflow.sources.inputs import Inputs
from tests.rows import make_df, table, values


@pytest.fixture
def calendar(spark):
    return table(
        spark,
        "fiscal_periods",
        "fisc_per period_start period_end",
        ("2023012", "2023-11-25", "2023-12-31"),
        ("2024001", "2024-01-01", "2024-01-26"),
    )


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ("2024002", "2024001"),
        ("202401", "2024002"),
        ("2024000", "2024002"),
        ("2024001", "2024099"),
        ("2024001", "2024002' OR true"),
        (2024001, 2024002),
    ],
)
def test_invalid_range_raises(start, end):
    with pytest.raises(InvalidPeriodError):
        PeriodRange(start, end)


def test_range_spans_years_and_includes_year_end_periods(spark):
    periods = PeriodRange("2023012", "2024001")
    candidates = ["2023011", "2023012", "2023013", "2024001", "2024002"]
    df = make_df(spark, "fisc_per string", *((period,) for period in candidates))
    assert values(periods.select(df)) == [("2023012",), ("2023013",), ("2024001",)]
    assert [period for period in candidates if period in periods] == candidates[1:4]
    assert periods.from_year_start() == PeriodRange("2023001", "2024001")
    assert ALL_PERIODS.from_year_start() == ALL_PERIODS


def test_select_years_filters_to_years_in_range(spark):
    years = make_df(spark, "fisc_year int", (2022,), (2023,), (2024,), (2025,))
    assert values(PeriodRange("2023012", "2024001").select_years(years)) == [
        (2023,),
        (2024,),
    ]


def test_resolve_periods_falls_back_to_as_of_date(calendar):
    day = date(2024, 1, 26)
    assert resolve_periods(calendar, "", "", day) == PeriodRange("2024001", "2024001")
    assert resolve_periods(calendar, as_of=day, lag_days=30) == PeriodRange(
        "2023012", "2023012"
    )
    assert resolve_periods(calendar, "2023001", "2023002", day) == PeriodRange(
        "2023001", "2023002"
    )


@pytest.mark.parametrize(
    "given", [{}, {"start": "2024001"}, {"as_of": date(2030, 1, 1)}]
)
def test_incomplete_range_or_date_outside_calendar_raises(calendar, given):
    with pytest.raises(InvalidPeriodError):
        resolve_periods(calendar, **given)


def test_utc_date_ignores_the_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Manila"})
    timestamps = make_df(
        spark, "moment timestamp", ("2024-03-01 23:59:59Z",), ("1969-12-31 23:00:00Z",)
    )
    dates = timestamps.select(utc_date("moment").alias("day"))
    assert values(dates) == [(date(1969, 12, 31),), (date(2024, 3, 1),)]


def test_sql_binds_periods_and_parameters(spark, tiny):
    inputs = Inputs(spark, tiny, PeriodRange("2024001", "2024003"))
    query = "SELECT fisc_per, :note AS note FROM {fiscal_periods} WHERE fisc_per > :start_period"
    assert values(inputs.sql(query, {"note": "it's"})) == [
        ("2024002", "it's"),
        ("2024003", "it's"),
    ]
