"""Fiscal period helpers. Periods are `YYYYPPP` strings, which sort chronologically."""

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import ColumnOrName

# Twelve calendar periods, then up to four year-end periods that only the ledger posts to.
_PERIOD_PATTERN = re.compile(r"[0-9]{4}0(0[1-9]|1[0-6])")
FIRST_PERIOD = "0000001"
LAST_PERIOD = "9999016"


class InvalidPeriodError(ValueError):
    """Raised when a job's requested periods are invalid or cannot be resolved."""


@dataclass(frozen=True)
class PeriodRange:
    """Inclusive range of periods from `start` to `end`. An omitted bound is open-ended."""

    start: str = FIRST_PERIOD
    end: str = LAST_PERIOD

    def __post_init__(self) -> None:
        for period in (self.start, self.end):
            if not isinstance(period, str) or not _PERIOD_PATTERN.fullmatch(period):
                raise InvalidPeriodError(
                    f"{period!r} is not a period of the form YYYYPPP"
                )
        if self.start > self.end:
            raise InvalidPeriodError(f"start {self.start} lies after end {self.end}")

    def __contains__(self, period: str) -> bool:
        return (self.start == FIRST_PERIOD or period >= self.start) and (
            self.end == LAST_PERIOD or period <= self.end
        )

    @property
    def is_single(self) -> bool:
        """Whether the range contains exactly one period."""
        return self.start == self.end

    def condition(self) -> Column:
        """Build a range predicate on `fisc_per`, using simple comparisons to allow pushdown."""
        predicate = F.lit(True)
        if self.start != FIRST_PERIOD:
            predicate &= F.col("fisc_per") >= self.start
        if self.end != LAST_PERIOD:
            predicate &= F.col("fisc_per") <= self.end
        return predicate

    def select(self, df: DataFrame) -> DataFrame:
        """Filter the DataFrame to the periods in this range."""
        return df if self == ALL_PERIODS else df.filter(self.condition())

    def select_years(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `fisc_year` overlaps the range, for tables with no period column."""
        if self == ALL_PERIODS:
            return df
        return df.filter(
            F.col("fisc_year").between(int(self.start[:4]), int(self.end[:4]))
        )

    def from_year_start(self) -> "PeriodRange":
        """Extend the range back to the start of its first year, for year-to-date calculations."""
        return PeriodRange(f"{self.start[:4]}001", self.end)


ALL_PERIODS = PeriodRange()


def get_period_for_date(calendar: DataFrame, day: date) -> str:
    """Return the period containing the date, or the earliest match if periods overlap."""
    contains_day = F.lit(day).between(F.col("period_start"), F.col("period_end"))
    period = calendar.filter(contains_day).agg(F.min("fisc_per")).first()[0]
    if period is None:
        raise InvalidPeriodError(f"the fiscal calendar has no period for {day}")
    return period


def resolve_periods(
    calendar: DataFrame,
    start: str | None = None,
    end: str | None = None,
    as_of: date | None = None,
    lag_days: int = 0,
) -> PeriodRange:
    """Return the explicit range if given, otherwise the period containing `as_of - lag_days`.

    The date is passed in rather than read from the system clock, so reruns are deterministic.
    """
    if start and end:
        return PeriodRange(start, end)
    if start or end:
        raise InvalidPeriodError("give both a start and an end period, or neither")
    if as_of is None:
        raise InvalidPeriodError("give a range of periods or a date")
    period = get_period_for_date(calendar, as_of - timedelta(days=lag_days))
    return PeriodRange(period, period)


def year_text(period: ColumnOrName = "fisc_per") -> Column:
    """Extract the period's fiscal year as a four-character string."""
    return F.substring(period, 1, 4)


def fiscal_year(period: ColumnOrName = "fisc_per") -> Column:
    """Extract the period's fiscal year as an integer."""
    return year_text(period).try_cast("int")


def year_start(period: ColumnOrName = "fisc_per") -> Column:
    """Return the first period of the same fiscal year."""
    return F.concat(year_text(period), F.lit("001"))


def year_to_date_window(*keys: str) -> WindowSpec:
    """Build a window from the start of the fiscal year through the current row's period.

    Expects rows pre-aggregated by key and period, so each partition has one row per period.
    """
    return Window.partitionBy(*keys, year_text()).orderBy("fisc_per")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    day_micros = 86_400_000_000
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {day_micros})) div {day_micros}))"
    )
