"""Short-term volume forecasts per material.

A period's *exposure* is its delivery days times its seasonal index. Seasonality is estimated
across all materials, because most sell too irregularly to estimate it individually. A material's
forecast is its recent volume per unit of exposure, times the forecast period's exposure.
"""

from collections import defaultdict
from statistics import fmean

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import quantity_total, ratio_or_zero, total
from marginflow.functions.records import is_finished_good
from marginflow.operators.columns import aggregate_by
from marginflow.operators.joins import lookup_small
from marginflow.sources.scratch import stage

BASELINE_PERIODS = 12
# Exponential decay factor: the weight of a period relative to the next one.
DECAY = 0.9
# Prior weight, in periods, that shrinks each seasonal index toward 1 when history is short.
SEASON_PRIOR = 0.5


def backtest(records: DataFrame, calendar: DataFrame, horizon: int = 3) -> DataFrame:
    """Hold out the latest `horizon` periods and return their forecasts, actuals and a baseline.

    The baseline is the mean of the last twelve training periods.
    """
    volumes = aggregate_by(
        records.filter(is_finished_good()).dropna(subset="material"),
        ["fisc_per", "material"],
        actual_pc=quantity_total("physical_case_qty"),
    )
    volumes = stage(volumes, "material-history")
    period_totals = aggregate_by(volumes, ["fisc_per"], cases="double(sum(actual_pc))")
    period_totals = lookup_small(
        period_totals, calendar.select("fisc_per", "routing_days"), ["fisc_per"]
    )
    periods = sorted(period_totals.collect(), key=lambda period: period.fisc_per)

    exposures = _compute_period_exposures(periods, len(periods[:-horizon]))
    train_periods = list(exposures)[:-horizon]
    test_periods = list(exposures)[-horizon:]
    recent_periods = train_periods[-BASELINE_PERIODS:]
    weights = {period: DECAY**lag for lag, period in enumerate(reversed(train_periods))}
    weighted_exposure = sum(
        weights[period] * exposures[period] for period in train_periods
    )

    # Cast weights to decimal so that the sum, and therefore the forecast, is deterministic.
    weighted_cases = total(
        F.col("actual_pc") * _lookup_by_period(weights).cast("decimal(7,6)")
    )
    recent_cases = total("actual_pc", where=F.col("fisc_per").isin(recent_periods))
    models = aggregate_by(
        volumes.filter(F.col("fisc_per").isin(train_periods)),
        ["material"],
        baseline_pc=ratio_or_zero(recent_cases, F.lit(len(recent_periods))),
        level=F.greatest(
            ratio_or_zero(weighted_cases, F.lit(weighted_exposure)), F.lit(0.0)
        ),
    )
    forecast_grid = models.withColumn(
        "fisc_per", F.explode(F.lit(test_periods).cast("array<string>"))
    )
    return forecast_grid.join(volumes, ["fisc_per", "material"], "left").select(
        "fisc_per",
        "material",
        F.zeroifnull("actual_pc").alias("actual_pc"),
        "baseline_pc",
        (F.col("level") * _lookup_by_period(exposures)).alias("forecast_pc"),
    )


def _compute_period_exposures(periods: list[Row], train_size: int) -> dict[str, float]:
    """Compute each period's exposure, using volumes from only the first `train_size` periods."""
    valid_days = {
        p.fisc_per: p.routing_days for p in periods if (p.routing_days or 0) > 0
    }
    default_days = fmean(valid_days.values()) if valid_days else 1.0
    days = {p.fisc_per: valid_days.get(p.fisc_per, default_days) for p in periods}

    daily_cases = {
        p.fisc_per: max(p.cases, 0) / days[p.fisc_per] for p in periods[:train_size]
    }
    mean_daily_cases = fmean(daily_cases.values()) if daily_cases else 0
    seasonal_ratios = defaultdict(list)
    for period, cases in daily_cases.items():
        seasonal_ratios[period[4:]].append(
            cases / mean_daily_cases if mean_daily_cases else 1.0
        )

    def compute_seasonal_index(period: str) -> float:
        ratios = seasonal_ratios[period[4:]]
        return (sum(ratios) + SEASON_PRIOR) / (len(ratios) + SEASON_PRIOR)

    return {
        period: num_days * compute_seasonal_index(period)
        for period, num_days in days.items()
    }


def _lookup_by_period(values_by_period: dict[str, float]) -> Column:
    periods = F.lit(list(values_by_period)).cast("array<string>")
    values = F.lit(list(values_by_period.values())).cast("array<double>")
    return F.try_element_at(F.map_from_arrays(periods, values), F.col("fisc_per"))
