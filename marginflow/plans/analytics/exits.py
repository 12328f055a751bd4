"""Simulation of dropping loss-making customers while commercial costs stay fixed.

Their share of the costs is reallocated to the remaining customers, which can trigger further exits.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.operators.columns import aggregate_by
from marginflow.plans.analytics.customers import (
    MARGIN_MEASURES,
    NEGLIGIBLE_VOLUME,
    customer_years,
)
from marginflow.sources.scratch import stage

SHARED_COSTS = ("tme", "selling_expenses", "cold_drink_operations")
MEASURES = (*MARGIN_MEASURES, *SHARED_COSTS)


def simulate_exit_cascade(fact_df: DataFrame) -> DataFrame:
    """Return the exit round, if any, and the final cost allocation rate per year and customer."""
    totals_df = customer_years(fact_df, MEASURES).selectExpr(
        "fisc_year",
        "customer",
        "fdm_after_curve AS margin",
        "mktg_vol_uc AS volume_uc",
        f"{' + '.join(SHARED_COSTS)} AS shared_cost",
        f"customer IS NOT NULL AND mktg_vol_uc > {NEGLIGIBLE_VOLUME} AS takes_part",
    )
    totals_df = stage(totals_df, "customer-years")

    rates_by_year = _compute_wave_rates(totals_df)
    eligible_df = totals_df.filter("takes_part").withColumn(
        "rates", _lookup_by_year(rates_by_year, "array<double>")
    )
    loss_flags_expr = "transform(rates, rate -> margin < rate * volume_uc)"
    return eligible_df.selectExpr(
        "fisc_year",
        "customer",
        "margin",
        "volume_uc",
        f"int(nullif(array_position({loss_flags_expr}, true), 0)) AS exit_round",
        "element_at(rates, coalesce(exit_round, -1)) AS final_rate",
    )


def _compute_wave_rates(totals_df: DataFrame) -> dict[int, list[float]]:
    """Compute each year's cost per unit case by round, until exits stop or no customers remain.

    A customer is active if its margin covers the highest rate so far. Each round is therefore a
    single aggregation by year, and no per-customer state is carried between rounds.
    """
    rates_by_year: dict[int, list[float]] = defaultdict(list)
    active_counts: dict[int, int] = {}
    is_active = "takes_part AND (hurdle IS NULL OR margin >= hurdle * volume_uc)"
    while True:
        max_rate = _lookup_by_year(
            {year: max(rates) for year, rates in rates_by_year.items()}, "double"
        )
        yearly_stats = aggregate_by(
            totals_df.withColumn("hurdle", max_rate),
            ["fisc_year"],
            pool="sum(shared_cost)",
            active=f"count_if({is_active})",
            volume=f"sum(volume_uc) FILTER (WHERE {is_active})",
        ).collect()
        unconverged_stats = [
            row
            for row in yearly_stats
            if row.active not in (0, active_counts.get(row.fisc_year))
        ]
        if not unconverged_stats:
            return rates_by_year
        for stats in unconverged_stats:
            active_counts[stats.fisc_year] = stats.active
            rates_by_year[stats.fisc_year].append(stats.pool / stats.volume)


def _lookup_by_year(values_by_year: dict[int, object], data_type: str) -> Column:
    when_exprs = (
        F.when(F.col("fisc_year") == year, F.lit(value))
        for year, value in values_by_year.items()
    )
    return F.coalesce(*when_exprs, F.lit(None).cast(data_type))
