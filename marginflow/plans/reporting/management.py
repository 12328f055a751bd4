"""Management statement: P&L rolled up along the sales hierarchy, with subtotals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.operators.columns import select_by_name, aggregate_by, sums
from marginflow.operators.joins import lookup

MEASURES = (
    "mktg_vol_uc",
    "gross_revenue",
    "total_discounts",
    "revenue_after_curve",
    "total_cogs",
    "fdm_after_curve",
    "operating_profit",
)


def build_hierarchy_statement(fact: DataFrame, outlets: DataFrame) -> DataFrame:
    """Roll up period totals by the current hierarchy, at `level` 0 (company) to 3 (sales group).

    Missing hierarchy values default to `NOT_ASSIGNED`, so totals reconcile across all levels.
    """
    levels = list(rules.SALES_HIERARCHY)
    customer_totals = aggregate_by(fact, ["fisc_per", "customer"], **sums(*MEASURES))
    with_hierarchy = lookup(
        customer_totals, outlets.select("customer", *levels), ["customer"]
    )
    group_totals = aggregate_by(
        with_hierarchy.fillna(rules.NOT_ASSIGNED, levels),
        ["fisc_per", *levels],
        **sums(*MEASURES),
    )
    grouping_sets = [["fisc_per", *levels[:depth]] for depth in range(len(levels) + 1)]
    rollup = group_totals.groupingSets(grouping_sets, "fisc_per", *levels).agg(
        (len(levels) - sum(F.grouping(name) for name in levels)).alias("level"),
        *(F.sum(name).alias(name) for name in MEASURES),
    )
    return select_by_name(rollup, "fisc_per", "level", *levels, *MEASURES)
