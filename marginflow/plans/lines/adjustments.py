"""Adjustment rows of the line fact table, for amounts not tied to a billing line."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import total
from marginflow.operators.columns import (
    derive_columns,
    as_doubles,
    union_by_name,
    aggregate_by,
)
from marginflow.plans.lines.waterfall import MEASURE_BY_DISCOUNT_TYPE, with_revenue
from marginflow.plans.pricing import uploads
from marginflow.plans.volume.mix import CELL_KEY
from marginflow.sources.inputs import feed

ADJUSTMENT_KEY = ("source", "fisc_per", "customer", "material", "trade_grp")


def build_discount_rows(feeds: DataFrame) -> DataFrame:
    """Aggregate uploaded discounts and historical memos per cell, using the fact's measure names."""
    aggregates_by_type = uploads.build_discount_aggregates(MEASURE_BY_DISCOUNT_TYPE)
    return aggregate_by(
        feed(feeds, *uploads.DISCOUNT_FEEDS),
        CELL_KEY,
        **{
            measure: aggregates_by_type[name]
            for name, measure in MEASURE_BY_DISCOUNT_TYPE.items()
        },
        dfr_memos=total(-F.col("amount"), where=F.col("feed") == "memo"),
    )


def build_revenue_rows(feeds: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return manual gross revenue adjustments per period and trade group."""
    return uploads.aggregate_revenue_adjustments(feeds, sheets).select(
        "fisc_per", "trade_grp", "revenue_adj"
    )


def build_ledger_rows(period_pools: DataFrame) -> DataFrame:
    """Return ledger-only discounts and revenue, negated to match the P&L sign convention."""
    return period_pools.selectExpr(
        "fisc_per",
        "-ctm AS dfr_ctm",
        "-sales_curve AS dfr_sales_curve",
        "-other_revenue AS other_rev",
    )


def union_adjustment_rows(
    sources: Mapping[str, DataFrame], by_period: bool = False
) -> DataFrame:
    """Union all sources, tagging each row with its `source` name, and add revenue subtotals."""
    combined = union_by_name(
        *(df.withColumn("source", F.lit(name)) for name, df in sources.items())
    )
    measures = [name for name in combined.columns if name not in ADJUSTMENT_KEY]
    combined = derive_columns(combined, **as_doubles(*measures))
    return with_revenue(
        combined.hint("rebalance", "fisc_per") if by_period else combined
    )
