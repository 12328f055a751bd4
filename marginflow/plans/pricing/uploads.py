"""Aggregate discounts and adjustments from uploaded files.

The files use the opposite sign convention to the P&L, so every total is negated. Discount types
must match exactly; a misspelt type is excluded from all per-type columns.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import money_total
from marginflow.operators.columns import derive_columns, select_by_name, aggregate_by
from marginflow.plans.ledger.mappings import with_mapping
from marginflow.plans.volume.mix import CELL_KEY
from marginflow.sources.inputs import feed

DISCOUNT_FEEDS = ("off_invoice", "memo")


def _is_discount(name: str) -> Column:
    """Check whether the row has the given discount type and its feed supports that type."""
    types_by_feed = {
        "off_invoice": rules.DISCOUNT_TYPES,
        "memo": rules.MEMO_DISCOUNTS,
        "revenue_adj": rules.ADJUSTMENT_DISCOUNTS,
    }
    feeds = [source for source, names in types_by_feed.items() if name in names]
    return (F.col("disc_type") == rules.DISCOUNT_TYPES[name]) & F.col("feed").isin(
        feeds
    )


def build_discount_aggregates(names: Iterable[str]) -> dict[str, Column]:
    """Build an aggregate expression for each given discount type."""
    return {
        name: money_total(-F.col("amount"), where=_is_discount(name)) for name in names
    }


def aggregate_off_invoice_discounts(
    feeds: DataFrame, keys: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Sum uploaded discounts and historical memos per key, with one column per discount type.

    `typed_total` is the sum of those columns; `all_total` also includes rows of unknown type.
    """
    aggregates = build_discount_aggregates(rules.DISCOUNT_TYPES)
    discounts = feed(feeds, *DISCOUNT_FEEDS)
    totals = aggregate_by(
        discounts, keys, **aggregates, all_total=money_total(-F.col("amount"))
    )
    totals = derive_columns(totals, typed_total=" + ".join(aggregates))
    return select_by_name(totals, *keys, *aggregates, "typed_total", "all_total")


def aggregate_uploaded_memos(feeds: DataFrame) -> DataFrame:
    """Sum historical memos, including unknown types, as `uploaded_memo` per `CELL_KEY`."""
    return aggregate_by(
        feed(feeds, "memo"), CELL_KEY, uploaded_memo=money_total(-F.col("amount"))
    )


def aggregate_price_adjustments(feeds: DataFrame) -> DataFrame:
    """Sum uploaded base price adjustments as `ipp_discount` per period, customer and material."""
    return aggregate_by(
        feed(feeds, "ipp"), CELL_KEY, ipp_discount=money_total(-F.col("amount"))
    )


def aggregate_revenue_adjustments(feeds: DataFrame, sheets: DataFrame) -> DataFrame:
    """Sum manual gross revenue and discount adjustments by period and profit center trade group."""
    adjustments = feed(feeds, "revenue_adj").drop("trade_grp")
    return aggregate_by(
        with_mapping(adjustments, sheets, "profit_center", "trade_grp"),
        ["fisc_per", "trade_grp"],
        revenue_adj=money_total(-F.col("amnt_gross_rev")),
        **build_discount_aggregates(rules.ADJUSTMENT_DISCOUNTS),
    )
