"""Discount queries over all periods in a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from marginflow.plans.pricing import conditions, uploads
from marginflow.plans.pricing.numbering import publish_numbered_conditions
from marginflow.plans.volume.mix import CELL_KEY
from marginflow.sources.inputs import Inputs
from marginflow.sources.warehouse import Warehouse


def _load_item_amounts(
    spark: SparkSession, folder: str, types: dict[str, tuple]
) -> DataFrame:
    inputs = Inputs(spark, folder)
    return conditions.item_amounts(inputs.billing_items, inputs.conditions, types)


def invoice_condition_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum on-invoice amounts net of tax, per document before the cutover and per item after it."""
    return conditions.invoice_totals(
        _load_item_amounts(spark, folder, conditions.INVOICE_TYPES)
    )


def rebate_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum rebates per billing document and material."""
    return conditions.rebates(
        _load_item_amounts(spark, folder, conditions.REBATE_TYPES)
    )


def memo_condition_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum billed credit and debit memos per period and customer."""
    return conditions.aggregate_billed_memos(
        _load_item_amounts(spark, folder, conditions.MEMO_TYPES)
    )


def off_invoice_discount_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum uploaded discounts and memos by type, per feed, period, customer and material."""
    return uploads.aggregate_off_invoice_discounts(
        Inputs(spark, folder).feeds, ["feed", *CELL_KEY]
    )


def price_adjustment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum uploaded base price adjustments per period, customer and material."""
    return uploads.aggregate_price_adjustments(Inputs(spark, folder).feeds)


def revenue_adjustment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum manual revenue and discount adjustments per period and trade group."""
    inputs = Inputs(spark, folder)
    return uploads.aggregate_revenue_adjustments(inputs.feeds, inputs.sheets)


def condition_row_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return price conditions with a deterministic row number within each item and type."""
    return publish_numbered_conditions(
        Inputs(spark, folder).conditions, Warehouse.scratch(spark)
    )
