"""Assign discounts to billing lines by billing document, or by volume when there is no document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.operators.columns import (
    derive_columns,
    as_doubles,
    select_by_name,
    union_by_name,
    aggregate_by,
    sums,
)
from marginflow.operators.joins import lookup, lookup_small
from marginflow.operators.placement import TASK_COL, Placement, keys_with_task
from marginflow.plans.pricing import uploads
from marginflow.plans.pricing.conditions import (
    INVOICE_AMOUNTS,
    INVOICE_DISCOUNTS,
    MEMO_AMOUNTS,
    REBATE_AMOUNTS,
    is_item_level_period,
)
from marginflow.plans.volume.mix import CELL_KEY

REBATE_JOIN_KEY = ("ref_docnum", "material")
INVOICE_JOIN_KEY = (
    *REBATE_JOIN_KEY,
    "sales_docnum",
    "match_item",
    "customer",
    "plant",
    "profit_center",
    "fisc_per",
)
CELL_DISCOUNTS = (
    "ipp_discount",
    *rules.DISCOUNT_TYPES,
    "typed_total",
    "uploaded_memo",
    *MEMO_AMOUNTS,
    "dfr_sales_curve",
)


def _with_item_join_key(df: DataFrame) -> DataFrame:
    """Add the `match_item` join key: the sales item after the cutover, a constant before it.

    This lets a single equi-join cover the periods on both sides of the cutover.
    """
    item_key = F.when(is_item_level_period(), F.col("sales_itemnum")).otherwise(0)
    return df.withColumn("match_item", item_key)


def _prepare_invoices_for_join(invoice_totals: DataFrame) -> DataFrame:
    invoices = _with_item_join_key(invoice_totals).withColumnRenamed(
        "bill_docnum", "ref_docnum"
    )
    return select_by_name(
        invoices, *keys_with_task(invoices, INVOICE_JOIN_KEY), *INVOICE_AMOUNTS
    )


def with_invoice_conditions(lines: DataFrame, invoice_totals: DataFrame) -> DataFrame:
    """Join each line to the on-invoice amounts of its document or item, without prorating."""
    joined = lookup(
        _with_item_join_key(lines),
        _prepare_invoices_for_join(invoice_totals),
        INVOICE_JOIN_KEY,
    )
    return derive_columns(joined, **as_doubles(*INVOICE_AMOUNTS)).drop("match_item")


def _prepare_rebates_for_join(rebates: DataFrame) -> DataFrame:
    return derive_columns(
        rebates.withColumnRenamed("bill_docnum", "ref_docnum"),
        **as_doubles(*REBATE_AMOUNTS),
    )


def with_rebates(lines: DataFrame, rebates: DataFrame) -> DataFrame:
    """Join each line to the rebates of its document and material, without prorating."""
    return derive_columns(
        lookup(lines, _prepare_rebates_for_join(rebates), REBATE_JOIN_KEY),
        **as_doubles(*REBATE_AMOUNTS),
    )


def copartition_rebates(
    rebates: DataFrame, records: DataFrame, placement: Placement
) -> DataFrame:
    """Replicate each rebate once to every task with a record of its document and material.

    Rebates have no customer or period, so their tasks are looked up from the records' join keys.
    """
    task_keys = select_by_name(
        placement.label(records), *REBATE_JOIN_KEY, TASK_COL
    ).dropna()
    return placement.place(
        lookup(task_keys, _prepare_rebates_for_join(rebates), REBATE_JOIN_KEY, "inner")
    ).distinct()


def replicate_to_cells(amounts: DataFrame, cells: DataFrame) -> DataFrame:
    """Replicate amounts to every cell with the same customer and period, without prorating."""
    join_key = ["customer", "fisc_per"]
    customer_amounts = derive_columns(
        amounts,
        **as_doubles(*(name for name in amounts.columns if name not in join_key)),
    )
    return cells.join(customer_amounts, join_key)


def with_off_invoice_measures(lines: DataFrame) -> DataFrame:
    """Derive the off-invoice measures from each line's rebates and allocated memo amounts."""
    return derive_columns(
        lines,
        dfr_fixed_disc="fixed_memo",
        dfr_variable_disc="variable_memo + var_disc_rms",
        dfr_pickup_disc="pickup_memo",
        dfr_promo_disc="promo_memo",
        dfr_memos="total_memo",
        dfr_from_rms="rms_total",
        dfr_dmi="0 - dmi_rms",
    )


def cell_discounts(
    feeds: DataFrame, memos: DataFrame, period_pools: DataFrame, customer_mix: DataFrame
) -> DataFrame:
    """Allocate discounts that have no billing document to customer and material.

    Uploads are already at that grain. Memos are allocated by share of the customer's financial
    volume, and the sales curve by share of the period's total financial volume.
    """
    joined = lookup(customer_mix, memos, ["customer", "fisc_per"])
    joined = lookup_small(
        joined, period_pools.select("fisc_per", "sales_curve"), ["fisc_per"]
    )
    allocated = joined.selectExpr(
        *CELL_KEY,
        *(f"{name} * mix_cust_total_uc AS {name}" for name in MEMO_AMOUNTS),
        "-sales_curve * mix_total_uc AS dfr_sales_curve",
    )
    all_discounts = union_by_name(
        allocated,
        uploads.aggregate_price_adjustments(feeds),
        uploads.aggregate_off_invoice_discounts(feeds),
        uploads.aggregate_uploaded_memos(feeds),
    )
    return aggregate_by(
        derive_columns(all_discounts, **as_doubles(*CELL_DISCOUNTS)),
        CELL_KEY,
        **sums(*CELL_DISCOUNTS),
    )


def summarise_invoice_matches(lines: DataFrame, invoice_totals: DataFrame) -> DataFrame:
    """Summarise on-invoice discounts per period by whether they match zero, one or many lines."""
    line_counts = aggregate_by(
        _with_item_join_key(lines), INVOICE_JOIN_KEY, lines="count(*)"
    )
    condition_groups = derive_columns(
        lookup(
            _prepare_invoices_for_join(invoice_totals), line_counts, INVOICE_JOIN_KEY
        ).fillna(0, "lines"),
        outcome="CASE lines WHEN 0 THEN 'unmatched' WHEN 1 THEN 'once' ELSE 'repeated' END",
        discount=" + ".join(INVOICE_DISCOUNTS),
    )
    return aggregate_by(
        condition_groups,
        ["fisc_per", "outcome"],
        condition_groups="count(*)",
        matched_lines="sum(lines)",
        billed_discount="sum(discount)",
        discount_on_lines="sum(lines * discount)",
    )
