"""The fully allocated line fact table, an alternative to the standard one.

The standard fact keeps uploaded discounts and the sales curve on adjustment rows and excludes
support costs. This one allocates all of them to billing lines, so a line's operating profit is net
of every discount and overhead. Amounts with no matching line go to one 'unallocated' row per
period, so totals still reconcile. Equipment costs are excluded.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import apply_tolerance, total
from marginflow.operators.columns import (
    derive_columns,
    as_doubles,
    select_by_name,
    union_by_name,
    aggregate_by,
    sums,
)
from marginflow.operators.placement import TASK_COL
from marginflow.plans.lines import (
    adjustments,
    cogs,
    discounts,
    fact,
    overheads,
    volumes,
)
from marginflow.plans.lines.waterfall import (
    MEASURE_BY_DISCOUNT_TYPE,
    with_revenue,
    build_zero_fill_exprs,
)
from marginflow.plans.pricing import uploads
from marginflow.plans.pricing.conditions import REBATE_AMOUNTS
from marginflow.plans.volume.mix import CELL_KEY
from marginflow.sources.scratch import stage

if TYPE_CHECKING:
    from marginflow.plans.books import Books

AMOUNTS_TO_ALLOCATE = (*discounts.CELL_DISCOUNTS, *overheads.SUPPORT_POOLS)
ALLOCATED_MEASURES = (
    *(
        name
        for name in fact.FACT_MEASURES
        if name not in (*cogs.PORTFOLIO_MEASURES, "cold_drink_operations")
    ),
    *overheads.SUPPORT_POOLS,
    *overheads.SUPPORT_TOTALS,
)


def build_allocated_fact(books: Books, by_period: bool = False) -> DataFrame:
    """Allocate discounts and support costs to lines, adding adjustment rows for the remainder."""
    cells, material_costs, *_ = books.gather(
        lambda: stage(_build_cell_amounts(books), "cell-amounts"),
        lambda: books.material_rates(*cogs.STANDARD_REQUIRED_COLUMNS),
        books.logistics_factors,
        books.hot_cells,
        books.cell_placement,
    )
    df = derive_columns(
        fact.build_invoiced_lines(
            books, cells, books.key_account_cells(), by_period=by_period
        ),
        source="'line'",
        **as_doubles(*volumes.VOLUMES),
        **volumes.build_line_share_exprs(
            *AMOUNTS_TO_ALLOCATE, *fact.COMMERCIAL_MEASURES
        ),
    )
    df = cogs.with_standard_cogs(
        with_allocated_revenue(df), books.costs(), material_costs
    )

    sources = {
        "revenue_adj": adjustments.build_revenue_rows(
            books.inputs.feeds, books.inputs.sheets
        ),
        "ledger": adjustments.build_ledger_rows(books.period_pools()).drop(
            "dfr_sales_curve"
        ),
        "component": books.component_totals(),
        "unallocated": _derive_measures(_compute_unallocated_amounts(books, cells)),
    }
    adjustment_rows = adjustments.union_adjustment_rows(sources, by_period)
    df = fact.assemble_fact(books, df, adjustment_rows, ALLOCATED_MEASURES, by_period)
    return select_by_name(df, *fact.FACT_ATTRIBUTES, *ALLOCATED_MEASURES, TASK_COL)


def with_allocated_revenue(lines: DataFrame) -> DataFrame:
    """Add revenue net of all discounts, counting each rebate once under its discount type.

    `dfr_from_rms` and `dfr_memos` repeat rebates and memos for information only.
    """
    return derive_columns(
        with_revenue(_derive_measures(lines)), dfr_from_rms="rms_total"
    )


def _build_cell_amounts(books: Books) -> DataFrame:
    """Sum the amounts to allocate per cell and flag cells with lines. Null keys match no lines."""
    charges = (books.marketing_charges, books.selling_charges, books.support_charges)
    amount_dfs = books.gather(books.cell_discounts, lambda: books.cascade(*charges))
    billed_cells = select_by_name(
        volumes.filter_line_records(books.cell_totals()), *CELL_KEY
    ).dropna()
    return aggregate_by(
        union_by_name(*amount_dfs, derive_columns(billed_cells, has_lines="true")),
        CELL_KEY,
        has_lines="any(has_lines)",
        **sums(*AMOUNTS_TO_ALLOCATE, *fact.COMMERCIAL_MEASURES),
    )


def _derive_measures(df: DataFrame) -> DataFrame:
    """Merge memos, rebates and uploaded discounts by type, and add support service totals."""
    df = derive_columns(
        df,
        **build_zero_fill_exprs(
            df, [*REBATE_AMOUNTS, *MEASURE_BY_DISCOUNT_TYPE.values()]
        ),
    )
    df = derive_columns(
        discounts.with_off_invoice_measures(df),
        dfr_variable_disc="variable_memo - var_disc_rms",
        dfr_from_rms="0D",
        dfr_memos="total_memo + uploaded_memo",
    )
    merged = {
        measure: f"{measure} + {name}"
        for name, measure in MEASURE_BY_DISCOUNT_TYPE.items()
    }
    return derive_columns(df, **merged, **overheads.SUPPORT_TOTALS)


def _compute_unallocated_amounts(books: Books, cells: DataFrame) -> DataFrame:
    """Subtract the amounts allocated to cells with lines from each period's source totals."""
    feeds = books.inputs.feeds
    source_amounts = union_by_name(
        uploads.aggregate_price_adjustments(feeds),
        uploads.aggregate_off_invoice_discounts(feeds, ["fisc_per"]),
        uploads.aggregate_uploaded_memos(feeds),
        books.memos(),
        adjustments.build_ledger_rows(books.period_pools()),
        overheads.pivot_support_pools(books.support_pools()),
    )
    allocated_amounts = cells.filter("has_lines")
    signed_amounts = union_by_name(
        derive_columns(source_amounts, sign="1D"),
        derive_columns(allocated_amounts, sign="-1D"),
    )
    residuals = {
        name: apply_tolerance(total(F.col("sign") * F.col(name)), 0.005)
        for name in AMOUNTS_TO_ALLOCATE
    }
    return aggregate_by(signed_amounts, ["fisc_per"], **residuals)
