"""Build the line fact table: billing lines with all P&L measures, plus adjustment rows.

Tables that scale with business volume are joined first, while the lines have few columns. Small
tables (rates and period totals) are joined after the last shuffle to keep shuffled rows narrow.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from marginflow.operators.columns import (
    derive_columns,
    as_doubles,
    select_by_name,
    union_by_name,
)
from marginflow.operators.placement import TASK_COL
from marginflow.operators.skew import HotGroups
from marginflow.plans.lines import (
    adjustments,
    cogs,
    discounts,
    logistics,
    overheads,
    volumes,
)
from marginflow.plans.lines.waterfall import (
    MARGIN_EXPRS,
    REVENUE_EXPRS,
    REVENUE_INPUTS,
    with_margins,
    with_revenue,
)
from marginflow.plans.pricing import uploads
from marginflow.plans.pricing.conditions import MEMO_AMOUNTS, invoice_totals

if TYPE_CHECKING:
    from marginflow.plans.books import Books

FACT_KEY = ("source", "line_id", "fisc_per", "customer", "material", "trade_grp")
FACT_ATTRIBUTES = (
    *FACT_KEY,
    *(name for name in volumes.LINE_ATTRIBUTES if name not in FACT_KEY),
)
COMMERCIAL_MEASURES = (*overheads.MARKETING_MEASURES, *overheads.SELLING_MEASURES)
FACT_MEASURES = (
    *volumes.VOLUMES,
    "line_vol_mix",
    *REVENUE_INPUTS,
    *REVENUE_EXPRS,
    "dfr_memos",
    "misc_revenue",
    "discounts_not_used",
    "cogs_conctr_licensed",
    "cogs_conctr_other",
    *cogs.STANDARD_MEASURES,
    *cogs.PORTFOLIO_MEASURES,
    *logistics.LOGISTICS_MEASURES,
    *COMMERCIAL_MEASURES,
    "cold_drink_operations",
    *MARGIN_EXPRS,
)
# The measures that make up the management P&L statement.
STATEMENT_MEASURES = (
    "mktg_vol_pc",
    "mktg_vol_uc",
    "financial_vol_pc",
    "financial_vol_uc",
    "gross_revenue",
    "total_discounts",
    "dfr_sales_curve",
    "other_rev",
    "other_rev_cust",
    "other_rev_non_cust",
    "nsr_after_curve",
    "nsr_before_curve",
    "revenue_after_curve",
    "revenue_before_curve",
    "total_cogs",
    "total_cogs_portfolio",
    "delivery_total",
    "warehouse_total",
    "fdm_after_curve",
    "fdm_before_curve",
    "tme",
    "tme_curve",
    "selling_expenses",
    "cold_drink_operations",
    "operating_profit",
)


def build_invoiced_lines(
    books: Books, *cell_tables: DataFrame, by_period: bool = False
) -> DataFrame:
    """Build billing lines with on-invoice conditions, rebates, volumes and cell-level amounts.

    Records and the tables they join to are co-partitioned by cell, with one shuffle each. Hot
    (skewed) cells are too large for one task, so they are shuffled at each step, which can split
    them. With `by_period` they need one more shuffle, because only the non-skewed lines are
    already partitioned by period.
    """
    placement, hot_cells, costs, items = books.gather(
        books.cell_placement, books.hot_cells, books.costs, books.item_amounts
    )
    records = volumes.filter_line_records(books.inputs.records)
    rebates = books.rebates()
    tables = (records, books.inputs.periods.select(items), *cell_tables)

    def build_lines(
        inputs: Iterable[DataFrame], rebates: DataFrame, hot_groups: HotGroups
    ) -> DataFrame:
        input_records, input_items, *input_cell_tables = inputs
        lines = volumes.build_billing_lines(input_records)
        df = discounts.with_invoice_conditions(lines, invoice_totals(input_items))
        df = discounts.with_rebates(df, rebates)
        return volumes.with_volumes(
            df,
            costs,
            hot_groups,
            input_cell_tables,
            lines,
            by_period and bool(hot_groups),
        )

    non_skewed_tables = (
        [hot_cells.outside(table) for table in tables] if hot_cells else tables
    )
    df = build_lines(
        map(placement.place, non_skewed_tables),
        discounts.copartition_rebates(rebates, non_skewed_tables[0], placement),
        HotGroups(hot_cells.keys, None),
    )
    return (
        union_by_name(
            df, build_lines(map(hot_cells.inside, tables), rebates, hot_cells)
        )
        if hot_cells
        else df
    )


def build_net_revenue_lines(
    books: Books, *cell_tables: DataFrame, by_period: bool = False
) -> DataFrame:
    """Build billing lines with volumes, allocated customer memos and revenue."""
    memos, *_ = books.gather(
        books.memos, books.hot_cells, books.cell_placement, books.costs
    )
    memos = discounts.replicate_to_cells(memos, books.billed_cells())
    df = build_invoiced_lines(books, memos, *cell_tables, by_period=by_period)
    df = derive_columns(
        df,
        **as_doubles(*volumes.VOLUMES),
        **volumes.build_line_share_exprs(*MEMO_AMOUNTS),
    )
    return with_revenue(discounts.with_off_invoice_measures(df))


def prepare_lines_for_costing(
    books: Books, *cell_tables: DataFrame, by_period: bool = False
) -> DataFrame:
    """Build billing lines with the inputs for COGS: volume, revenue and customer terms."""
    return build_net_revenue_lines(
        books, books.key_account_cells(), *cell_tables, by_period=by_period
    )


def build_adjustment_rows(books: Books, by_period: bool = False) -> DataFrame:
    """Build the non-billing rows of the statement from uploads, the ledger and equipment costs."""
    feeds = books.inputs.feeds
    sources = {
        "ipp": uploads.aggregate_price_adjustments(feeds),
        "revenue_adj": adjustments.build_revenue_rows(feeds, books.inputs.sheets),
        "discount": adjustments.build_discount_rows(feeds),
        "ledger": adjustments.build_ledger_rows(books.period_pools()),
        "component": books.component_totals(),
        "cdo": books.equipment_cost_per_customer(),
    }
    return adjustments.union_adjustment_rows(sources, by_period)


def line_fact(books: Books, by_period: bool = False) -> DataFrame:
    """Build all lines and adjustment rows with all attributes and measures. No measure is null.

    With `by_period`, rows are partitioned by period and can be written without another shuffle.
    The last column holds the task ID of each co-partitioned line, and null for all other rows.
    """

    def build_commercial_lines() -> DataFrame:
        charges = books.cascade(books.marketing_charges, books.selling_charges)
        df = prepare_lines_for_costing(books, charges, by_period=by_period)
        return derive_columns(
            df, source="'line'", **volumes.build_line_share_exprs(*COMMERCIAL_MEASURES)
        )

    lines, material_costs, adjustment_rows, *_ = books.gather(
        build_commercial_lines,
        lambda: books.material_rates(*cogs.PORTFOLIO_REQUIRED_COLUMNS),
        lambda: build_adjustment_rows(books, by_period),
        books.logistics_factors,
        books.hot_cells,
        books.cell_placement,
        books.item_amounts,
    )
    lines = cogs.with_standard_cogs(lines, books.costs(), material_costs)
    df = assemble_fact(books, lines, adjustment_rows, FACT_MEASURES, by_period)
    df = cogs.with_portfolio_cogs(df, material_costs)
    return select_by_name(df, *FACT_ATTRIBUTES, *FACT_MEASURES, TASK_COL)


def assemble_fact(
    books: Books,
    lines: DataFrame,
    adjustment_rows: DataFrame,
    measures: tuple[str, ...],
    sort_for_storage: bool = False,
) -> DataFrame:
    """Union costed lines with adjustment rows, then add logistics, margins and profit.

    Schemas are aligned by filling missing attributes with null and missing measures with 0. The
    union is deliberately placed midway through the calculations: it splits Spark's generated code
    in two, as a single codegen stage would be too large for the JVM to compile.

    `sort_for_storage` sorts lines within each partition by material and quantity. Most costs are
    derived from those two, so equal values end up adjacent and compress well.
    """
    available_columns = {*lines.columns, *adjustment_rows.columns}
    defaults = dict.fromkeys([*FACT_ATTRIBUTES, TASK_COL], "NULL")
    defaults |= {name: "0D" for name in measures if name in available_columns}

    def align_schema(df: DataFrame) -> DataFrame:
        existing_columns = set(df.columns)
        exprs = (
            name if name in existing_columns else f"{defaults[name]} AS {name}"
            for name in defaults
        )
        return df.selectExpr(*exprs)

    lines = align_schema(lines)
    if sort_for_storage:
        lines = lines.sortWithinPartitions(
            "material", "financial_vol_pc", "mktg_vol_pc", "plant"
        )
    return with_margins(
        books.with_logistics(lines.union(align_schema(adjustment_rows)))
    )
