"""Line-level queries over all periods of the input tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from marginflow.functions.arithmetic import QUANTITY_TOTAL_TYPE
from marginflow.operators.columns import (
    derive_columns,
    select_by_name,
    union_by_name,
    aggregate_by,
    sums,
)
from marginflow.operators.placement import TASK_COL, keys_with_task
from marginflow.plans import jobs
from marginflow.plans.books import Books
from marginflow.plans.lines import (
    cogs,
    discounts,
    fact,
    logistics,
    overheads,
    volumes,
    waterfall,
)
from marginflow.plans.lines.allocated import ALLOCATED_MEASURES
from marginflow.plans.volume.mix import CELL_KEY


def _select_line_measures(rows: DataFrame, *measures: str) -> DataFrame:
    return select_by_name(rows, "line_id", "fisc_per", *measures)


def line_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Return billing lines with volumes and volume share within customer, material and period."""
    books = Books.open(spark, folder)
    case_columns = [f"{kind}_vol_pc" for kind in volumes.VOLUME_KINDS]
    df = books.with_volumes(books.lines())
    df = derive_columns(
        df, **{name: f"CAST({name} AS {QUANTITY_TOTAL_TYPE})" for name in case_columns}
    )
    return select_by_name(
        df, "line_id", *volumes.LINE_ATTRIBUTES, *volumes.VOLUMES, "line_vol_mix"
    )


def line_gross_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return base price, gross revenue and on-invoice discounts for each line."""
    books = Books.open(spark, folder)
    df = discounts.with_invoice_conditions(books.lines(), books.invoice_totals())
    return _select_line_measures(
        waterfall.with_revenue(df),
        "base_price_adj",
        "base_price_excl_excise",
        "excise_from_copa",
        "base_price",
        "gross_revenue",
        "gross_wholesale_price",
        *waterfall.ON_INVOICE_MEASURES,
        "total_disc_oninv",
    )


def line_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return off-invoice discounts, net sales revenue and surcharges for each line."""
    books = Books.open(spark, folder)
    return _select_line_measures(
        fact.build_net_revenue_lines(books),
        "gross_revenue",
        "total_disc_oninv",
        "dfr_fixed_disc",
        "dfr_variable_disc",
        "dfr_pickup_disc",
        "dfr_promo_disc",
        "dfr_from_rms",
        "dfr_dmi",
        "total_disc_offinv",
        "total_discounts",
        "nsr_after_curve",
        "other_rev_cust",
    )


def line_mix_discount_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate cell-, customer- and period-level discounts to lines by volume."""
    books = Books.open(spark, folder)
    cell_discounts, _ = books.gather(books.cell_discounts, books.hot_cells)
    cell_discounts = cell_discounts.withColumnsRenamed(
        {"typed_total": "off_invoice_disc", "total_memo": "memo_disc"}
    )
    variable_disc_col = "variable_disc_oninv"
    customer_totals = aggregate_by(
        books.invoice_totals(), ["fisc_per", "customer"], **sums(variable_disc_col)
    )
    invoice_discounts = discounts.replicate_to_cells(
        customer_totals, books.billed_cells()
    )
    df = books.with_volumes(books.lines(), cell_discounts, invoice_discounts)
    measures = (
        "ipp_discount",
        "off_invoice_disc",
        "memo_disc",
        "dfr_sales_curve",
        variable_disc_col,
    )
    return _select_line_measures(
        derive_columns(df, **volumes.build_line_share_exprs(*measures)), *measures
    )


def line_standard_cogs(spark: SparkSession, folder: str) -> DataFrame:
    """Return excise, concentrate and production costs for each line at standard rates."""
    books = Books.open(spark, folder)
    lines, material_costs = books.gather(
        lambda: fact.prepare_lines_for_costing(books),
        lambda: books.material_rates(*cogs.STANDARD_REQUIRED_COLUMNS),
    )
    df = cogs.with_standard_cogs(lines, books.costs(), material_costs)
    return _select_line_measures(df, *cogs.STANDARD_MEASURES)


def line_portfolio_cogs(spark: SparkSession, folder: str) -> DataFrame:
    """Return COGS subtotals for each line at actual component rates."""
    books = Books.open(spark, folder)
    lines, material_costs, _ = books.gather(
        lambda: fact.prepare_lines_for_costing(books),
        lambda: books.material_rates(*cogs.PORTFOLIO_REQUIRED_COLUMNS),
        books.logistics_factors,
    )
    df = cogs.with_standard_cogs(
        books.with_logistics(lines), books.costs(), material_costs
    )
    return _select_line_measures(
        cogs.with_portfolio_cogs(df, material_costs),
        "cogs_concentrate_total",
        "cogs_packaging_materials_total",
        "cogs_commodities_total",
        "cogs_excise_total",
        "cogs_imp_mother_sku_upl_total",
        "cogs_variable_total",
        "cogs_fixed_total",
        "cogs_conversion_cost_total",
        "total_cogs_portfolio",
    )


def line_logistics_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return haulage, delivery and warehouse costs for each line."""
    books = Books.open(spark, folder)
    return _select_line_measures(
        books.with_logistics(books.lines()), *logistics.LOGISTICS_MEASURES
    )


def trade_marketing_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return trade marketing expense for each line, with and without its phasing curve."""
    books = Books.open(spark, folder)
    total_col = "tme_incl_curve"
    df = derive_columns(
        books.lines_bearing(books.marketing_charges),
        **{total_col: waterfall.MARGIN_EXPRS[total_col]},
    )
    return _select_line_measures(df, *overheads.MARKETING_MEASURES, total_col)


def selling_expense_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the selling expenses allocated to each line."""
    books = Books.open(spark, folder)
    return _select_line_measures(
        books.lines_bearing(books.selling_charges), *overheads.SELLING_MEASURES
    )


def support_service_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the support costs allocated to each line, broken down by service."""
    books = Books.open(spark, folder)
    return _select_line_measures(
        books.lines_bearing(books.support_charges), *overheads.SUPPORT_POOLS
    )


def support_service_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's allocated cost totals for corporate functions and other subsidiaries."""
    df = derive_columns(
        support_service_detail(spark, folder), **overheads.SUPPORT_TOTALS
    )
    return _select_line_measures(
        df, "corporate_functions", "other_subs", "support_services"
    )


def fact_adjustment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line fact rows that are not tied to a billing line."""
    return select_by_name(
        fact.build_adjustment_rows(Books.open(spark, folder)),
        "source",
        "fisc_per",
        "customer",
        "material",
        "trade_grp",
        "gross_revenue",
        "total_discounts",
        "dfr_sales_curve",
        "other_rev",
        "misc_revenue",
        "discounts_not_used",
        "cold_drink_operations",
    )


def line_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the P&L measures of the line fact table, from volume down to operating profit."""
    return select_by_name(
        jobs.LINE_FACT.trial(spark, folder), *fact.FACT_KEY, *fact.STATEMENT_MEASURES
    )


def line_fact_allocated_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact variant that also allocates uploaded discounts and support costs to lines."""
    df = Books.open(spark, folder).line_fact_allocated(by_period=True)
    return select_by_name(df, *fact.FACT_KEY, *ALLOCATED_MEASURES)


def gross_to_net_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Return each step from base price to net revenue by customer, material and period."""
    books = Books.open(spark, folder)
    total_exprs = sums(*waterfall.GROSS_TO_NET)
    df = select_by_name(fact.line_fact(books), *CELL_KEY, *total_exprs, TASK_COL)
    if books.hot_cells():
        # Lines in skewed cells have no task ID. Pre-aggregate them before shuffling to one task.
        pre_aggregated = aggregate_by(
            df.filter(f"{TASK_COL} IS NULL"), CELL_KEY, **total_exprs
        )
        df = union_by_name(df.filter(f"{TASK_COL} IS NOT NULL"), pre_aggregated)
    df = books.cell_placement().place(df.drop(TASK_COL))
    return aggregate_by(df, keys_with_task(df, CELL_KEY), **total_exprs).drop(TASK_COL)
