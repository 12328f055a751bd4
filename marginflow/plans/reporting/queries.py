"""Reporting queries over all periods in a folder of input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginflow.plans import jobs
from marginflow.plans.books import Books
from marginflow.plans.lines.fact import FACT_KEY, STATEMENT_MEASURES
from marginflow.plans.reporting import currency, long_form
from marginflow.sources.warehouse import Warehouse


def pnl_long(spark: SparkSession, folder: str) -> DataFrame:
    """Return the long-format P&L: one row per fact row and item, in local and group currency."""
    return jobs.LONG_STATEMENT.trial(spark, folder).drop("written_by")


def equipment_pnl_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the equipment cost rows of the long-format P&L."""
    return jobs.EQUIPMENT_STATEMENT.trial(spark, folder).select(
        "fisc_per",
        "customer",
        "material",
        "scenario",
        "profit_loss_item",
        "profit_loss_component",
        "volume",
        "amount_lc",
        "currency_lc",
        "amount_gc",
        "currency_gc",
    )


def full_statement_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full long-format P&L and return control totals, counting equipment cost once."""
    books = Books.open(spark, folder)
    warehouse = Warehouse.scratch(spark)
    for job in (
        jobs.build_long_statement_job(long_form.ALL_ITEMS),
        jobs.EQUIPMENT_STATEMENT,
    ):
        job.publish(books, warehouse)
    return long_form.aggregate_item_totals(
        warehouse.read(jobs.LONG_STATEMENT.table.name)
    )


def customer_ytd_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return year-to-date revenue, margin and profit per customer at each period end."""
    return Books.open(spark, folder).customer_year_to_date()


def negative_customer_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers with negative year-to-date revenue, margin or profit."""
    return jobs.NEGATIVE_PERFORMANCE.trial(spark, folder)


def negative_performance_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return long-format P&L rows for loss-making customers, with common master data attributes."""
    books = Books.open(spark, folder)
    warehouse = Warehouse.scratch(spark)
    books.written("line_fact", *FACT_KEY, *STATEMENT_MEASURES)
    upstream_jobs = (jobs.LONG_STATEMENT, jobs.NEGATIVE_PERFORMANCE)
    books.gather(*(partial(job.publish, books, warehouse) for job in upstream_jobs))
    return jobs.publish_loss_maker_view(books.inputs, warehouse).select(
        *FACT_KEY,
        "profit_loss_item",
        "volume",
        "amount_lc",
        "amount_gc",
        "negative_revenue",
        "negative_gp",
        "negative_fdm",
        "negative_op",
        "customer_name",
        "sales_grp",
        "channel",
        "material_description",
        "major_brand",
        "package",
        "period_label",
        "period_end",
    )


def reporting_view_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored management statement after a full refresh."""
    return jobs.MANAGEMENT_STATEMENT.trial(spark, folder)


def currency_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Translate billed revenue per period and customer into group currency."""
    books = Books.open(spark, folder)
    return currency.translate_customer_revenue(
        books.inputs.records, books.exchange_rates()
    )
