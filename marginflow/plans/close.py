"""Period close orchestration: run all jobs in dependency order, from inputs to published tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import total
from marginflow.functions.periods import FIRST_PERIOD, LAST_PERIOD, resolve_periods
from marginflow.operators.columns import union_by_name, aggregate_by
from marginflow.plans import jobs
from marginflow.plans.books import Books
from marginflow.plans.costing.standard import assert_no_overlap
from marginflow.sources.inputs import Inputs
from marginflow.sources.scratch import passing_tables
from marginflow.sources.warehouse import Warehouse

# The column summed to produce each table's control total.
CONTROL_COLUMNS = {
    "gl_balances": "balance",
    "vol_mix_customer_material": "marketing_vol_uc",
    "vol_mix_sales_hierarchy": "marketing_vol_uc",
    "vol_mix_brand_ytd": "mktg_vol_uc_ytd",
    "vol_mix_material": "total_cogs",
    "equipment_cost_allocation": "cdo_cost",
    "line_fact": "operating_profit",
    "pnl_long": "amount_lc",
    "negative_customer_performance": "operating_profit",
}


def run_close(
    inputs: Inputs,
    target: Warehouse,
    start: str | None = None,
    end: str | None = None,
    as_of: date | None = None,
    refuse_cost_overlaps: bool = False,
) -> DataFrame:
    """Close a period range, defaulting to the period of `as_of`, and return the control totals.

    `target` is the environment to publish to; see `Warehouse.of_environment`. Every job is
    idempotent and overwrites its previous output, so a failed close is recovered by rerunning it.
    """
    books = Books(
        inputs.over(resolve_periods(inputs.calendar, start, end, as_of)), target
    )
    if refuse_cost_overlaps:
        assert_no_overlap(books.cost_coverage_problems())
    with passing_tables(inputs.spark):
        _publish_all(books, target)
    return control_totals(books)


def _publish_all(books: Books, target: Warehouse) -> None:
    """Run each job once its upstream tables are written, running independent jobs concurrently."""

    def publish(*ordered_jobs: jobs.Job) -> None:
        for job in ordered_jobs:
            job.publish(books, target)

    def run_ledger_jobs() -> None:
        publish(jobs.GL_BALANCES)
        books.gather(partial(publish, jobs.EQUIPMENT_COSTS), books.logistics_factors)

    books.gather(
        run_ledger_jobs,
        partial(publish, jobs.BRAND_MIX, jobs.MATERIAL_COSTS),
        partial(publish, jobs.CUSTOMER_MIX),
        partial(publish, jobs.HIERARCHY_MIX),
        books.piece_counts,
        books.item_amounts,
        books.hot_cells,
    )
    publish(jobs.LINE_FACT)
    books.gather(
        partial(publish, jobs.LONG_STATEMENT),
        partial(publish, jobs.NEGATIVE_PERFORMANCE),
    )
    books.gather(
        partial(jobs.publish_loss_maker_view, books.inputs, target),
        partial(publish, jobs.MANAGEMENT_STATEMENT),
    )


def control_totals(books: Books) -> DataFrame:
    """Compute the row count and control total per table and period from the published data."""
    table_totals = (
        aggregate_by(
            books.written(name, "fisc_per", column),
            [F.lit(name).alias("table_name"), "fisc_per"],
            row_count="count(*)",
            control_total=total(column).cast("double"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )
    return union_by_name(*table_totals)


def monthly_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close all periods into an empty scratch warehouse and return the control totals."""
    return run_close(
        Inputs(spark, folder), Warehouse.scratch(spark), FIRST_PERIOD, LAST_PERIOD
    )
