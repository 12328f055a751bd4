"""Idempotent jobs that each publish one table. Reruns never duplicate rows."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginflow import rules
from marginflow.functions.periods import resolve_periods
from marginflow.operators.columns import aggregate_by, sums
from marginflow.plans import tables
from marginflow.plans.books import Books
from marginflow.plans.reporting.long_form import EQUIPMENT_ITEM
from marginflow.plans.reporting.performance import NEGATIVE_PERFORMANCE_DETAIL_SQL
from marginflow.sources.inputs import Inputs
from marginflow.sources.schemas import INPUT_TABLES
from marginflow.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

NEGATIVE_PERFORMANCE_VIEW = "negative_performance"


@dataclass(frozen=True)
class Job:
    """A job that computes a DataFrame from `Books` and writes it to a target table.

    Tables partitioned by period are overwritten only for the run's periods; other tables are
    overwritten in full. `owns` holds the column values that identify the job's rows in a shared
    table. `report` summarises the written rows as one log line per period.
    """

    table: TableSpec
    compute: Callable[[Books], DataFrame]
    owns: Mapping[str, str] = field(default_factory=dict)
    report: Callable[[Books, DataFrame], DataFrame] | None = None
    lag_days: int = 0
    regroup: bool = True

    def run(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        start: str | None = None,
        end: str | None = None,
        as_of: date | None = None,
    ) -> DataFrame:
        """Run for a period range, or else the `as_of` period, reading upstream jobs' tables."""
        periods = resolve_periods(inputs.calendar, start, end, as_of, self.lag_days)
        return self.publish(Books(inputs.over(periods), warehouse), warehouse)

    def trial(self, spark: SparkSession, folder: str) -> DataFrame:
        """Run for all periods directly from the input tables, writing to a scratch warehouse."""
        return self.publish(Books.open(spark, folder), Warehouse.scratch(spark))

    def publish(self, books: Books, warehouse: Warehouse) -> DataFrame:
        """Write the job's output for the periods in `books`, then read it back and return it."""
        df = self.compute(books)
        periods = books.inputs.periods
        if self.table.partition_by:
            table = warehouse.table(self.table)
            table.replace_periods(df, periods, self.regroup, **self.owns)
            published = periods.select(table.read(**self.owns))
        else:
            table = warehouse.versioned_table(self.table)
            table.write(df)
            published = table.read()
        log.info("wrote %s for %s to %s", table.name, periods.start, periods.end)
        if self.report:
            for row in sorted(self.report(books, published).collect()):
                log.info("%s: %s", table.name, row.asDict())
        return published


def _summarise_volume_by_period(_: Books, fact: DataFrame) -> DataFrame:
    return aggregate_by(
        fact, ["fisc_per"], rows="count(*)", **sums("mktg_vol_pc", "mktg_vol_uc")
    )


GL_BALANCES = Job(tables.GL_BALANCES, Books.gl_balances)
# The single aggregation shuffle in each of these two mixes already partitions the rows by period.
CUSTOMER_MIX = Job(
    tables.VOL_MIX_CUSTOMER_MATERIAL, Books.vol_mix_customer_material, regroup=False
)
HIERARCHY_MIX = Job(
    tables.VOL_MIX_SALES_HIERARCHY, Books.vol_mix_sales_hierarchy, regroup=False
)
BRAND_MIX = Job(tables.VOL_MIX_BRAND_YTD, Books.vol_mix_brand_ytd)
MATERIAL_COSTS = Job(tables.VOL_MIX_MATERIAL, Books.vol_mix_material)
EQUIPMENT_COSTS = Job(
    tables.EQUIPMENT_COST_ALLOCATION,
    Books.equipment_cost_allocation,
    report=Books.equipment_reconciliation,
    lag_days=rules.EQUIPMENT_LAG_DAYS,
)
# The fact plans already repartition by period, before adding columns makes the rows wide.
LINE_FACT = Job(
    tables.LINE_FACT,
    partial(Books.line_fact, by_period=True),
    report=_summarise_volume_by_period,
    regroup=False,
)
ALLOCATED_FACT = Job(
    tables.LINE_FACT_ALLOCATED,
    partial(Books.line_fact_allocated, by_period=True),
    regroup=False,
)
# The source is already partitioned by period, and the unpivoted output is too large to shuffle.
LONG_STATEMENT = Job(
    tables.PNL_LONG, Books.pnl_long, owns={"written_by": "line_fact"}, regroup=False
)
EQUIPMENT_STATEMENT = Job(
    tables.PNL_LONG,
    Books.equipment_pnl_rows,
    owns={"written_by": "equipment"},
    lag_days=rules.EQUIPMENT_LAG_DAYS,
)
NEGATIVE_PERFORMANCE = Job(
    tables.NEGATIVE_CUSTOMER_PERFORMANCE, Books.negative_customer_performance
)
MANAGEMENT_STATEMENT = Job(tables.MANAGEMENT_STATEMENT, Books.management_statement)

JOBS = {
    **{
        job.table.name: job
        for job in (
            GL_BALANCES,
            CUSTOMER_MIX,
            HIERARCHY_MIX,
            BRAND_MIX,
            MATERIAL_COSTS,
            EQUIPMENT_COSTS,
            LINE_FACT,
            ALLOCATED_FACT,
            LONG_STATEMENT,
            NEGATIVE_PERFORMANCE,
            MANAGEMENT_STATEMENT,
        )
    },
    "equipment_pnl_rows": EQUIPMENT_STATEMENT,
}


def build_long_statement_job(items: Sequence[str]) -> Job:
    """Build the long-format P&L job for a custom selection of fact measures."""
    if EQUIPMENT_ITEM in items:
        raise ValueError(
            f"{EQUIPMENT_ITEM} is written by the job equipment_pnl_rows alone"
        )
    return replace(
        LONG_STATEMENT, compute=partial(Books.pnl_long, items=[*dict.fromkeys(items)])
    )


def publish_loss_maker_view(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Create or replace the long-format P&L view of loss-making customers with all master data."""

    def link_master_table(name: str) -> str:
        return warehouse.link(name, INPUT_TABLES[name], inputs.path(name))

    query = NEGATIVE_PERFORMANCE_DETAIL_SQL.format(
        long_table=warehouse.existing_table(tables.PNL_LONG).name,
        flags=warehouse.existing_table(tables.NEGATIVE_CUSTOMER_PERFORMANCE).name,
        outlets=link_master_table("current_outlets"),
        materials=link_master_table("current_materials"),
        calendar=link_master_table("fiscal_periods"),
    )
    warehouse.publish_view(NEGATIVE_PERFORMANCE_VIEW, query)
    return warehouse.read(NEGATIVE_PERFORMANCE_VIEW)
