"""Equipment queries over all periods of the input tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from marginflow.plans import jobs
from marginflow.plans.books import Books
from marginflow.plans.equipment import allocation, productivity
from marginflow.sources.inputs import Inputs


def equipment_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct machines per period, type, status, outlet and cost center."""
    return allocation.piece_counts(Inputs(spark, folder).equipment)


def equipment_cost_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Return ledger equipment cost and equipment type per period, cost center and profit center."""
    books = Books.open(spark, folder)
    return allocation.build_cost_pools(books.gl_balances(), books.inputs.sheets)


def equipment_unit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost per machine for each period and equipment type."""
    pools = equipment_cost_pools(spark, folder)
    counts = equipment_piece_counts(spark, folder)
    return allocation.compute_unit_rates(pools, counts)


def equipment_cost_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return allocated machine counts and costs per customer or sales group."""
    return jobs.EQUIPMENT_COSTS.trial(spark, folder)


def equipment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile allocated costs and machine counts against the ledger and equipment list."""
    books = Books.open(spark, folder)
    return books.equipment_reconciliation(books.equipment_cost_allocation())


def equipment_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Return cases per placed machine and consecutive no-sale periods, per outlet and period."""
    inputs = Inputs(spark, folder)
    return productivity.compute_equipment_yield(inputs.equipment, inputs.records)
