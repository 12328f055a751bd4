"""Ledger queries over all periods of the input tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from marginflow.functions.periods import ALL_PERIODS, PeriodRange
from marginflow.plans import jobs
from marginflow.plans.books import Books
from marginflow.plans.ledger import balances, pools, statements
from marginflow.sources.inputs import Inputs


def gl_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the combined balances of both ledgers with their P&L classification."""
    return jobs.GL_BALANCES.trial(spark, folder)


def ledger_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the local and leading ledgers, flagging keys with identical amounts on both."""
    return balances.pivot_ledger_balances(Books.open(spark, folder).valid_postings())


def ledger_union_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return local and leading ledger totals as separate rows, before they are combined."""
    books = Books.open(spark, folder)
    pivoted_balances = balances.pivot_ledger_balances(books.valid_postings())
    return balances.unpivot_ledger_balances(pivoted_balances, books.inputs.sheets)


def ledger_function_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operating unit, statement class and function of each posted code combination."""
    books = Books.open(spark, folder)
    return balances.build_function_assignments(
        books.valid_postings(), books.inputs.sheets
    )


def ledger_period_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-period ledger amounts used by the line fact table."""
    return pools.period_pools(Books.open(spark, folder).gl_balances())


def ledger_component_totals(
    spark: SparkSession, folder: str, periods: PeriodRange = ALL_PERIODS
) -> DataFrame:
    """Return miscellaneous revenue and unused discounts per period."""
    return Books.open(spark, folder, periods).component_totals()


def haulage_cost_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Return third-party haulage and own-fleet primary transport costs per period."""
    return Books.open(spark, folder).haulage_pool()


def selling_expense_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Return commercial expenses per period and sales hierarchy node."""
    books = Books.open(spark, folder)
    return pools.selling_pools(books.gl_balances(), books.inputs.sheets)


def support_service_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Return costs per period for each corporate function and for other subsidiaries."""
    books = Books.open(spark, folder)
    return pools.support_pools(books.gl_balances(), books.inputs.sheets)


def trade_marketing_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Return trade marketing expense and its phasing curve share per period and business type."""
    books = Books.open(spark, folder)
    return pools.marketing_pools(books.gl_balances(), books.inputs.sheets)


def ledger_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger's P&L statement per period, with year-to-date balances."""
    return statements.build_period_statement(Books.open(spark, folder).gl_balances())


def statement_tree_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up yearly posting totals through the statement hierarchy."""
    inputs = Inputs(spark, folder)
    return statements.roll_up_statement_tree(inputs.postings, inputs.sheets)
