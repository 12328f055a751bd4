"""Audit queries over all periods of the input tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from marginflow.functions.periods import ALL_PERIODS, PeriodRange
from marginflow.operators.columns import (
    derive_columns,
    prefixed_sums,
    union_by_name,
    unpivot,
)
from marginflow.operators.comparison import compare_versions
from marginflow.plans.audits import inputs as input_audits
from marginflow.plans.audits import reconciliation, sampling
from marginflow.plans.books import Books
from marginflow.plans.costing.variances import aggregate_variances
from marginflow.plans.ledger.balances import DOCUMENT_KEY
from marginflow.plans.ledger.pools import classify_marketing_balances
from marginflow.plans.lines.discounts import summarise_invoice_matches
from marginflow.plans.lines.fact import FACT_KEY
from marginflow.plans.lines.overheads import SUPPORT_TOTALS
from marginflow.sources.inputs import Inputs, feed

TRANSACTION_TABLES = (
    "copa_items",
    "billing_items",
    "billing_conditions",
    "gl_header",
    "gl_items",
)


def billed_period_summary(
    spark: SparkSession, folder: str, periods: PeriodRange = ALL_PERIODS
) -> DataFrame:
    """Summarise billing record counts, case volume and revenue per period."""
    return input_audits.billed_per_period(Inputs(spark, folder, periods))


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate business keys in the uploaded price adjustments."""
    keys = ("fisc_per", "customer", "material", "bill_docnum", "profit_center")
    return input_audits.find_duplicate_upload_keys(
        feed(Inputs(spark, folder).feeds, "ipp"), keys
    )


def unmapped_codes_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts, centers, areas, customers and materials missing from master data."""
    inputs = Inputs(spark, folder)
    return input_audits.find_unmapped_codes(
        inputs.postings, inputs.records, inputs.sheets, inputs.outlets, inputs.materials
    )


def ledger_document_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounting documents that are incomplete, contain duplicates or don't balance."""
    inputs = Inputs(spark, folder)
    return input_audits.find_invalid_documents(inputs.headers, inputs.postings)


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in every column of the billing and ledger tables."""
    inputs = Inputs(spark, folder)
    return input_audits.count_nulls_per_column(
        {name: inputs.table(name) for name in TRANSACTION_TABLES}
    )


def text_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw and cleaned customer names and posting texts."""
    inputs = Inputs(spark, folder)
    return union_by_name(
        input_audits.clean_distinct_texts(inputs.outlets, "customer_name"),
        input_audits.clean_distinct_texts(inputs.postings, "item_text"),
    )


def prefixed_decimal_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals of all billed amounts and quantities per period and profit center."""
    return prefixed_sums(
        Inputs(spark, folder).records, ["fisc_per", "profit_center"], "total"
    )


def transpose_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the four amount columns of each posting into name/value rows."""
    id_cols = (*DOCUMENT_KEY, "ledger", "item_num")
    amount_cols = ("debit_amount", "credit_amount", "balance", "amount_lc")
    return unpivot(Inputs(spark, folder).postings, id_cols, amount_cols)


def condition_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise on-invoice discounts by whether they match zero, one or multiple billing lines."""
    books = Books.open(spark, folder)
    return summarise_invoice_matches(books.lines(), books.invoice_totals())


def allocation_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile logistics, selling and support pools to the amounts allocated to billing lines."""
    books = Books.open(spark, folder)
    lines, _ = books.gather(
        lambda: books.lines_bearing(books.selling_charges, books.support_charges),
        books.logistics_factors,
    )
    pools = union_by_name(
        books.logistics_pools(),
        books.selling_pools().selectExpr("fisc_per", "sell_exp AS selling_pool"),
        books.support_pools().selectExpr("fisc_per", "amount AS support_pool"),
    )
    lines = derive_columns(books.with_logistics(lines), **SUPPORT_TOTALS)
    return reconciliation.reconcile_pools_to_lines(pools, lines)


def variance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each cost variance to the amount allocated to materials."""
    books = Books.open(spark, folder)
    feed_totals = aggregate_variances(books.inputs.feeds)
    return reconciliation.reconcile_variances_to_materials(
        feed_totals, books.component_costs()
    )


def trade_marketing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile ledger marketing expense and curve amounts to their billing line allocations."""
    books = Books.open(spark, folder)
    balances, hierarchy_mix = books.gather(
        lambda: books.written("gl_balances"),
        lambda: books.written("vol_mix_sales_hierarchy"),
    )
    return reconciliation.reconcile_marketing_to_lines(
        classify_marketing_balances(balances, books.inputs.sheets),
        books.marketing_pools(),
        hierarchy_mix,
        books.billed_cells(),
    )


def fact_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the line fact's operating profit to the ledger by P&L line."""
    books = Books.open(spark, folder)
    fact = books.written("line_fact", "fisc_per", *reconciliation.RECONCILED_MEASURES)
    return reconciliation.reconcile_fact_to_ledger(fact, books.written("gl_balances"))


def fact_version_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the standard and fully allocated fact tables per period and column."""
    standard_fact, allocated_fact = Books.open(spark, folder).fact_versions()
    return compare_versions(standard_fact, allocated_fact, FACT_KEY, per="fisc_per")


def ledger_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic sample of debits using 100 selection points per company and year."""
    return sampling.monetary_unit_sample(Inputs(spark, folder).postings)
