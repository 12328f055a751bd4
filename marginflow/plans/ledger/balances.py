"""Profit-and-loss (P&L) balances for the local and leading ledgers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.operators.columns import derive_columns, select_by_name, aggregate_by
from marginflow.operators.skew import join_parents
from marginflow.plans.ledger.classification import (
    with_classification,
    with_functional_area,
)

DOCUMENT_KEY = ("acc_docnum", "fisc_year", "comp_code")
POSTING_CODE_COLUMNS = ("gl_account", "cost_center", "profit_center", "func_area")
BALANCE_KEY = ("fisc_year", "fisc_per", *POSTING_CODE_COLUMNS)
CLASSIFICATION_COLUMNS = (
    "assigned_fa",
    "new_pl",
    "class_per_bi",
    "classification_int",
    "fs_hierarchy_1",
    "function",
    "operating_unit",
    "fs_items",
    "cdo",
)
# Maps each output amount column to the posting column it sums.
AMOUNTS = {"debit": "debit_amount", "credit": "credit_amount", "balance": "balance"}
LEDGERS = {"local": rules.LOCAL_LEDGER, "leading": rules.LEADING_LEDGER}


def is_for_leading_ledger() -> Column:
    """Match headers that have no ledger group and whose status is neither local nor discarded."""
    status = F.col("doc_status")
    has_leading_status = status.isNull() | ~status.isin(*rules.NON_LEADING_DOC_STATUSES)
    return F.col("ledger_grp").isNull() & has_leading_status


def _resolve_ledger() -> Column:
    is_local = F.col("doc_status") == rules.LOCAL_DOC_STATUS
    is_leading = is_for_leading_ledger() & (
        F.col("doc_type") != rules.NON_LEADING_DOC_TYPE
    )
    return F.when(is_local, rules.LOCAL_LEDGER).when(is_leading, rules.LEADING_LEDGER)


def valid_postings(headers: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the company's P&L postings whose ledger matches the one resolved from the header."""
    documents = (
        headers.filter(F.col("comp_code") == rules.COMPANY_CODE)
        .select(
            "acc_docnum", "fisc_year", "fisc_per", _resolve_ledger().alias("ledger")
        )
        .dropna(subset="ledger")
    )
    is_pnl_account = F.col("gl_account").between(*rules.PNL_ACCOUNT_RANGE)
    join_keys = ["acc_docnum", "fisc_year", "ledger"]
    return join_parents(postings.filter(is_pnl_account), documents, join_keys)


def pivot_ledger_balances(postings: DataFrame) -> DataFrame:
    """Sum valid postings per key and pivot by ledger, with nulls where a ledger has no postings.

    `mirrored` flags keys with identical amounts on both ledgers (e.g. leases), which count once.
    """
    aggregates = {
        f"{prefix}_{name}": F.sum(
            F.when(F.col("ledger") == ledger, F.zeroifnull(column))
        ).cast("decimal(38,5)")
        for prefix, ledger in LEDGERS.items()
        for name, column in AMOUNTS.items()
    }
    is_mirrored = " AND ".join(f"local_{name} <=> leading_{name}" for name in AMOUNTS)
    return derive_columns(
        aggregate_by(postings, BALANCE_KEY, **aggregates), mirrored=is_mirrored
    )


def unpivot_ledger_balances(
    pivoted_balances: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Unpivot to one row per key and ledger, deduplicating mirrored balances."""
    local, leading = (
        F.struct(*(F.col(f"{prefix}_{name}").alias(name) for name in AMOUNTS))
        for prefix in LEDGERS
    )
    ledger_amounts = F.inline(F.array(F.when(~F.col("mirrored"), local), leading))
    df = with_functional_area(pivoted_balances, sheets)
    return df.select(*BALANCE_KEY, "assigned_fa", "new_pl", ledger_amounts).dropna(
        subset="balance"
    )


def build_classified_balances(
    pivoted_balances: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Combine both ledgers into one balance per key and add its P&L classification.

    The mappings are joined after aggregation to keep the join input small.
    """
    combined_amounts = {
        name: f"coalesce(leading_{name}, 0) + if(mirrored, 0, coalesce(local_{name}, 0))"
        for name in AMOUNTS
    }
    df = with_classification(
        derive_columns(pivoted_balances, **combined_amounts), sheets
    )
    return select_by_name(df, *BALANCE_KEY, *CLASSIFICATION_COLUMNS, *AMOUNTS)


def build_function_assignments(postings: DataFrame, sheets: DataFrame) -> DataFrame:
    """Classify each distinct code combination in the valid postings."""
    combinations = with_classification(
        select_by_name(postings, *POSTING_CODE_COLUMNS).distinct(), sheets
    )
    return select_by_name(
        combinations,
        *POSTING_CODE_COLUMNS,
        "operating_unit",
        "fs_hierarchy_1",
        "function",
    )
