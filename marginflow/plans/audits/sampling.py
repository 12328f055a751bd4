"""Monetary unit sampling: each peso has equal weight, so larger postings are sampled more often."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import MONEY_TOTAL_TYPE
from marginflow.operators.running import sliced_running_totals


def monetary_unit_sample(postings: DataFrame, sample_size: int = 100) -> DataFrame:
    """Draw a systematic sample of leading ledger debits per company and year.

    Debits are accumulated in document order and the total is split into `sample_size` equal
    intervals, each with a selection point at its midpoint. The sample is deterministic, so an
    auditor can reproduce it.
    """
    partition_cols = ["comp_code", "fisc_year"]
    order_cols = ["acc_docnum", "item_num"]
    debits = postings.filter(
        (F.col("ledger") == rules.LEADING_LEDGER) & (F.col("debit_amount") > 0)
    )
    debits = debits.select(
        *partition_cols, *order_cols, "gl_account", "debit_amount"
    ).distinct()
    running_totals = sliced_running_totals(
        debits, partition_cols, order_cols, {"reach": F.col("debit_amount")}
    )

    def count_points_up_to(amount_expr: str) -> Column:
        # Point k is at (k - 1/2) * total / sample_size; integer division keeps the count exact.
        return F.expr(
            f"({2 * sample_size} * ({amount_expr}) + reach_total) div (2 * reach_total)"
        )

    hits = count_points_up_to("reach") - count_points_up_to("reach - debit_amount")
    return running_totals.select(
        *partition_cols,
        *order_cols,
        "gl_account",
        F.col("debit_amount").cast(MONEY_TOTAL_TYPE),
        F.col("reach").cast(MONEY_TOTAL_TYPE).alias("running_debit"),
        hits.cast("int").alias("hits"),
    ).filter("hits > 0")
