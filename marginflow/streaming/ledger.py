"""Leading-ledger account balances, updated as headers and postings arrive on separate streams."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginflow import rules
from marginflow.concurrency import run_concurrently
from marginflow.operators.columns import union_by_name, aggregate_by, sums
from marginflow.operators.skew import join_parents
from marginflow.plans.ledger.balances import (
    AMOUNTS,
    DOCUMENT_KEY,
    is_for_leading_ledger,
)
from marginflow.sources.schemas import (
    BOOLEAN,
    GL_HEADER,
    GL_ITEMS,
    LONG,
    MONEY,
    MONEY_SUM,
    TEXT,
    struct,
    types_of,
)
from marginflow.sources.scratch import stage
from marginflow.sources.warehouse import TableSpec, Warehouse
from marginflow.streaming import batches

ACCOUNT_PERIOD_KEY = ("comp_code", "fisc_per", "gl_account")

HEADERS = batches.partition_by_batch(
    TableSpec(
        "ledger_headers",
        "Every header that has come, since its postings may follow at any time",
        struct(**types_of(GL_HEADER, *DOCUMENT_KEY, "fisc_per"), counts=BOOLEAN),
    ),
    "fisc_year",
)
PENDING_POSTINGS = TableSpec(
    "postings_without_header",
    "Postings whose header has not come yet",
    struct(
        **types_of(GL_ITEMS, *DOCUMENT_KEY, "gl_account"),
        **dict.fromkeys(AMOUNTS, MONEY)
    ),
)
BALANCES = TableSpec(
    "account_balances",
    "Postings and balances of the leading ledger per company, period and account",
    struct(
        **dict.fromkeys(ACCOUNT_PERIOD_KEY, TEXT),
        postings=LONG,
        **dict.fromkeys(AMOUNTS, MONEY_SUM)
    ),
)


def start(
    warehouse: Warehouse,
    header_inbox: str,
    posting_inbox: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates balances from header and posting files in two directories."""
    streams = {
        "header": batches.read_inbox(warehouse.spark, header_inbox, GL_HEADER),
        "posting": batches.read_inbox(warehouse.spark, posting_inbox, GL_ITEMS)
        .filter(F.col("ledger") == rules.LEADING_LEDGER)
        .select(
            *DOCUMENT_KEY,
            "gl_account",
            *(F.col(source_col).alias(name) for name, source_col in AMOUNTS.items())
        ),
    }
    return batches.start(
        batches.union_streams(streams), apply_batch, warehouse, "balances", every
    )


def apply_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Update balances from new and pending postings that have a header; the rest stay pending."""
    headers = warehouse.table(HEADERS)
    pending, balances = (
        warehouse.versioned_table(spec) for spec in (PENDING_POSTINGS, BALANCES)
    )
    new_headers = batches.side(batch, "header").withColumn(
        "counts", is_for_leading_ledger()
    )
    headers.overwrite(
        new_headers.select(*DOCUMENT_KEY, "fisc_per", "counts"), batch_id=batch_id
    )

    # Pending postings already failed to match all prior headers; only new ones need the history.
    new_postings = batches.side(batch, "posting")
    prior_headers = batches.prune_to_batch_range(
        batches.before(headers, batch_id), new_postings, "fisc_year", "acc_docnum"
    )
    candidate_headers = prior_headers.union(headers.read(batch_id=batch_id))
    postings = pending.read(batch_id - 1).unionByName(new_postings)
    joined_df = stage(
        join_parents(postings, candidate_headers, DOCUMENT_KEY, "left"), "postings"
    )

    eligible_postings = joined_df.filter("counts").withColumn("postings", F.lit(1))
    balance_inputs = union_by_name(balances.read(batch_id - 1), eligible_postings)
    new_balances = aggregate_by(
        balance_inputs, ACCOUNT_PERIOD_KEY, **sums("postings", *AMOUNTS)
    )
    unmatched_postings = joined_df.filter("counts IS NULL").select(
        *PENDING_POSTINGS.schema.names
    )
    run_concurrently(
        warehouse.spark,
        partial(balances.write, new_balances, batch_id),
        partial(pending.write, unmatched_postings, batch_id),
    )
