"""Ingest uploaded finance files and upsert corrected files over their earlier uploads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.concurrency import run_concurrently
from marginflow.functions.arithmetic import money_total
from marginflow.operators.columns import union_by_name, aggregate_by
from marginflow.operators.joins import lookup_small
from marginflow.sources.csv import read_csv
from marginflow.sources.schemas import FINANCE_FEEDS, LONG, TEXT, struct, types_of
from marginflow.sources.scratch import stage
from marginflow.sources.warehouse import Table, TableSpec, Warehouse

FEED_PERIOD_KEY = ("feed", "fisc_per")
FEED_FILE_SCHEMA = struct(
    **types_of(
        FINANCE_FEEDS, *FEED_PERIOD_KEY, "customer", "material", "amount", "remark"
    )
)

LOADED_ROWS = TableSpec(
    "feed_rows",
    "Readable rows of uploaded finance files",
    struct(**types_of(FEED_FILE_SCHEMA), source_file=TEXT, batch_id=LONG),
    partition_by=("batch_id",),
)
REJECTED_ROWS = TableSpec(
    "feed_rows_rejected",
    "Rows of uploaded finance files that could not be read, as text and with the reason",
    struct(
        **dict.fromkeys(
            [*FEED_FILE_SCHEMA.names, "malformed_row", "source_file", "reason"], TEXT
        ),
        batch_id=LONG,
    ),
    partition_by=("batch_id",),
)
CURRENT_UPLOADS = TableSpec(
    "current_uploads",
    "Rows of the latest upload of each finance file",
    struct(**types_of(FINANCE_FEEDS), batch_id=LONG),
    partition_by=("batch_id",),
)


def load_files(
    warehouse: Warehouse, path: str, batch_id: int, line_end: str = "\n"
) -> None:
    """Load a batch of feed files and quarantine malformed rows. Reloading overwrites the batch."""

    def write_batch(spec: TableSpec, df: DataFrame) -> None:
        df = df.withColumn("batch_id", F.lit(batch_id))
        warehouse.table(spec).replace_partitions(df, "batch_id", [batch_id])

    valid_df, rejected_df = read_csv(
        warehouse.spark, path, FEED_FILE_SCHEMA, ["amount"], line_end
    )
    run_concurrently(
        warehouse.spark,
        partial(write_batch, LOADED_ROWS, valid_df),
        partial(write_batch, REJECTED_ROWS, rejected_df),
    )


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Count loaded and rejected rows per feed and period, with control totals for loaded rows."""
    loaded_df, rejected_df = (
        warehouse.table(spec).read() for spec in (LOADED_ROWS, REJECTED_ROWS)
    )
    return aggregate_by(
        union_by_name(loaded_df, rejected_df.select(*FEED_PERIOD_KEY, "reason")),
        FEED_PERIOD_KEY,
        loaded_rows="count_if(reason IS NULL)",
        rejected_rows="count(reason)",
        amount=money_total("amount"),
        remark_chars="coalesce(sum(char_length(remark)), 0)",
    )


def upsert_uploads(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Upsert a batch into `CURRENT_UPLOADS`, keeping only the latest upload of each file.

    The upsert is idempotent, and batches may arrive in any order. Other batch partitions are
    rewritten only if they contain a superseded upload. Rows without source metadata are never
    superseded.
    """
    existing_df = table.read().filter(F.col("batch_id") != batch_id)
    combined_df = union_by_name(
        existing_df, batch_df.withColumn("batch_id", F.lit(batch_id))
    )
    combined_df = combined_df.select(
        "*", "source_metadata.file_name", "source_metadata.modified_at"
    )
    uploads_df = stage(
        combined_df.select("batch_id", "file_name", "modified_at").distinct(), "uploads"
    )
    latest_df = aggregate_by(uploads_df, ["file_name"], latest="max(modified_at)")
    is_superseded = F.expr("coalesce(modified_at < latest, false)")

    superseded_df = lookup_small(uploads_df, latest_df, ["file_name"]).filter(
        is_superseded
    )
    stale_batch_ids = set(superseded_df.agg(F.collect_set("batch_id")).first()[0]) - {
        batch_id
    }
    current_df = (
        lookup_small(combined_df, latest_df, ["file_name"])
        .filter(~is_superseded)
        .select(*existing_df.columns)
    )
    current_df = current_df.filter(F.col("batch_id").isin(batch_id, *stale_batch_ids))
    table.replace_partitions(current_df, "batch_id", {batch_id, *stale_batch_ids})


def build_replacement_report(
    received_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Report retained and superseded row counts and amounts per feed and period."""
    combined_df = union_by_name(
        received_df.selectExpr(*FEED_PERIOD_KEY, "amount", "false AS is_kept"),
        current_df.selectExpr(
            *FEED_PERIOD_KEY, "amount", "true AS is_kept", "source_metadata.file_name"
        ),
    )
    is_kept = F.col("is_kept")
    return aggregate_by(
        combined_df,
        FEED_PERIOD_KEY,
        files="count(DISTINCT file_name)",
        kept_rows="count_if(is_kept)",
        superseded_rows="count_if(NOT is_kept) - count_if(is_kept)",
        kept_amount=money_total("amount", where=is_kept),
        superseded_amount=money_total(F.expr("if(is_kept, -amount, amount)")),
    )
