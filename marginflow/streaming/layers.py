"""Raw, cleaned and summary layers of billed records, refreshed incrementally from new files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginflow.concurrency import run_concurrently
from marginflow.operators.columns import union_by_name, aggregate_by, sums
from marginflow.operators.joins import lookup_small
from marginflow.sources.schemas import (
    COPA_ITEMS,
    LONG,
    MONEY_SUM,
    QUANTITY_SUM,
    TEXT,
    struct,
    types_of,
)
from marginflow.sources.scratch import stage
from marginflow.sources.warehouse import TableSpec, Warehouse
from marginflow.streaming import batches

_RECORD_TYPES = types_of(COPA_ITEMS) | {"source_file": TEXT}
_METRIC_TYPES = {
    "raw_rows": LONG,
    "clean_rows": LONG,
    "quarantined_rows": LONG,
    "physical_case_qty": QUANTITY_SUM,
    "net_share": MONEY_SUM,
}

RAW = batches.partition_by_batch(
    TableSpec("records_raw", "Billed records as they came", struct(**_RECORD_TYPES)),
    "fisc_per",
)
CLEANED = batches.partition_by_batch(
    TableSpec(
        "records_cleaned", "Usable billed records, each once", struct(**_RECORD_TYPES)
    )
)
QUARANTINE = batches.partition_by_batch(
    TableSpec(
        "records_quarantine",
        "Unusable billed records, each once",
        struct(**_RECORD_TYPES, reason=TEXT),
    )
)
SUMMARY = TableSpec(
    "records_summary",
    "Rows in each layer, and cleaned cases and revenue, per period",
    struct(fisc_per=TEXT, **_METRIC_TYPES),
)


def start(warehouse: Warehouse, inbox: str, every: str | None = None) -> StreamingQuery:
    """Start a stream that refreshes the layers from billed record files in `inbox`."""
    records = batches.read_inbox(warehouse.spark, inbox, COPA_ITEMS)
    stream = records.withColumn("source_file", F.col("_metadata.file_name"))
    return batches.start(stream, apply_batch, warehouse, "record_layers", every)


def apply_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Write a batch to raw, route new records to cleaned or quarantine, and update the summary."""
    raw, cleaned, quarantine = (
        warehouse.table(spec) for spec in (RAW, CLEANED, QUARANTINE)
    )
    raw.overwrite(batch, batch_id=batch_id)
    raw_df = raw.read(batch_id=batch_id)

    reason = F.when(F.col("customer").isNull(), "customer is missing").when(
        F.col("material").isNull(), "material is missing"
    )
    deduplicated_df = deduplicate_wide_records(
        raw_df, batches.get_seen_ids(raw, raw_df, batch_id)
    )
    validated_df = deduplicated_df.withColumn("reason", reason)
    valid_df = validated_df.filter("reason IS NULL")
    invalid_df = validated_df.filter("reason IS NOT NULL")
    run_concurrently(
        warehouse.spark,
        partial(cleaned.overwrite, valid_df.drop("reason"), batch_id=batch_id),
        partial(quarantine.overwrite, invalid_df, batch_id=batch_id),
    )

    summary = warehouse.versioned_table(SUMMARY)
    summary_inputs = union_by_name(
        summary.read(batch_id - 1),
        raw_df.selectExpr("fisc_per", "1 AS raw_rows"),
        cleaned.read(batch_id=batch_id).withColumn("clean_rows", F.lit(1)),
        quarantine.read(batch_id=batch_id).selectExpr(
            "fisc_per", "1 AS quarantined_rows"
        ),
    )
    summary.write(
        aggregate_by(summary_inputs, ["fisc_per"], **sums(*_METRIC_TYPES)), batch_id
    )


def deduplicate_wide_records(records: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Deduplicate by `record_id` and exclude `seen_ids`. The result is stable across reads.

    Duplicates are rare and records are wide, so duplicates are found by shuffling just the IDs.
    Only records with a duplicate ID are shuffled in full, provided that the set of duplicate IDs
    is small enough to broadcast.
    """
    key = ["record_id"]
    ids = records.selectExpr(*key, "false AS is_known").union(
        seen_ids.selectExpr(*key, "true")
    )
    id_counts = aggregate_by(ids, key, times="count(*)", is_known="bool_or(is_known)")
    duplicate_ids = stage(id_counts.filter("times > 1").drop("times"), "repeated-ids")
    unique_records = lookup_small(
        records, duplicate_ids, key, "left_anti", nulls_match=True
    )
    new_duplicate_ids = duplicate_ids.filter("NOT is_known")
    duplicate_records = lookup_small(
        records, new_duplicate_ids, key, "left_semi", nulls_match=True
    )
    return unique_records.unionByName(
        stage(duplicate_records.dropDuplicates(key), "first-copies")
    )
