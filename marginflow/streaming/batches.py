"""Shared streaming helpers for reading input files, running micro-batches and querying state."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marginflow import settings
from marginflow.operators.columns import union_by_name
from marginflow.sources import files
from marginflow.sources.replay import DEFAULT_BATCHES, replay_batches
from marginflow.sources.schemas import LONG, struct, types_of
from marginflow.sources.scratch import passing_tables, scratch_path
from marginflow.sources.warehouse import Table, TableSpec, Warehouse


def partition_by_batch(spec: TableSpec, *extra_partition_cols: str) -> TableSpec:
    """Return a copy of `spec` partitioned by a new `batch_id` column, then any extra columns."""
    schema = struct(**types_of(spec.schema), batch_id=LONG)
    return replace(
        spec, schema=schema, partition_by=("batch_id", *extra_partition_cols)
    )


def read_inbox(spark: SparkSession, inbox: str, schema: StructType) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream.

    A backlog is processed in micro-batches of bounded size.
    """
    if files.is_file(spark, inbox):
        # Spark's file source requires a directory or glob, so express the file name as a glob.
        inbox = f"{inbox[:-1]}[{inbox[-1]}]"
    reader = spark.readStream.option(
        "maxBytesPerTrigger", settings.max_batch_bytes(spark)
    )
    return reader.schema(schema).parquet(inbox)


def union_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union streams, one struct column each, so they share micro-batches and a checkpoint."""
    return union_by_name(
        *(df.select(F.struct("*").alias(name)) for name, df in streams.items())
    )


def side(batch: DataFrame, stream_name: str) -> DataFrame:
    """Extract one source stream's rows from a micro-batch of `union_streams` output."""
    return batch.filter(F.col(stream_name).isNotNull()).select(f"{stream_name}.*")


def start(
    stream: DataFrame,
    apply_batch: Callable[[Warehouse, DataFrame, int], None],
    warehouse: Warehouse,
    stream_name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query with trigger interval `every` (e.g. "5 minutes"), or else `availableNow`."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with passing_tables(warehouse.spark):
            apply_batch(warehouse, batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.progress_folder(stream_name))
        .trigger(**trigger)
        .start()
    )


def backfill(
    start_job: Callable[..., StreamingQuery],
    *tables: DataFrame,
    num_batches: int = DEFAULT_BATCHES,
) -> Warehouse:
    """Replay tables through a job, one inbox each, and return the scratch warehouse it wrote to."""
    spark = tables[0].sparkSession
    warehouse = Warehouse.scratch(spark)
    inboxes = {scratch_path(spark, "inbox"): df for df in tables}
    for _ in replay_batches(inboxes, num_batches):
        start_job(warehouse, *inboxes).awaitTermination()
    return warehouse


def before(table: Table, batch_id: int) -> DataFrame:
    """Return the rows written to `table` by batches before `batch_id`."""
    return table.read().filter(F.col("batch_id") < batch_id)


def prune_to_batch_range(
    history: DataFrame, batch: DataFrame, period_col: str, id_col: str
) -> DataFrame:
    """Filter `history` to the batch's periods or years, and to its min/max ID range within each.

    This prunes partitions and row groups, so a batch reads only the relevant history, and a single
    late row adds only its own period to the scan.
    """
    bounds = batch.groupBy(period_col).agg(F.min(id_col), F.max(id_col)).collect()
    range_filters = (
        (F.col(period_col) == F.lit(period))
        & F.col(id_col).between(F.lit(min_id), F.lit(max_id))
        for period, min_id, max_id in bounds
    )
    period_history = history.filter(F.col(period_col).isin([row[0] for row in bounds]))
    return period_history.filter(reduce(or_, range_filters, F.lit(False)))


def get_seen_ids(processed: Table, batch: DataFrame, batch_id: int) -> DataFrame:
    """Return the distinct record IDs from earlier batches that this batch could duplicate."""
    history = prune_to_batch_range(
        before(processed, batch_id), batch, "fisc_per", "record_id"
    )
    return history.select("record_id").distinct()


def deduplicate_new_records(records: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Deduplicate records by `record_id` and exclude those in `seen_ids`."""
    return records.dropDuplicates(["record_id"]).join(
        seen_ids, "record_id", "left_anti"
    )
