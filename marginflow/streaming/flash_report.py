"""Daily volume, revenue and brand shares, for a flash report before the period is closed."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginflow.functions.arithmetic import ratio
from marginflow.functions.records import is_finished_good, net_revenue
from marginflow.operators.columns import aggregate_by, sums
from marginflow.operators.joins import lookup_small
from marginflow.sources.schemas import (
    COPA_ITEMS,
    DATE,
    DOUBLE,
    LONG,
    MONEY_SUM,
    QUANTITY_SUM,
    TEXT,
    struct,
    types_of,
)
from marginflow.sources.warehouse import TableSpec, Warehouse
from marginflow.streaming import batches

_RECORD_TYPES = types_of(
    COPA_ITEMS,
    "record_id",
    "fisc_per",
    "posting_date",
    "material",
    "physical_case_qty",
    "net_share",
    "trade_promo",
)
_KEY_TYPES = {"posting_date": DATE, "major_brand": TEXT}
_METRIC_TYPES = {"records": LONG, "cases": QUANTITY_SUM, "net_revenue": MONEY_SUM}

PROCESSED_RECORDS = batches.partition_by_batch(
    TableSpec(
        "flash_records",
        "Records that the flash report has counted",
        struct(**_RECORD_TYPES),
    ),
    "fisc_per",
)
INCREMENTS = batches.partition_by_batch(
    TableSpec(
        "flash_increments",
        "What each batch added to a day",
        struct(**_KEY_TYPES, **_METRIC_TYPES),
    )
)
DAILY_MIX = TableSpec(
    "daily_volume_mix",
    "Finished goods billed per day and brand, with the brand's share of the day's cases",
    struct(**_KEY_TYPES, **_METRIC_TYPES, mix_day=DOUBLE, month=DATE),
    partition_by=("month",),
)


def start(
    warehouse: Warehouse, inbox: str, materials: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the report from billed record files in `inbox`."""
    records = batches.read_inbox(warehouse.spark, inbox, COPA_ITEMS)
    stream = records.filter(is_finished_good()).select(*_RECORD_TYPES)
    process_batch = partial(apply_batch, materials=materials)
    return batches.start(stream, process_batch, warehouse, "flash_report", every)


def apply_batch(
    warehouse: Warehouse, batch: DataFrame, batch_id: int, materials: DataFrame
) -> None:
    """Aggregate the batch's new records and rewrite the report's affected month partitions."""
    processed = warehouse.table(PROCESSED_RECORDS)
    increments = warehouse.table(INCREMENTS)
    seen_ids = batches.get_seen_ids(processed, batch, batch_id)
    processed.overwrite(
        batches.deduplicate_new_records(batch, seen_ids), batch_id=batch_id
    )

    brands = materials.select("material", "major_brand")
    batch_increments = aggregate_by(
        lookup_small(processed.read(batch_id=batch_id), brands, ["material"]),
        list(_KEY_TYPES),
        records="count(*)",
        cases="sum(physical_case_qty)",
        net_revenue=F.sum(net_revenue()),
    )
    increments.overwrite(batch_increments, batch_id=batch_id)

    month = F.trunc("posting_date", "month").alias("month")
    affected_months = increments.read(batch_id=batch_id).select(month).distinct()
    history = increments.read().select("*", month)
    history = lookup_small(history, affected_months, ["month"], "left_semi")
    daily_totals = aggregate_by(
        history, ["month", *_KEY_TYPES], **sums(*_METRIC_TYPES)
    ).repartition("month")
    daily_cases = F.sum("cases").over(Window.partitionBy("month", "posting_date"))
    warehouse.table(DAILY_MIX).overwrite(
        daily_totals.withColumn("mix_day", ratio("cases", daily_cases))
    )
