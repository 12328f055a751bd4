"""Streaming join of price conditions to their billing items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginflow.functions.arithmetic import money_total
from marginflow.functions.periods import utc_date
from marginflow.operators.columns import aggregate_by
from marginflow.operators.skew import join_parents
from marginflow.plans.pricing.conditions import BILLING_ITEM_KEY
from marginflow.sources.schemas import (
    BILLING_CONDITIONS,
    BILLING_ITEMS,
    LONG,
    TEXT,
    struct,
    types_of,
)
from marginflow.sources.warehouse import TableSpec, Warehouse
from marginflow.streaming import batches

# A condition and its item match if they arrive at most this many microseconds apart.
MAX_WAIT_MICROS = 24 * 3600 * 10**6

_ITEM_DETAIL_COLUMNS = [
    name for name in BILLING_ITEMS.names if name not in BILLING_ITEM_KEY
]
_ITEM_SCHEMA = struct(**types_of(BILLING_ITEMS, *_ITEM_DETAIL_COLUMNS))

ITEMS = batches.partition_by_batch(
    TableSpec(
        "arrived_billing_items",
        "Billing items with the microsecond at which they arrived",
        struct(
            **types_of(BILLING_ITEMS, *BILLING_ITEM_KEY),
            item=_ITEM_SCHEMA,
            item_arrival=LONG,
        ),
    )
)
OUTCOMES = batches.partition_by_batch(
    TableSpec(
        "condition_outcomes",
        "Conditions as each batch left them: matched, unmatched, waiting, or matched after all",
        struct(**types_of(BILLING_CONDITIONS), item=_ITEM_SCHEMA, outcome=TEXT),
    ),
    "outcome",
)


def start(
    warehouse: Warehouse,
    condition_inbox: str,
    item_inbox: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start matching conditions to items from two directories. Files may arrive out of order."""
    streams = {
        "condition": batches.read_inbox(
            warehouse.spark, condition_inbox, BILLING_CONDITIONS
        ),
        "item": batches.read_inbox(warehouse.spark, item_inbox, BILLING_ITEMS),
    }
    return batches.start(
        batches.union_streams(streams), apply_batch, warehouse, "matching", every
    )


def apply_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Match new and pending conditions to items. A condition waits until its match window expires.

    If an item's file arrives after those of newer items, its conditions may already be marked
    `unmatched`. They are then recorded as `recovered`, and the views show them as matched.
    """
    items = warehouse.table(ITEMS)
    outcomes = warehouse.table(OUTCOMES)
    arrival = F.unix_micros("loaded_at")
    new_items = batches.side(batch, "item").select(
        *BILLING_ITEM_KEY,
        F.struct(*_ITEM_DETAIL_COLUMNS).alias("item"),
        arrival.alias("item_arrival"),
    )
    items.overwrite(new_items, batch_id=batch_id)

    pending = outcomes.read(batch_id=batch_id - 1, outcome="waiting")
    conditions = pending.select(*BILLING_CONDITIONS.names).union(
        batches.side(batch, "condition")
    )
    window_start = conditions.agg(F.min(arrival - MAX_WAIT_MICROS)).first()[0]
    recent_items = (
        items.read()
        .filter(F.col("item_arrival") >= F.lit(window_start))
        .drop("batch_id")
    )
    max_item_arrival = recent_items.agg(F.max("item_arrival")).first()[0]

    within_window = F.abs(F.col("item_arrival") - arrival) <= MAX_WAIT_MICROS
    outcome = (
        F.when(within_window, "matched")
        .when(F.lit(max_item_arrival) > arrival + MAX_WAIT_MICROS, "unmatched")
        .otherwise("waiting")
    )
    batch_outcomes = join_parents(
        conditions, recent_items, BILLING_ITEM_KEY, "left"
    ).select(
        *BILLING_CONDITIONS.names,
        F.when(within_window, F.col("item")).alias("item"),
        outcome.alias("outcome"),
    )
    batch_items = items.read(batch_id=batch_id).drop("batch_id")
    min_batch_arrival = F.lit(batch_items.agg(F.min("item_arrival")).first()[0])
    if (
        not batches.before(items, batch_id)
        .filter(F.col("item_arrival") > min_batch_arrival)
        .isEmpty()
    ):
        expired = batches.before(outcomes, batch_id).filter("outcome = 'unmatched'")
        retry_candidates = expired.filter(
            arrival + MAX_WAIT_MICROS >= min_batch_arrival
        ).drop("item")
        late_matches = join_parents(retry_candidates, batch_items, BILLING_ITEM_KEY)
        recovered = late_matches.filter(within_window).withColumn(
            "outcome", F.lit("recovered")
        )
        batch_outcomes = batch_outcomes.union(recovered.select(*batch_outcomes.columns))
    outcomes.overwrite(batch_outcomes, batch_id=batch_id)

    warehouse.publish_view(
        "matched_conditions",
        f"SELECT * FROM {outcomes.name} WHERE outcome IN ('matched', 'recovered')",
    )
    warehouse.publish_view(
        "unmatched_conditions",
        f"SELECT * EXCEPT (item) FROM {outcomes.name} "
        f"ANTI JOIN (SELECT * FROM {outcomes.name} WHERE outcome = 'recovered') "
        f"USING ({', '.join(BILLING_ITEM_KEY)}, loaded_at) "
        f"WHERE outcome = 'unmatched' OR (outcome = 'waiting' AND batch_id = {batch_id})",
    )


def daily_report(warehouse: Warehouse) -> DataFrame:
    """Summarize match results by UTC load date and type. Pending conditions count as unmatched."""
    conditions = warehouse.read("matched_conditions").drop("item")
    conditions = conditions.unionByName(warehouse.read("unmatched_conditions"))
    is_matched = F.col("outcome").isin("matched", "recovered")
    return aggregate_by(
        conditions,
        [utc_date("loaded_at").alias("load_date"), "condition_type"],
        matched_rows=F.count_if(is_matched),
        unmatched_rows=F.count_if(~is_matched),
        matched_value=money_total("condition_val", where=is_matched),
        unmatched_value=money_total("condition_val", where=~is_matched),
    )
