"""Streaming alerts raised when a customer's running revenue in a period turns negative."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginflow.functions.records import net_revenue
from marginflow.operators.columns import derive_columns, union_by_name, aggregate_by
from marginflow.operators.joins import lookup, lookup_small
from marginflow.operators.running import running_totals
from marginflow.operators.skew import HotGroups
from marginflow.sources.schemas import COPA_ITEMS, LONG, MONEY_SUM, struct, types_of
from marginflow.sources.scratch import stage
from marginflow.sources.warehouse import Table, TableSpec, Warehouse
from marginflow.streaming import batches

ACCOUNT_KEY = ("customer", "fisc_per")
ORDER_COLUMNS = ("loaded_at", "record_id")
_RECORD_TYPES = types_of(
    COPA_ITEMS, *ACCOUNT_KEY, *ORDER_COLUMNS, "net_share", "trade_promo"
)
_ORDER_SCHEMA = struct(**types_of(COPA_ITEMS, *ORDER_COLUMNS))

PROCESSED_RECORDS = batches.partition_by_batch(
    TableSpec(
        "watched_records",
        "Records that running revenue includes",
        struct(**_RECORD_TYPES),
    ),
    "fisc_per",
)
INCREMENTS = batches.partition_by_batch(
    TableSpec(
        "revenue_increments",
        "What each batch added to a customer's revenue in a period, and its first and last record",
        struct(
            **types_of(COPA_ITEMS, *ACCOUNT_KEY),
            revenue=MONEY_SUM,
            earliest=_ORDER_SCHEMA,
            latest=_ORDER_SCHEMA
        ),
    )
)
ALERTS = batches.partition_by_batch(
    TableSpec(
        "negative_revenue_alerts",
        "Records that took a customer's revenue in a period below zero",
        struct(
            **types_of(COPA_ITEMS, "record_id", *ACCOUNT_KEY),
            alert_no=LONG,
            running_revenue=MONEY_SUM
        ),
    )
)


def start(warehouse: Warehouse, inbox: str, every: str | None = None) -> StreamingQuery:
    """Start the alert stream over billed record files in `inbox`. Files may arrive out of order."""
    records = batches.read_inbox(warehouse.spark, inbox, COPA_ITEMS)
    stream = records.filter("customer IS NOT NULL").select(*_RECORD_TYPES)
    return batches.start(stream, apply_batch, warehouse, "revenue_alerts", every)


def apply_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Update running totals with the batch's new records and write the resulting alerts.

    If an account receives an out-of-order record, its previous alerts are retracted and recomputed
    from all of its records.
    """
    processed, increments, alerts = (
        warehouse.table(s) for s in (PROCESSED_RECORDS, INCREMENTS, ALERTS)
    )
    seen_ids = batches.get_seen_ids(processed, batch, batch_id)
    processed.overwrite(
        batches.deduplicate_new_records(batch, seen_ids), batch_id=batch_id
    )
    records = processed.read(batch_id=batch_id)

    sort_key = F.struct(*ORDER_COLUMNS)
    revenue = F.sum(net_revenue())
    batch_increments = aggregate_by(
        records,
        ACCOUNT_KEY,
        revenue=revenue,
        earliest=F.min(sort_key),
        latest=F.max(sort_key),
    )
    increments.overwrite(batch_increments, batch_id=batch_id)
    batch_increments = increments.read(batch_id=batch_id).select(
        *ACCOUNT_KEY, "earliest"
    )
    period_filter = F.col("fisc_per").isin(
        batch_increments.agg(F.collect_set("fisc_per")).first()[0]
    )

    def read_history(table: Table) -> DataFrame:
        return batches.before(table, batch_id).filter(period_filter)

    opening_state = aggregate_by(
        union_by_name(read_history(increments), read_history(alerts)),
        ACCOUNT_KEY,
        opening_revenue="sum(revenue)",
        earlier_alerts="count(alert_no)",
        latest="max(latest)",
    )
    opening_state = stage(
        lookup(batch_increments, opening_state, ACCOUNT_KEY, "inner"), "openings"
    )
    out_of_order_keys = opening_state.filter("earliest < latest").select(*ACCOUNT_KEY)
    if not out_of_order_keys.isEmpty():
        records = records.unionByName(
            lookup_small(
                read_history(processed), out_of_order_keys, ACCOUNT_KEY, "left_semi"
            )
        )
        _retract_alerts(alerts, read_history(alerts), out_of_order_keys)
    in_order_state = opening_state.filter("earliest >= latest")
    alerts.overwrite(
        find_negative_crossings(records, in_order_state), batch_id=batch_id
    )


def _retract_alerts(
    alerts: Table, prior_alerts: DataFrame, accounts: DataFrame
) -> None:
    """Delete the accounts' prior alerts, rewriting only the batch partitions that contain them."""
    stale_alerts = lookup_small(prior_alerts, accounts, ACCOUNT_KEY, "left_semi")
    affected_batch_ids = stale_alerts.agg(F.collect_set("batch_id")).first()[0]
    partition_alerts = alerts.read().filter(F.col("batch_id").isin(affected_batch_ids))
    retained_alerts = lookup_small(partition_alerts, accounts, ACCOUNT_KEY, "left_anti")
    alerts.replace_partitions(retained_alerts, "batch_id", affected_batch_ids)


def find_negative_crossings(records: DataFrame, opening_state: DataFrame) -> DataFrame:
    """Return records that take the running total from >= 0 to < 0, numbered per account."""
    hot_groups = HotGroups.find(records, ACCOUNT_KEY)
    df = running_totals(records, hot_groups, ORDER_COLUMNS, {"in_batch": net_revenue()})
    # With no hot keys, a regular join can reuse the window's partitioning.
    df = (
        lookup(df, opening_state, ACCOUNT_KEY)
        if hot_groups
        else df.join(opening_state, list(ACCOUNT_KEY), "left")
    )
    df = derive_columns(df, running_revenue="coalesce(opening_revenue, 0) + in_batch")
    running_revenue = F.col("running_revenue")
    crossings = df.filter(
        (running_revenue < 0) & (running_revenue - net_revenue() >= 0)
    )
    return running_totals(
        crossings, hot_groups, ORDER_COLUMNS, {"number": F.lit(1)}
    ).selectExpr(
        "record_id",
        *ACCOUNT_KEY,
        "coalesce(earlier_alerts, 0) + number AS alert_no",
        "running_revenue"
    )
