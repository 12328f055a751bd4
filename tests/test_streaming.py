"""Tests that streaming results are independent of batch boundaries and restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from marginflow import settings
from marginflow.sources.inputs import Inputs
from marginflow.sources.replay import build_arrival_filters
from marginflow.sources.scratch import stage
from marginflow.sources.warehouse import Table
from marginflow.specs import spec_sql
from marginflow.streaming import (
    alerts,
    batches,
    conditions,
    flash_report,
    layers,
    ledger,
)
from tests.compare import assert_matches_sql
from tests.rows import get_executed_plan, make_df, table, values


def write_to_inboxes(tmp_path, *dfs) -> list[str]:
    inboxes = [str(tmp_path / f"inbox-{index}") for index in range(len(dfs))]
    for inbox, df in zip(inboxes, dfs):
        df.write.parquet(inbox, mode="append")
    return inboxes


@pytest.fixture
def run_with_a_stop(warehouse, tmp_path, monkeypatch, configure):
    """Run two micro-batches, failing the second right after a given table write, then retry it."""
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", settings.MAX_GROUP_ROWS: "500"}
    )

    def run(
        start_query, fail_after_table: str, first_batch: list, second_batch: list
    ) -> None:
        start_query(
            warehouse, *write_to_inboxes(tmp_path, *first_batch)
        ).awaitTermination()
        inboxes = write_to_inboxes(tmp_path, *second_batch)
        original_overwrite = Table.overwrite

        def overwrite_then_fail(target_table, rows, **partition):
            original_overwrite(target_table, rows, **partition)
            if target_table.spec.name == fail_after_table:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(Table, "overwrite", overwrite_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                start_query(warehouse, *inboxes).awaitTermination()
        start_query(warehouse, *inboxes).awaitTermination()

    return run


def make_out_of_order_batches(df):
    """Randomly split rows into two batches, ignoring time order. Duplicates often span both."""
    return df.randomSplit([1.0, 1.0], seed=3)


def test_layers(spark, untidy, warehouse, run_with_a_stop):
    run_with_a_stop(
        layers.start,
        "records_cleaned",
        *zip(make_out_of_order_batches(Inputs(spark, untidy).records)),
    )
    assert_matches_sql(
        warehouse.read("records_summary"), spec_sql("record_layer_summary"), untidy
    )
    assert (
        warehouse.read("records_raw")
        .filter("source_file NOT LIKE 'part-%.parquet'")
        .isEmpty()
    )
    reasons = values(warehouse.read("records_quarantine").select("reason").distinct())
    assert reasons == [("customer is missing",), ("material is missing",)]


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_removes_duplicates_without_shuffle_when_broadcastable(
    spark, configure, can_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if not can_broadcast:
        configure({settings.MAX_BROADCAST_BYTES: "0"})
    ids = [(1,), (2,), (2,), (3,), (4,), (4,), (None,), (None,)]
    records = stage(table(spark, "copa_items", "record_id", *ids), "records")
    deduped_df = layers.deduplicate_wide_records(
        records, make_df(spark, "record_id long", (3,), (4,), (5,))
    )
    assert sorted((row.record_id for row in deduped_df.collect()), key=str) == [
        1,
        2,
        None,
    ]
    assert (
        "Exchange hashpartitioning" not in get_executed_plan(deduped_df)
    ) == can_broadcast


def test_ledger_balances(spark, untidy, warehouse, run_with_a_stop):
    inputs = Inputs(spark, untidy)
    input_batches = zip(
        make_out_of_order_batches(inputs.headers),
        make_out_of_order_batches(inputs.postings),
    )
    run_with_a_stop(ledger.start, "account_balances_versions", *input_batches)
    assert_matches_sql(
        warehouse.read("account_balances"), spec_sql("account_balances"), untidy
    )


def test_flash_report(spark, untidy, warehouse, run_with_a_stop):
    inputs = Inputs(spark, untidy)
    start_query = partial(flash_report.start, materials=inputs.materials)
    run_with_a_stop(
        start_query, "daily_volume_mix", *zip(make_out_of_order_batches(inputs.records))
    )
    report = warehouse.read("daily_volume_mix").drop("month")
    assert_matches_sql(report, spec_sql("daily_volume_mix"), untidy)


def test_condition_matching(spark, untidy, warehouse, run_with_a_stop):
    inputs = Inputs(spark, untidy)
    item_batches = [
        inputs.billing_items.filter(predicate)
        for predicate in build_arrival_filters(inputs.billing_items, 2)
    ]
    input_batches = zip(make_out_of_order_batches(inputs.conditions), item_batches)
    run_with_a_stop(conditions.start, "condition_outcomes", *input_batches)
    report = conditions.daily_report(warehouse)
    assert_matches_sql(report, spec_sql("daily_condition_matches"), untidy)


def test_alerts_handle_redelivered_first_batch(
    spark, untidy, warehouse, run_with_a_stop
):
    records = Inputs(spark, untidy).records
    in_first_batch, _ = build_arrival_filters(records, 2)
    run_with_a_stop(
        alerts.start,
        "negative_revenue_alerts",
        [records.filter(in_first_batch)],
        [records],
    )
    alerts_df = warehouse.read("negative_revenue_alerts").drop("batch_id")
    assert_matches_sql(alerts_df, spec_sql("negative_revenue_alerts"), untidy)


def test_condition_match_window_is_exactly_one_day(spark, warehouse, tmp_path):
    def make_billing_df(table_name: str, *rows):
        return table(spark, table_name, "bill_docnum loaded_at", *rows, bill_itemnum=1)

    noon = "2024-01-01 12:00:00Z"
    day_later = "2024-01-02 12:00:00Z"
    input_batches = [
        ([(1, noon), (2, noon), (3, noon)], [(9, day_later)]),
        ([], [(1, day_later), (2, "2024-01-02 12:00:00.000001Z")]),
    ]
    for condition_rows, item_rows in input_batches:
        batch = make_billing_df("billing_conditions", *condition_rows), make_billing_df(
            "billing_items", *item_rows
        )
        conditions.start(
            warehouse, *write_to_inboxes(tmp_path, *batch)
        ).awaitTermination()
    matched_df = warehouse.read("matched_conditions").filter(
        "item.loaded_at IS NOT NULL"
    )
    assert values(matched_df, "bill_docnum") == [(1,)]
    assert values(warehouse.read("unmatched_conditions"), "bill_docnum") == [(2,), (3,)]


def test_running_revenue_and_alert_numbers_persist_across_restart(
    spark, warehouse, tmp_path
):
    for batch in ([(1, -5), (2, -1), (3, 6)], [(4, -1), (5, 3), (6, -2), (7, "-0.01")]):
        records = table(
            spark,
            "copa_items",
            "record_id net_share",
            *batch,
            customer="c",
            fisc_per="2024001",
            fisc_year=2024,
            loaded_at="2024-01-01",
        )
        alerts.start(warehouse, *write_to_inboxes(tmp_path, records)).awaitTermination()
    alert_rows = values(
        warehouse.read("negative_revenue_alerts"), "record_id alert_no running_revenue"
    )
    assert alert_rows == [(1, 1, -5), (4, 2, -1), (7, 3, -0.01)]


def test_out_of_order_items_match_their_conditions(
    spark, small, warehouse, run_with_a_stop
):
    inputs = Inputs(spark, small)
    input_batches = zip(
        make_out_of_order_batches(inputs.conditions),
        make_out_of_order_batches(inputs.billing_items),
    )
    run_with_a_stop(conditions.start, "condition_outcomes", *input_batches)
    report = conditions.daily_report(warehouse)
    assert_matches_sql(report, spec_sql("daily_condition_matches"), small)


def test_out_of_order_records_produce_correct_alerts(
    spark, untidy, warehouse, run_with_a_stop
):
    records = Inputs(spark, untidy).records
    run_with_a_stop(
        alerts.start,
        "negative_revenue_alerts",
        *zip(make_out_of_order_batches(records)),
    )
    alerts_df = warehouse.read("negative_revenue_alerts").drop("batch_id")
    assert_matches_sql(alerts_df, spec_sql("negative_revenue_alerts"), untidy)


def test_backlog_is_split_into_batches(spark, tiny, warehouse, tmp_path, configure):
    configure({settings.MAX_BATCH_BYTES: "1"})
    inboxes = write_to_inboxes(tmp_path, Inputs(spark, tiny).records.repartition(2))
    layers.start(warehouse, *inboxes).awaitTermination()
    assert warehouse.table(layers.RAW).partitions("batch_id") == {"0", "1"}
    assert_matches_sql(
        warehouse.read("records_summary"), spec_sql("record_layer_summary"), tiny
    )


def test_accepts_single_file_source_and_prunes_seen_ids_by_period(
    spark, tiny, warehouse
):
    inputs = Inputs(spark, tiny)
    layers.start(warehouse, inputs.path("copa_items")).awaitTermination()
    oldest, *_, newest = values(inputs.records, "fisc_per record_id")
    batch = table(spark, "copa_items", "fisc_per record_id", oldest, newest)
    seen_ids = batches.get_seen_ids(warehouse.table(layers.RAW), batch, batch_id=1)
    assert values(seen_ids) == sorted([oldest[1:], newest[1:]])
    assert (
        "fisc_per"
        in get_executed_plan(seen_ids)
        .partition("PartitionFilters")[2]
        .partition("]")[0]
    )
