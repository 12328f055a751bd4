"""Tests for physical plan properties that determine whether the jobs scale on a cluster."""

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marginflow import settings
from marginflow.functions.periods import PeriodRange
from marginflow.operators.columns import union_by_name
from marginflow.operators.comparison import compare_versions
from marginflow.operators.joins import lookup, lookup_small
from marginflow.operators.placement import Placement
from marginflow.operators.pruning import DocumentScope
from marginflow.operators.running import number_rows
from marginflow.operators.skew import HotGroups, join_parents, with_group_totals
from marginflow.plans import jobs, tables
from marginflow.plans.books import Books
from marginflow.plans.lines.fact import FACT_KEY, STATEMENT_MEASURES
from marginflow.plans.lines.queries import gross_to_net_waterfall
from marginflow.plans.pricing.conditions import item_amounts
from marginflow.sources.inputs import Inputs
from marginflow.sources.scratch import stage
from marginflow.sources.warehouse import Warehouse
from marginflow.specs import spec_sql
from tests.compare import assert_matches_sql
from tests.rows import get_executed_plan, table, values

ROWS = 60_000


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.maxMetadataStringLength": "1000",
            settings.MAX_GROUP_ROWS: "500",
        }
    )


@pytest.fixture
def half_hot(spark):
    return stage(
        spark.range(0, ROWS, 1, 8).selectExpr("id", "if(id % 2 = 0, 0, id) AS key"),
        "hot",
    )


def max_partition_rows(df) -> int:
    sizes = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), *map(F.max, df.columns)
    )
    return max(row[1] for row in sizes.collect())


def test_lookup_against_unmaterialised_aggregate_uses_skew_join(half_hot):
    totals = half_hot.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(half_hot.join(totals, "key", "left"))
    assert "skew=true" in get_executed_plan(lookup(half_hot, totals, ["key"]))


def test_group_totals_split_hot_key_across_partitions(half_hot):
    hot_groups = HotGroups.find(half_hot, ["key"])
    assert (
        max_partition_rows(
            with_group_totals(half_hot, hot_groups, "id", {"n": F.count("*")})
        )
        < ROWS / 4
    )


def test_join_parents_splits_duplicate_rows_across_partitions(spark, half_hot):
    parents = spark.range(ROWS).selectExpr("id AS key", "id + 1 AS label")
    joined = join_parents(half_hot.select("key"), parents, ["key"])
    assert max_partition_rows(joined) < ROWS / 4
    assert joined.filter("label = key + 1").count() == ROWS


def test_number_rows_splits_duplicate_rows_across_partitions(half_hot):
    duplicates = half_hot.selectExpr("key", "key AS value")
    assert max_partition_rows(number_rows(duplicates, ["key"], ["value"])) < ROWS / 4


def test_lookup_table_is_broadcast_only_below_size_limit(spark, half_hot, configure):
    lookup_df = stage(spark.range(100).selectExpr("id AS key", "id AS label"), "side")
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_small(half_hot, lookup_df, ["key"])
    )
    configure({settings.MAX_BROADCAST_BYTES: "100"})
    assert "Broadcast" not in get_executed_plan(
        lookup_small(half_hot, lookup_df, ["key"])
    )


def test_scans_use_period_filter_pushdown_and_column_pruning(spark, tiny):
    books = Books.open(spark, tiny, PeriodRange("2024002", "2024003"))
    plan = get_executed_plan(books.gl_balances())
    assert "GreaterThanOrEqual(fisc_per,2024002)" in plan
    assert "GreaterThanOrEqual(fisc_year,2024)" in plan
    assert "item_text" not in plan


def test_line_fact_matches_spec_with_broadcast_disabled(spark, untidy, configure):
    configure({settings.MAX_BROADCAST_BYTES: "0"})
    fact = Books.open(spark, untidy).line_fact().select(*FACT_KEY, *STATEMENT_MEASURES)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("Broadcast", "CartesianProduct", "SinglePartition", "Python"):
        assert forbidden not in plan
    assert_matches_sql(fact, spec_sql("line_fact"), untidy)


def test_line_fact_codegen_stays_below_jit_method_size_limit(
    spark, tiny, configure, capsys
):
    books = Books.open(spark, tiny)
    fact = books.line_fact().union(books.line_fact(by_period=True))
    configure({"spark.sql.adaptive.enabled": "false"})
    fact.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_group_totals_join_lookup_tables_without_reshuffling_input(spark, half_hot):
    lookup_dfs = [
        spark.range(ROWS).selectExpr("id AS key", f"id AS {name}") for name in "ab"
    ]
    no_hot_groups = HotGroups(("key",), None)
    result = with_group_totals(
        half_hot, no_hot_groups, "id", {"n": F.count("*")}, lookup_dfs
    )
    assert get_executed_plan(result).count("Exchange hashpartitioning") == 1 + len(
        lookup_dfs
    )


def test_document_pruning_avoids_shuffle_and_keeps_late_conditions(spark, tmp_path):
    old_items = [(docnum, "2024001") for docnum in range(100, 200)]
    items = [*old_items, (7, "2024006"), (500, "2024006")]
    common_fields = {"bill_itemnum": 1, "material": "m"}
    inputs = {
        "copa_items": table(
            spark, "copa_items", "ref_docnum fisc_per", (150, "2024006"), *old_items
        ),
        "billing_items": table(
            spark,
            "billing_items",
            "bill_docnum fisc_per",
            *items,
            posting_status="C",
            **common_fields,
        ),
        "billing_conditions": table(
            spark,
            "billing_conditions",
            "bill_docnum",
            *(item[:1] for item in items),
            condition_type="YRB0",
            condition_val=-3,
            loaded_at="2024-09-30",
            **common_fields,
        ),
    }
    for name, df in inputs.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    books = Books.open(spark, str(tmp_path), PeriodRange("2024006", "2024006"))
    _, conditions = books.billing_documents()
    plan = get_executed_plan(conditions)
    assert "LessThanOrEqual(bill_docnum,500)" in plan and "hashpartitioning" not in plan
    assert values(conditions, "bill_docnum") == [(7,), (150,), (500,)]
    assert values(books.rebates(), "bill_docnum rms_total") == [
        (7, -3),
        (150, -3),
        (500, -3),
    ]


def test_large_document_scope_filters_by_bucket_without_false_negatives(spark):
    document_ids = spark.range(2560, 5120, 3).union(spark.range(1))
    scope = DocumentScope.of(document_ids, "id", max_buckets=50)
    filtered = scope.select(spark.range(ROWS), "id")
    assert document_ids.subtract(filtered).isEmpty() and filtered.count() == 256 + 2560
    assert (
        DocumentScope.of(document_ids.limit(0), "id")
        .select(document_ids, "id")
        .isEmpty()
    )


def test_line_fact_reads_conditions_once_and_adds_cost_columns_after_last_shuffle(
    spark, tiny, monkeypatch, capsys
):
    read_counts, read_table = Counter(), Inputs.table
    monkeypatch.setattr(
        Inputs,
        "table",
        lambda self, name: read_counts.update([name]) or read_table(self, name),
    )
    jobs.LINE_FACT.compute(Books.open(spark, tiny)).explain("formatted")
    plan = capsys.readouterr().out
    assert read_counts["billing_conditions"] == 1 and "billing_conditions" not in plan
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[(\d+)\]: (.*)", plan)
    assert "REBALANCE" in plan and not jobs.LINE_FACT.regroup
    assert all(
        int(width) < 50 and "resin" not in columns for width, columns in shuffle_inputs
    )


def test_loss_maker_view_uses_skew_join_on_customer(spark, tiny, warehouse, half_hot):
    df = half_hot.selectExpr(
        "id AS line_id", "string(key) AS customer", "'2024001' AS fisc_per"
    )
    warehouse.table(tables.PNL_LONG).overwrite(df, written_by="line_fact")
    loss_makers = df.drop("line_id").distinct()
    warehouse.versioned_table(tables.NEGATIVE_CUSTOMER_PERFORMANCE).write(loss_makers)
    view = jobs.publish_loss_maker_view(Inputs(spark, tiny), warehouse)
    plan = get_executed_plan(view.select("line_id", "customer_name"))
    assert re.search(r"Join\(skew=true\) \[customer", plan)


def test_materialised_fact_lines_have_one_period_per_file(spark, tiny):
    lines = (
        Books.open(spark, tiny)
        .written("line_fact", *FACT_KEY)
        .filter("source = 'line'")
    )
    file_periods = lines.select(
        F.input_file_name().alias("file"), "fisc_per"
    ).distinct()
    assert file_periods.count() == file_periods.select("file").distinct().count() > 8


def test_task_writes_multiple_period_partitions_without_sorting(
    spark, warehouse, configure
):
    # Without a sort, a task writes to all period partitions concurrently rather than one at a time.
    configure({"spark.sql.files.maxRecordsPerFile": "2"})
    df = spark.range(0, 6 * 30, 1, 1).selectExpr(
        "string(2024001 + id % 30) AS fisc_per"
    )
    target = warehouse.table(tables.PNL_LONG)
    target.overwrite(df, written_by="line_fact")
    paths = [
        Path(urlparse(uri).path)
        for uri in target.read(written_by="line_fact").inputFiles()
    ]
    first_mtimes, last_mtimes = (
        [path.stat().st_mtime_ns for path in paths if file_counter in path.name]
        for file_counter in (".c000.", ".c002.")
    )
    assert len(first_mtimes) == len(last_mtimes) == 30 and max(first_mtimes) <= min(
        last_mtimes
    )


def test_loss_maker_view_filters_customers_before_shuffle(spark, tiny, warehouse):
    df = spark.range(ROWS).selectExpr("string(id) AS customer", "'2024001' AS fisc_per")
    warehouse.table(tables.PNL_LONG).overwrite(df, written_by="line_fact")
    loss_makers = df.filter("customer LIKE '%00'")
    warehouse.versioned_table(tables.NEGATIVE_CUSTOMER_PERFORMANCE).write(loss_makers)
    view = jobs.publish_loss_maker_view(Inputs(spark, tiny), warehouse).select(
        "customer"
    )
    assert re.search(r"BroadcastHashJoin .*xxhash64.*LeftSemi", get_executed_plan(view))
    assert values(view) == values(loss_makers, "customer")


def test_line_fact_shuffles_source_records_once(spark, tiny, capsys):
    jobs.LINE_FACT.compute(Books.open(spark, tiny)).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert sum("posting_date" in columns for columns in shuffle_inputs) == 1


def test_copartitioned_join_matches_rows_for_any_period(spark):
    df = spark.range(900).selectExpr("id", "nullif(string(id % 3), '0') AS fisc_per")
    placement = Placement.of_sizes(df.filter("id % 3 < 2"), ["id"], F.count("*"))
    lookup_df = placement.place(df.withColumn("partner", F.col("id"))).drop("fisc_per")
    joined = lookup(placement.place(df), lookup_df, ["id"])
    assert get_executed_plan(joined).count("Exchange") == 2
    assert values(joined, "id partner") == [(i, i) for i in range(900)]


def test_line_fact_files_are_sorted_by_material_and_quantity_and_use_zstd(
    spark, tiny, warehouse
):
    fact = Books.open(spark, tiny).written("line_fact", *FACT_KEY, "financial_vol_pc")
    target = warehouse.table(tables.LINE_FACT)
    target.overwrite(fact)
    for df in (fact, target.read()):
        path = urlparse(
            df.filter("source = 'line'").select(F.input_file_name()).first()[0]
        ).path
        parquet_file = pq.ParquetFile(path)
        lines = [
            row for row in parquet_file.read().to_pylist() if row["source"] == "line"
        ]
        sort_keys = [(line["material"], line["financial_vol_pc"]) for line in lines]
        assert sort_keys == sorted(sort_keys)
        assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_mix_tables_are_written_by_period_without_reshuffling(spark, tiny):
    books = Books.open(spark, tiny)
    for job in (jobs.CUSTOMER_MIX, jobs.HIERARCHY_MIX):
        published = job.publish(books, Warehouse.scratch(spark))
        assert not job.regroup
        assert len(published.inputFiles()) <= sum(books.cell_placement().tasks.values())


def test_item_amounts_joins_and_aggregates_with_one_shuffle_per_input(spark, tiny):
    inputs = Inputs(spark, tiny)
    sample_conditions = stage(inputs.conditions.limit(200), "conditions")
    plan = get_executed_plan(item_amounts(inputs.billing_items, sample_conditions))
    assert plan.count("Exchange hashpartitioning") == 2


def test_allocated_fact_shuffles_cell_amounts_once(spark, tiny, capsys):
    Books.open(spark, tiny).line_fact_allocated().explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum(
            "other_subs" in columns and "customer" in columns
            for columns in shuffle_inputs
        )
        == 1
    )


def test_copartitioned_versions_are_compared_without_reshuffling(spark):
    df = spark.range(900).selectExpr(
        "string(id % 3) AS fisc_per", "id", "double(id) AS amount"
    )
    versions = (
        df.filter("id > 9"),
        df.filter("id < 880").withColumn("amount", F.lit(50.0)),
    )
    keys = ["fisc_per", "id"]
    placement = Placement.of_sizes(df, ["id"], F.count("*"))
    expected = values(compare_versions(*versions, keys, per="fisc_per"))

    result = compare_versions(*map(placement.place, versions), keys, per="fisc_per")
    assert (
        "hashpartitioning(key" not in get_executed_plan(result)
        and values(result) == expected
    )
    partly_copartitioned = (
        union_by_name(placement.place(v.filter("id < 500")), v.filter("id > 499"))
        for v in versions
    )
    assert (
        values(compare_versions(*partly_copartitioned, keys, per="fisc_per"))
        == expected
    )


def test_waterfall_partition_size_is_bounded_with_one_shuffle_partition(
    spark, small, configure
):
    configure({"spark.sql.shuffle.partitions": "1", settings.MAX_TASK_ROWS: "200"})
    assert max_partition_rows(gross_to_net_waterfall(spark, small)) < 400
