"""Tests for table specs, idempotent writes and scratch storage."""

from dataclasses import replace
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marginflow import settings
from marginflow.concurrency import run_concurrently
from marginflow.functions.periods import ALL_PERIODS, PeriodRange
from marginflow.operators.quality import DataQualityError
from marginflow.sources import files
from marginflow.sources.schemas import DOUBLE, INT, TEXT, struct
from marginflow.sources.scratch import passing_tables, scratch_path, stage
from marginflow.sources.warehouse import TableSpec, Warehouse
from tests.rows import make_df, values

SALES = TableSpec(
    "sales",
    "The shop's sales",
    struct(fisc_per=TEXT, item=TEXT, cases=INT),
    partition_by=("fisc_per",),
    key=("fisc_per", "item"),
    column_comments={"cases": "The item's cases"},
)
FIRST_LOAD = [("2024001", "a", 1), ("2024002", "a", 2), ("2024003", "a", 3)]


def sales(spark, *rows):
    return make_df(spark, "fisc_per string, item string, cases int", *rows)


@pytest.fixture
def stored(spark, warehouse):
    table = warehouse.table(SALES)
    table.replace_periods(sales(spark, *FIRST_LOAD), ALL_PERIODS)
    return table


def test_table_is_created_with_types_and_comments(spark, warehouse):
    table = warehouse.table(SALES)
    assert table.read().dtypes == [
        ("fisc_per", "string"),
        ("item", "string"),
        ("cases", "int"),
    ]
    assert spark.catalog.getTable(table.name).description == "The shop's sales"
    comments = {
        column.name: column.description
        for column in spark.catalog.listColumns(table.name)
    }
    assert comments["cases"] == "The item's cases"


def test_dictionary_encodes_codes_but_not_amounts(spark, warehouse):
    table = warehouse.table(
        TableSpec("costs", "Costs", struct(item=TEXT, amount=DOUBLE))
    )
    table.append(
        spark.range(99, numPartitions=1).selectExpr("'a' AS item", "1.5D AS amount")
    )
    row_group = pq.read_metadata(urlparse(table.read().inputFiles()[0]).path).row_group(
        0
    )
    assert [row_group.column(index).has_dictionary_page for index in (0, 1)] == [
        True,
        False,
    ]


def test_amounts_and_labels_omit_parquet_statistics_but_remain_filterable(
    spark, warehouse
):
    schema = struct(item=TEXT, unit=TEXT, amount=DOUBLE)
    table = warehouse.table(TableSpec("costs", "Costs", schema, labels=("unit",)))
    df = make_df(
        spark,
        "item string, unit string, amount double",
        ("a", "PHP", 1),
        ("b", None, 2),
    )
    table.append(df.coalesce(1))
    row_group = pq.read_metadata(urlparse(table.read().inputFiles()[0]).path).row_group(
        0
    )
    assert [row_group.column(index).is_stats_set for index in range(3)] == [
        True,
        False,
        False,
    ]
    assert values(table.read().filter("unit = 'PHP' AND amount < 2"), "item") == [
        ("a",)
    ]
    assert values(table.read().filter("unit IS NULL"), "item") == [("b",)]


def test_replace_periods_drops_stale_partitions_only_within_range(spark, stored):
    for _ in range(2):
        stored.replace_periods(
            sales(spark, ("2024003", "b", 9)), PeriodRange("2024002")
        )
        assert values(stored.read()) == [("2024001", "a", 1), ("2024003", "b", 9)]
    assert stored.partitions("fisc_per") == {"2024001", "2024003"}


def test_replace_periods_with_empty_input_clears_range(spark, stored):
    stored.replace_periods(sales(spark), PeriodRange("2024001", "2024002"))
    assert values(stored.read()) == FIRST_LOAD[2:]


def test_replace_periods_with_input_empty_at_runtime_clears_range(spark, stored):
    empty_df = (
        spark.range(9)
        .filter("id * id = 2")
        .selectExpr("string(id) AS fisc_per", "1 AS item")
    )
    stored.replace_periods(
        empty_df.distinct().hint("rebalance", "fisc_per"), PeriodRange("2024002")
    )
    assert values(stored.read()) == FIRST_LOAD[:1]


def test_duplicate_key_fails_without_modifying_table(spark, stored):
    duplicates_df = sales(spark, ("2024001", None, 1), ("2024001", None, 2))
    with pytest.raises(DataQualityError):
        stored.replace_periods(duplicates_df, ALL_PERIODS)
    assert values(stored.read()) == FIRST_LOAD


def test_out_of_range_row_fails_without_modifying_table(spark, stored):
    df = stage(sales(spark, ("2024001", "b", 7), ("2024003", "b", 7)), "rows")
    with pytest.raises(PySparkException, match="2024003 is outside"):
        stored.replace_periods(df, PeriodRange("2024001", "2024002"))
    assert values(stored.read()) == FIRST_LOAD


def test_jobs_sharing_a_table_overwrite_only_their_own_partitions(spark, warehouse):
    schema = struct(fisc_per=TEXT, item=TEXT, cases=INT, owner=TEXT)
    table = warehouse.table(
        replace(SALES, schema=schema, partition_by=("owner", "fisc_per"))
    )
    for owner in ("one", "other"):
        table.replace_periods(sales(spark, *FIRST_LOAD), ALL_PERIODS, owner=owner)
    table.replace_periods(sales(spark, ("2024001", "b", 5)), ALL_PERIODS, owner="one")
    assert values(table.read(owner="one").drop("owner")) == [("2024001", "b", 5)]
    assert values(table.read(owner="other").drop("owner")) == FIRST_LOAD


def test_new_catalog_recovers_partitions_and_evolved_schema(spark, warehouse, stored):
    with_note = sales(spark, ("2024003", "a", 4)).withColumn("note", F.lit("new"))
    stored.replace_periods(with_note, PeriodRange("2024002"))
    expected = [("2024001", "a", 1, None), ("2024003", "a", 4, "new")]
    assert values(stored.read()) == expected
    reopened = Warehouse(spark, f"{warehouse.database}_reopened", warehouse.folder)
    assert values(reopened.table(SALES).read()) == expected


def test_versioned_table_writes_are_atomic_and_idempotent(spark, warehouse):
    counter = warehouse.versioned_table(TableSpec("counter", "A count", struct(n=INT)))
    counter.write(make_df(spark, "n int", (0,)))
    for version in (1, 2, 3, 3):
        counter.write(counter.read(version - 1).selectExpr("n + 1 AS n"), version)
    with pytest.raises(PySparkException):
        counter.write(counter.read().selectExpr("int(raise_error('stop')) AS n"))
    assert values(counter.read()) == values(warehouse.read("counter")) == [(3,)]
    assert values(warehouse.read("counter_versions"), "version") == [(2,), (3,)]


def test_empty_version_reads_as_empty_in_original_and_new_catalog(spark, warehouse):
    spec = TableSpec("counter", "A count", struct(n=INT))
    counter = warehouse.versioned_table(spec)
    counter.write(make_df(spark, "n int", (1,)))
    counter.write(make_df(spark, "n int"))
    reopened = Warehouse(spark, f"{warehouse.database}_reopened", warehouse.folder)
    assert values(counter.read()) == values(warehouse.read("counter")) == []
    assert (
        values(reopened.existing_table(spec).read())
        == values(reopened.read("counter"))
        == []
    )


def test_scratch_tables_are_deleted_on_context_exit_unless_kept(spark):
    with passing_tables(spark):
        (temp_file,) = run_concurrently(
            spark, lambda: stage(spark.range(3), "passing").inputFiles()[0]
        )
        retained_df = stage(spark.range(3), "kept", keep=True)
    assert not files.exists(spark, temp_file) and retained_df.count() == 3


def test_rejects_different_location_for_existing_database(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="lies in"):
        Warehouse(spark, warehouse.database, str(tmp_path))


def test_supports_paths_with_spaces_and_quotes(spark, tmp_path):
    table = Warehouse(spark, "oddly_placed", str(tmp_path / "the shop's data")).table(
        SALES
    )
    table.replace_periods(sales(spark, *FIRST_LOAD), ALL_PERIODS)
    assert values(table.read()) == FIRST_LOAD


def test_rejects_unknown_environment(spark, tmp_path):
    with pytest.raises(ValueError, match="environment"):
        Warehouse.of_environment(spark, str(tmp_path), "production")


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    session = Mock(
        _jvm=spark._jvm, _jsc=spark._jsc, conf={"spark.checkpoint.dir": str(tmp_path)}
    )
    assert scratch_path(session, "rows").startswith(str(tmp_path))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(Mock(sparkContext=context, conf={}), "rows")


def test_default_setting_reverts_on_exit_and_respects_user_config(spark, configure):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with settings.default_setting(spark, key, "8"):
        with settings.default_setting(spark, key, "8"):
            pass
        assert spark.conf.get(key) == "8"
    assert spark.conf.get(key) == "0"
    configure({key: "2"})
    with settings.default_setting(spark, key, "8"):
        assert spark.conf.get(key) == "2"
