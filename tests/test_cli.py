"""Tests for the command-line interface."""

from collections import Counter

import pytest

from marginflow.catalogue import QUERIES
from marginflow.cli import main
from marginflow.plans.maintenance.cost_history import COST_SHEET_SCHEMA
from marginflow.plans.maintenance.feeds import FEED_FILE_SCHEMA
from marginflow.sources.csv import write_csv
from marginflow.sources.inputs import Inputs
from tests.rows import values

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_writes_its_result(spark, tiny, tmp_path):
    main(
        [
            "query",
            "variance_feed_totals",
            "--source",
            tiny,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "total_ppv" in spark.read.parquet(str(tmp_path / "out")).columns


@pytest.fixture(scope="module")
def target(tmp_path_factory):
    return tmp_path_factory.mktemp("environments")


def test_job_publishes_to_selected_environment(spark, tiny, target):
    location_args = ["--source", tiny, "--target", str(target), "--environment", "test"]
    main(["job", "gl_balances", *location_args, "--as-of", "2024-01-15"])
    assert (target / "test" / "gl_balances" / "fisc_per=2024001").is_dir()
    periods = spark.table("marginflow_test.gl_balances").select("fisc_per").distinct()
    assert values(periods) == [("2024001",)]


@pytest.mark.parametrize(
    ("stored", "commands"),
    [
        ("numbered_conditions", ["number-conditions --source {tiny}"]),
        ("equipment_register", ["update-register --source {tiny} --start 2024001"]),
        ("current_uploads", ["merge-uploads --source {tiny} --batch-id 1"]),
        (
            "customer_totals",
            ["store-totals --source {tiny}", "restate-totals --source {tiny}"],
        ),
        ("feed_rows", ["load-feeds --files {files}/feeds --batch-id 1"]),
        ("standard_cost_history", ["merge-costs --files {files}/costs"]),
    ],
)
def test_maintenance_command_is_idempotent(
    spark, tiny, target, tmp_path, stored, commands
):
    inputs, results = Inputs(spark, tiny), []
    write_csv(inputs.feeds.select(*FEED_FILE_SCHEMA.names), f"{tmp_path}/feeds")
    write_csv(
        inputs.cost_versions.select(*COST_SHEET_SCHEMA.names), f"{tmp_path}/costs"
    )
    for command in (*commands, commands[-1]):
        args = [token.format(tiny=tiny, files=tmp_path) for token in command.split()]
        main([*args, "--target", str(target), "--environment", "test"])
        results.append(Counter(spark.table(f"marginflow_test.{stored}").collect()))
    assert results[-1] and results[-1] == results[-2]


def test_stream_ingests_each_file_exactly_once(spark, tiny, tmp_path):
    records = Inputs(spark, tiny).records
    records.write.parquet(str(tmp_path / "copa_items.parquet"))
    location_args = [
        "--source",
        str(tmp_path),
        "--target",
        str(tmp_path),
        "--environment",
        "prod",
    ]
    for _ in range(2):
        main(["stream", "layers", *location_args])
    assert spark.table("marginflow_prod.records_raw").count() == records.count()


def test_invalid_range_exits_with_error_message(tiny, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(
            ["close", "--source", tiny, "--target", str(tmp_path), "--start", "2024002"]
        )
    assert exc_info.value.code == 1
    assert "both a start and an end" in capsys.readouterr().err
