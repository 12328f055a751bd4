"""Tests for loads, upserts and restatements, including idempotency and out-of-order batches."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from marginflow.functions.periods import ALL_PERIODS
from marginflow.operators.quality import DataQualityError
from marginflow.plans.maintenance import (
    billing_totals,
    cost_history,
    equipment_register,
    feeds,
    postings,
)
from marginflow.sources.csv import read_csv, write_csv
from tests.rows import make_df, table, values

# Synthetic remarks covering CSV edge cases.
REMARKS = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    '",',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "dos\r\nline",
    "mac\rline",
    "\n",
    "\r",
    "  padded  ",
    " ",
    "\ttab\t",
    "# no comment",
    "señal 日本 🙂",
    "null",
    "x" * 50_000,
]


def test_csv_round_trip_preserves_remarks(spark, tmp_path):
    df = make_df(spark, "n int, remark string", *enumerate(REMARKS))
    write_csv(df.coalesce(1), str(tmp_path / "files"))
    valid, rejected = read_csv(spark, str(tmp_path / "files"), df.schema)
    assert values(valid, "n remark") == list(enumerate(REMARKS))
    assert rejected.isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_rows_are_rejected_with_a_reason(warehouse, tmp_path, line_end):
    # Synthetic upload with deliberately malformed rows.
    lines = [
        "feed,fisc_per,customer,material,amount,remark",
        "ipp,2024001,c1,m,1.50,fine",
        "ipp,2024001,c2,m,n/a,",
        "ipp,2024001,c3,m,,",
        "ipp,2024001,c4,m,1,50,comma",
        "ipp,2024001,c5",
    ]
    (tmp_path / "upload.csv").write_text(line_end.join(lines), newline="")
    for _ in range(2):
        feeds.load_files(warehouse, str(tmp_path), batch_id=1, line_end=line_end)
    assert values(warehouse.read("feed_rows"), "amount source_file") == [
        (1.5, "upload.csv")
    ]
    assert values(warehouse.read("feed_rows_rejected"), "customer reason") == [
        ("c2", "amount is not a valid decimal(18,2)"),
        ("c3", "amount is missing"),
        ("c4", "wrong number of fields"),
        ("c5", "wrong number of fields"),
    ]
    assert values(feeds.build_load_report(warehouse)) == [
        ("ipp", "2024001", 1, 4, 1.5, 4)
    ]


def test_header_mismatch_raises(warehouse, tmp_path):
    (tmp_path / "upload.csv").write_text(
        "feed,fisc_per,material,customer,amount,remark\n,,,,1,\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        feeds.load_files(warehouse, str(tmp_path), batch_id=1)


def test_reloading_corrected_batch_clears_rejected_rows(warehouse, tmp_path):
    for amount in ("n/a", "2"):
        header = ",".join(feeds.FEED_FILE_SCHEMA.names)
        (tmp_path / "upload.csv").write_text(f"{header}\nipp,2024001,c,m,{amount},\n")
        feeds.load_files(warehouse, str(tmp_path), batch_id=1)
    assert values(feeds.build_load_report(warehouse)) == [
        ("ipp", "2024001", 1, 0, 2, 0)
    ]


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 1, 0)])
def test_upsert_keeps_latest_upload_regardless_of_batch_order(spark, warehouse, order):
    batches = [
        [("a.csv", "2024-01-01", 1), ("a.csv", "2024-01-01", 2)],
        [
            ("a.csv", "2024-01-02", 3),
            ("a.csv", "2024-01-02", 3),
            (None, "2024-01-01", 4),
        ],
        [("a.csv", "2024-01-02", 5), ("a.csv", None, 6), (None, "2024-01-09", 7)],
    ]
    target = warehouse.table(feeds.CURRENT_UPLOADS)
    for batch_id in order:
        df = make_df(
            spark,
            "file_name string, modified_at timestamp, amount int",
            *batches[batch_id],
        )
        source_metadata = F.struct("file_name", "modified_at").alias("source_metadata")
        feeds.upsert_uploads(target, df.select("amount", source_metadata), batch_id)
    assert values(target.read(), "amount") == [(3,), (3,), (4,), (5,), (6,), (7,)]


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_late_row_for_older_period_does_not_overwrite_equipment_location(
    spark, warehouse, order
):
    batches = [
        [
            (1, "2024002", "2024-03-01", None, "new"),
            (2, "2024002", "2024-03-01", None, "z"),
        ],
        [
            (1, "2024001", "2024-04-01", "old", "old"),
            (2, "2024002", "2024-03-01", "shop", None),
        ],
    ]
    register = warehouse.versioned_table(equipment_register.EQUIPMENT_REGISTER)
    for batch_id in order:
        columns = "equipment fisc_per loaded_at ship_to cost_center"
        df = table(spark, "cdo_history", columns, *batches[batch_id])
        equipment_register.upsert_equipment_list(register, df)
    assert values(
        register.read(), "equipment fisc_per first_period ship_to cost_center"
    ) == [
        (1, "2024002", "2024001", None, "new"),
        (2, "2024002", "2024002", "shop", None),
    ]


def test_cost_history_applies_backdated_updates_and_rejects_invalid_versions(
    spark, warehouse, tmp_path
):
    def load_cost_sheet(name: str, *versions: tuple) -> None:
        df = table(
            spark,
            "standard_cogs",
            "start_at resin_pc",
            *versions,
            material="m",
            fisc_year=2024,
        )
        write_csv(
            df.select(*cost_history.COST_SHEET_SCHEMA.names), str(tmp_path / name)
        )
        cost_history.upsert_cost_sheets(warehouse, str(tmp_path / name))

    load_cost_sheet("first", ("2024-01-01", 1), ("2024-07-01", 3))
    load_cost_sheet("back-dated", ("2024-04-01", None), ("2024-07-01", 4))
    for name, second_start in (("ambiguous", "2024-09-01"), ("undated", None)):
        with pytest.raises(DataQualityError):
            load_cost_sheet(name, ("2024-09-01", 5), (second_start, 6))
    history = warehouse.read(cost_history.COST_HISTORY.name)
    assert values(history, "start_at end_at is_current resin_pc") == [
        (date(2024, 1, 1), date(2024, 4, 1), False, 1),
        (date(2024, 4, 1), date(2024, 7, 1), False, None),
        (date(2024, 7, 1), None, True, 4),
    ]


def test_posting_archive_supports_schema_evolution(spark, warehouse):
    postings.append_postings(
        warehouse, make_df(spark, "balance decimal(9,2)", ("1.25",))
    )
    postings.append_postings(
        warehouse, make_df(spark, "tax decimal(5,1), item_num long", ("0.5", 2))
    )
    archive = warehouse.table(postings.POSTING_ARCHIVE).read()
    assert values(archive, "item_num balance tax") == [
        (None, 1.25, None),
        (2, None, 0.5),
    ]
    assert dict(archive.dtypes)["tax"] == "decimal(38,18)"


def test_restating_rewrites_only_periods_with_late_rows(spark, warehouse):
    calendar = table(
        spark,
        "fiscal_periods",
        "fisc_per period_end",
        ("2024001", "2024-01-26"),
        ("2024002", "2024-02-23"),
    )
    records = table(
        spark,
        "copa_items",
        "fisc_per loaded_at",
        ("2024001", "2024-01-31 23:59:59Z"),
        ("2024001", "2024-02-01 00:00:00Z"),
        ("2024002", "2024-02-01 00:00:00Z"),
        ("2024013", "2030-01-01 00:00:00Z"),
        net_share=10,
    )
    flagged = billing_totals.with_late_arrival_flag(records, calendar)
    totals = warehouse.table(billing_totals.CUSTOMER_TOTALS)
    billing_totals.write_customer_totals(
        totals, flagged.filter("NOT is_late"), ALL_PERIODS
    )
    original_files = totals.read(fisc_per="2024002").inputFiles()
    billing_totals.restate_late_periods(totals, records, flagged.filter("is_late"))
    assert totals.read(fisc_per="2024002").inputFiles() == original_files
    expected = [("2024001", 20), ("2024002", 10), ("2024013", 10)]
    assert values(totals.read(), "fisc_per net_share") == expected
