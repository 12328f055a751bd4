"""Maintain the standard cost history (SCD Type 2) from effective-dated cost sheets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.operators.columns import derive_columns, select_by_name
from marginflow.operators.quality import assert_empty, assert_unique
from marginflow.sources.csv import read_csv
from marginflow.sources.schemas import (
    BOOLEAN,
    COST_RATE_COLUMNS,
    STANDARD_COGS,
    struct,
    types_of,
)
from marginflow.sources.warehouse import TableSpec, Warehouse

VERSION_KEY = ("material", "fisc_year", "start_at")
COST_SHEET_SCHEMA = struct(**types_of(STANDARD_COGS, *VERSION_KEY, *COST_RATE_COLUMNS))
COST_HISTORY = TableSpec(
    "standard_cost_history",
    "Every version of each material's standard cost, with the day on which the next one starts",
    struct(**types_of(STANDARD_COGS), is_current=BOOLEAN),
)


def merge_versions(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert cost versions into the history, matching on `VERSION_KEY`.

    End dates are recomputed, so a backdated version splits the validity interval it falls into.
    """
    retained_versions = select_by_name(history, *COST_SHEET_SCHEMA.names).join(
        updates, list(VERSION_KEY), "left_anti"
    )
    version_window = Window.partitionBy("material", "fisc_year").orderBy("start_at")
    versions = retained_versions.unionByName(
        select_by_name(updates, *COST_SHEET_SCHEMA.names)
    )
    versions = versions.withColumn("end_at", F.lead("start_at").over(version_window))
    return derive_columns(versions, is_current="end_at IS NULL")


def upsert_cost_sheets(warehouse: Warehouse, path: str) -> None:
    """Upsert a batch of cost sheet files into the `COST_HISTORY` table.

    The whole batch is rejected if it has unreadable rows or conflicting versions, because a
    missing or ambiguous version would give adjacent versions the wrong validity dates.
    """
    valid, rejected = read_csv(
        warehouse.spark, path, COST_SHEET_SCHEMA, required=VERSION_KEY
    )
    updates = valid.drop("source_file").distinct()
    assert_empty(
        rejected.select("source_file", "reason"), "a cost sheet has unreadable rows"
    )
    assert_unique(updates, VERSION_KEY, COST_HISTORY.name)
    history_table = warehouse.versioned_table(COST_HISTORY)
    history_table.write(merge_versions(history_table.read(), updates))
