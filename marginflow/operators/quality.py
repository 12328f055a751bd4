"""Data quality checks for any table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import ratio
from marginflow.operators.columns import ColumnOrExpr, aggregate_by, unpivot


class DataQualityError(ValueError):
    """Raised when a data quality check finds rows that must not be published."""


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], /, **aggregates: ColumnOrExpr
) -> DataFrame:
    """Return duplicate keys with their `row_count` and any additional aggregates."""
    return aggregate_by(df, keys, row_count="count(*)", **aggregates).filter(
        "row_count > 1"
    )


def assert_empty(violations_df: DataFrame, message: str) -> None:
    """Raise `DataQualityError` with a sample row if the DataFrame is not empty."""
    sample_row = violations_df.first()
    if sample_row is not None:
        raise DataQualityError(f"{message}, for example {sample_row.asDict()}")


def assert_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise `DataQualityError` if the DataFrame contains duplicate keys."""
    assert_empty(
        find_duplicate_keys(df, keys), f"the rows for {table_name} repeat a key"
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the row count, null count and null rate for `columns` (default: all) in one scan."""
    columns = df.columns if columns is None else columns
    null_count_exprs = {name: f"count(*) - count(`{name}`)" for name in columns}
    counts_df = aggregate_by(df, [], _rows="count(*)", **null_count_exprs)
    return unpivot(counts_df, ["_rows"], columns, value="null_count").select(
        "column_name",
        F.col("_rows").alias("row_count"),
        "null_count",
        ratio("null_count", "_rows").alias("null_share"),
    )
