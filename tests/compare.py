"""Assertions that compare Spark results with DuckDB reference queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marginflow.sources.schemas import INPUT_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's, allowing for floating-point rounding."""
    with connect(data_dir) as connection:
        assert_same_table(result.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames match, using the same rules as `assert_matches_sql`."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        expected.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.fill_null(0),
                expected_col.fill_null(0),
                rtol=1e-9,
                atol=1e-6,
                equal_nan=False,
                err_msg=field.name,
            )
        else:
            assert actual_col.cast(field.type).equals(
                expected_col
            ), f"values differ in {field.name}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]
