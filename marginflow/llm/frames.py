"""Helpers for adding result columns to DataFrames with arbitrary schemas."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.operators.joins import broadcast_if_small


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each struct field as a column, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "result")
    with_struct = df.withColumn(temp_col, struct_expr)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def text_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Return a composite key that distinguishes documents even with null or duplicate ids."""
    return {"id": F.col(id_col), "variant": F.xxhash64(text_col)}


def select_keyed_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only the `text_key` columns and `text`."""
    key_cols = [expr.alias(name) for name, expr in text_key(id_col, text_col).items()]
    return documents.select(*key_cols, F.col(text_col).alias("text"))


def enrich_from_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    build_result: Callable[[Column], Column],
    likely_small: bool = False,
) -> DataFrame:
    """Left join `df` to `lookup_df` and add the fields of the struct returned by `build_result`.

    `join_keys` maps each key column of `lookup_df` to an expression on `df`; the join is null-safe.
    `build_result` receives the matched row as a struct, or null if there is no match. Each side
    gets its own shuffle, which lets adaptive query execution split skewed keys. If `likely_small`
    is set, a staged lookup table is broadcast provided it passes the size check.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "found")
    left = df.withColumn(
        key_col, F.struct(*(expr.alias(name) for name, expr in join_keys.items()))
    )
    value_cols = [column for column in lookup_df.columns if column not in join_keys]
    right = lookup_df.select(
        F.struct(*join_keys).alias(key_col), F.struct(*value_cols).alias(match_col)
    )
    joined = left.join(
        broadcast_if_small(right) if likely_small else right, key_col, "left"
    )
    return with_struct_fields(joined, build_result(F.col(match_col))).drop(
        key_col, match_col
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most `limit` distinct rows, chosen by content hash.

    Rows are filtered before the shuffle, so no task receives many more than `limit` rows.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 1)
    sampled = df.filter(row_hash / float(1 << 63) <= limit / max(df.count(), 1))
    return sampled.distinct().orderBy(row_hash).limit(limit)
