"""Helpers for building small test DataFrames and collecting results as Python values."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marginflow.functions.text import sql_literal
from marginflow.sources.schemas import INPUT_TABLES


def make_df(spark: SparkSession, columns: str, *rows: tuple) -> DataFrame:
    """Build a DataFrame from `rows` and a DDL schema whose fields are separated by ", "."""
    fields = [column.split(" ") for column in columns.split(", ")]

    def cast_literal(value, dtype: str) -> str:
        return (
            f"CAST({'NULL' if value is None else sql_literal(str(value))} AS {dtype})"
        )

    values_sql = ", ".join(
        f"({', '.join(cast_literal(v, dtype) for v, (_, dtype) in zip(row, fields, strict=True))})"
        for row in rows or [(None,) * len(fields)]
    )
    names = ", ".join(name for name, _ in fields)
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS given ({names}) WHERE {bool(rows)}"
    )


def table(
    spark: SparkSession, name: str, columns: str, *rows: tuple, **constants
) -> DataFrame:
    """Build an input table with `columns` from `rows`, fixed `constants` and other columns null."""
    dtypes = {
        column.name: column.dataType.simpleString() for column in INPUT_TABLES[name]
    }
    provided_columns = [*columns.split(), *constants]
    schema = ", ".join(f"{column} {dtypes[column]}" for column in provided_columns)
    df = make_df(spark, schema, *((*row, *constants.values()) for row in rows))
    return df.selectExpr(
        *(
            c if c in provided_columns else f"CAST(NULL AS {dtype}) AS {c}"
            for c, dtype in dtypes.items()
        )
    )


def values(rows: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect `columns` as sorted tuples, nulls first, with numbers rounded to nine decimals."""

    def normalize(value):
        return round(float(value), 9) if isinstance(value, Decimal | float) else value

    tuples = [
        tuple(map(normalize, row)) for row in rows.select(*columns.split()).collect()
    ]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
