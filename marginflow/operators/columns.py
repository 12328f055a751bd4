"""Column operators: derived columns, named aggregates, reshaping and decimal handling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginflow.functions.arithmetic import ColumnOrName, total

ColumnOrExpr = Column | str


def _alias_expressions(exprs: Mapping[str, ColumnOrExpr]) -> list[ColumnOrExpr]:
    return [
        f"{expr} AS `{name}`" if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]


def _as_columns(exprs: Sequence[ColumnOrExpr]) -> list[Column]:
    return [F.expr(expr) if isinstance(expr, str) else expr for expr in exprs]


def derive_columns(rows: DataFrame, /, **exprs: ColumnOrExpr) -> DataFrame:
    """Add or replace columns in a single projection. Each expression is a Column or a SQL string.

    An expression may reference columns defined earlier in the same call. A name that already
    exists in `rows` always resolves to the input column.
    """
    replaced_cols = [f"`{name}`" for name in rows.columns if name in exprs]
    star_expr = f"* EXCEPT ({', '.join(replaced_cols)})" if replaced_cols else "*"
    projection = [star_expr, *_alias_expressions(exprs)]
    if all(isinstance(expr, str) for expr in projection):
        return rows.selectExpr(*projection)
    return rows.select(*_as_columns(projection))


def aggregate_by(
    rows: DataFrame, keys: Sequence[ColumnOrName], /, **aggregates: ColumnOrExpr
) -> DataFrame:
    """Group by `keys` and compute the named aggregates. Groups with null keys are retained."""
    return rows.groupBy(*keys).agg(*_as_columns(_alias_expressions(aggregates)))


def sums(*columns: str) -> dict[str, ColumnOrExpr]:
    """Build sum expressions named after their input columns, treating nulls as 0."""
    return {name: f"coalesce(sum(`{name}`), 0)" for name in columns}


def as_doubles(*columns: str) -> dict[str, ColumnOrExpr]:
    """Build expressions that cast columns to double and replace nulls with 0."""
    return {name: f"coalesce(double(`{name}`), 0D)" for name in columns}


def select_by_name(rows: DataFrame, *columns: str) -> DataFrame:
    """Select columns by name without building Column objects, which is much faster on wide tables."""
    return rows.selectExpr(*(f"`{name}`" for name in columns))


def union_by_name(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df


def unpivot(
    rows: DataFrame,
    id_cols: Sequence[str],
    measure_cols: Sequence[str],
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot measure columns into name/value rows. Null values are kept and no shuffle is needed."""
    return rows.unpivot(list(id_cols), list(measure_cols), name, value)


def decimal_columns(rows: DataFrame) -> dict[str, DecimalType]:
    """Return a mapping of decimal column names to their types."""
    return {
        f.name: f.dataType for f in rows.schema if isinstance(f.dataType, DecimalType)
    }


def normalise_decimals(rows: DataFrame, target_type: DecimalType) -> DataFrame:
    """Cast all decimal columns to the same precision and scale."""
    return rows.withColumns(
        {name: F.col(name).cast(target_type) for name in decimal_columns(rows)}
    )


def prefixed_sums(rows: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Compute exact sums of all non-key decimal columns per key, named `<prefix>_<column>`."""
    sum_exprs = {
        f"{prefix}_{name}": total(name).cast(DecimalType(38, data_type.scale))
        for name, data_type in decimal_columns(rows).items()
        if name not in keys
    }
    return (
        aggregate_by(rows, keys, **sum_exprs)
        if sum_exprs
        else rows.select(*keys).distinct()
    )
