"""Row-level and column-level comparison of two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marginflow.functions.text import sql_literal
from marginflow.operators.columns import aggregate_by
from marginflow.operators.placement import TASK_COL, keys_with_task

_IS_PAIR = "old IS NOT NULL AND new IS NOT NULL"
_ROW_COUNTS = {
    "paired_rows": f"count_if({_IS_PAIR})",
    "old_only_rows": "count_if(new IS NULL)",
    "new_only_rows": "count_if(old IS NULL)",
}


def compare_versions(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    per: str,
    threshold: float = 0.005,
) -> DataFrame:
    """Report changed row counts and totals for each numeric column, grouped by key column `per`.

    Rows are matched with a null-safe join on `keys`, which must be unique in each version. A value
    counts as changed if it differs by more than `threshold`, treating null as 0. For a column
    present in only one version, the change metrics and the other version's total are null.

    Each version is scanned once, so neither needs to be persisted. If both have the same
    `Placement`, the join is co-partitioned and only rows without a task ID are shuffled.
    """
    versions = {"old": old_df, "new": new_df}
    measure_cols = {
        side: _get_measure_columns(df, keys) for side, df in versions.items()
    }
    common_cols = [name for name in measure_cols["old"] if name in measure_cols["new"]]

    change_exprs = {}
    for index, name in enumerate(common_cols):
        abs_diff = f"abs(coalesce(double(new.`{name}`), 0D) - coalesce(double(old.`{name}`), 0D))"
        has_changed = f"{_IS_PAIR} AND {abs_diff} > {threshold!r}D"
        change_exprs[f"changed_{index}"] = f"count_if({has_changed})"
        change_exprs[f"largest_{index}"] = (
            f"coalesce(max(if({has_changed}, {abs_diff}, 0D)), 0D)"
        )
    sum_exprs = {
        f"{side}_{index}": f"double(sum({side}.`{name}`))"
        for side in versions
        for index, name in enumerate(measure_cols[side])
    }
    joined_df = _pair_rows(
        *(
            _pack_rows(df, keys, side, measure_cols[side])
            for side, df in versions.items()
        )
    )
    summary_df = aggregate_by(
        joined_df,
        [F.col("key")[per].alias(per)],
        **_ROW_COUNTS,
        **change_exprs,
        **sum_exprs,
    )

    def build_stack_args(name: str) -> str:
        sides = [side for side in versions if name in measure_cols[side]]
        if name in common_cols:
            change_args = f"'both', changed_{common_cols.index(name)}, largest_{common_cols.index(name)}"
        else:
            change_args = f"'{sides[0]}', bigint(NULL), double(NULL)"
        total_exprs = {
            side: f"coalesce({side}_{measure_cols[side].index(name)}, 0D)"
            for side in sides
        }
        total_args = (total_exprs.get(side, "double(NULL)") for side in versions)
        return ", ".join([sql_literal(name), change_args, *total_args])

    all_measure_cols = list(dict.fromkeys(measure_cols["old"] + measure_cols["new"]))
    metric_cols = ["changed_rows", "largest_change", "old_total", "new_total"]
    stack_expr = (
        f"stack({len(all_measure_cols)}, {', '.join(map(build_stack_args, all_measure_cols))}) "
        f"AS (column_name, found_in, {', '.join(metric_cols)})"
    )
    unpivoted_df = summary_df.selectExpr(per, *_ROW_COUNTS, stack_expr)
    return unpivoted_df.select(
        per, "column_name", "found_in", *_ROW_COUNTS, *metric_cols
    )


def _get_measure_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in (*keys, TASK_COL)]


def _pack_rows(
    df: DataFrame, keys: Sequence[str], side: str, measure_cols: Sequence[str]
) -> DataFrame:
    measure_struct = F.struct(*(f"`{name}`" for name in measure_cols))
    df = df.withColumns({"key": F.struct(*keys), side: measure_struct})
    return df.select(*keys_with_task(df, ["key"]), side)


def _pair_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    if TASK_COL not in old_df.columns or TASK_COL not in new_df.columns:
        return old_df.join(new_df, "key", "full")
    has_task_id = F.col(TASK_COL).isNotNull()
    copartitioned_df = old_df.filter(has_task_id).join(
        new_df.filter(has_task_id), ["key", TASK_COL], "full"
    )
    shuffled_df = _pair_rows(
        old_df.filter(~has_task_id).drop(TASK_COL),
        new_df.filter(~has_task_id).drop(TASK_COL),
    )
    return copartitioned_df.drop(TASK_COL).union(shuffled_df)
