"""Running totals and row numbers over ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import ColumnOrName
from marginflow.operators.columns import aggregate_by
from marginflow.operators.joins import lookup_small
from marginflow.operators.skew import HotGroups
from marginflow.sources.scratch import stage

_SLICE_COL = "_slice"


def running_totals(
    df: DataFrame,
    hot_groups: HotGroups,
    order_by: Sequence[ColumnOrName],
    value_exprs: dict[str, Column],
) -> DataFrame:
    """Compute a cumulative sum of each expression per group, for data where most groups are small.

    Regular groups use a plain window and hot groups use `sliced_running_totals`. Values must not
    be null. Summing a constant 1 produces row numbers.
    """
    if not hot_groups:
        return _with_cumulative_sums(df, hot_groups.keys, order_by, value_exprs)
    regular_df = _with_cumulative_sums(
        hot_groups.outside(df), hot_groups.keys, order_by, value_exprs
    )
    hot_df = sliced_running_totals(
        hot_groups.inside(df), hot_groups.keys, order_by, value_exprs
    )
    return regular_df.unionByName(hot_df.select(*regular_df.columns))


def sliced_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_exprs: dict[str, Column],
) -> DataFrame:
    """Compute running totals for groups too large for a single task, such as a full year.

    Rows are range-partitioned into slices of similar size. Each slice computes a local cumulative
    sum and offsets it by the total of the preceding slices. The total of the whole group is also
    returned, as `<name>_total`.
    """
    # Range boundaries can change between evaluations, so materialize the slices to keep them stable.
    sliced_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE_COL, F.spark_partition_id()
    )
    sliced_df = stage(sliced_df, "slices")

    slice_keys = [*keys, _SLICE_COL]
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_SLICE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals_df = aggregate_by(
        sliced_df,
        slice_keys,
        **{name: F.sum(expr) for name, expr in value_exprs.items()},
    )
    offsets_df = slice_totals_df.select(
        *slice_keys,
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
            for name in value_exprs
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in value_exprs
        ),
    )

    local_sums_df = _with_cumulative_sums(sliced_df, slice_keys, order_by, value_exprs)
    joined_df = lookup_small(
        local_sums_df, stage(offsets_df, "offsets"), slice_keys, nulls_match=True
    )
    running_total_exprs = {
        name: F.col(name) + F.col(f"_before_{name}") for name in value_exprs
    }
    return joined_df.withColumns(running_total_exprs).drop(
        _SLICE_COL, *(f"_before_{name}" for name in value_exprs)
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "row_num",
) -> DataFrame:
    """Add a 1-based row number within each group. Ties in `order_by` get consecutive numbers."""
    hot_groups = HotGroups.find(df, keys)
    if hot_groups:
        # Tied rows are interchangeable; a unique tiebreaker lets many duplicates span several slices.
        df = df.withColumn("_copy", F.monotonically_increasing_id())
        order_by = [*order_by, "_copy"]
    return running_totals(df, hot_groups, order_by, {output_col: F.lit(1)}).drop(
        "_copy"
    )


def _with_cumulative_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_exprs: dict[str, Column],
) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {
            name: F.sum(expr).over(cumulative_window)
            for name, expr in value_exprs.items()
        }
    )
