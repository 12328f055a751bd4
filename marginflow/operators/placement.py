"""Co-partitioning of related tables, so that several aggregations and joins reuse one shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow import settings
from marginflow.functions.text import sql_literal
from marginflow.operators.columns import derive_columns, aggregate_by

TASK_COL = "_task"

_PERIOD_EXPR = "coalesce(fisc_per, '')"


@dataclass(frozen=True)
class Placement:
    """A partitioning scheme with a task count for each fiscal period.

    Rows with the same period and `keys` go to the same task. The counts affect only partitioning,
    never the results.
    """

    keys: tuple[str, ...]
    tasks: Mapping[str, int]

    @classmethod
    def of_sizes(
        cls, summary_df: DataFrame, keys: Sequence[str], size_expr: Column
    ) -> "Placement":
        """Plan tasks of bounded size, aggregating `size_expr` over a summary for per-period row counts."""
        spark = summary_df.sparkSession
        period_sizes = dict(
            sorted(
                aggregate_by(
                    summary_df, [F.expr(_PERIOD_EXPR)], size=size_expr
                ).collect()
            )
        ) or {"": 1}
        rows_per_core = ceil(
            sum(period_sizes.values()) / spark.sparkContext.defaultParallelism
        )
        rows_per_task = min(rows_per_core, settings.max_task_rows(spark))
        return cls(
            tuple(keys),
            {
                period: ceil(row_count / rows_per_task)
                for period, row_count in period_sizes.items()
            },
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the task ID column. Rows from unknown periods are hashed across all tasks."""

        def build_period_lookup(values: Sequence[int], default: int) -> str:
            map_entries = (
                f"{sql_literal(period)}, {value}"
                for period, value in zip(self.tasks, values)
            )
            return f"coalesce(try_element_at(map({', '.join(map_entries)}), {_PERIOD_EXPR}), {default})"

        task_counts = list(self.tasks.values())
        offset_expr = build_period_lookup([0, *accumulate(task_counts)], 0)
        count_expr = build_period_lookup(task_counts, sum(task_counts))
        task_id_expr = (
            f"{offset_expr} + int(pmod(xxhash64({', '.join(self.keys)}), {count_expr}))"
        )
        return derive_columns(df, **{TASK_COL: f"coalesce({task_id_expr}, 0)"})

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition by task ID. Aggregations and joins on `keys_with_task` then need no shuffle."""
        labelled_df = df if TASK_COL in df.columns else self.label(df)
        return labelled_df.repartitionById(sum(self.tasks.values()), F.col(TASK_COL))


def keys_with_task(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return `keys` plus the task ID column, if present. The first key stays first for fast sorting."""
    return [keys[0], TASK_COL, *keys[1:]] if TASK_COL in df.columns else list(keys)
