"""Group totals and joins that handle data skew by salting hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow import settings
from marginflow.operators.columns import derive_columns, aggregate_by
from marginflow.operators.joins import lookup_small
from marginflow.operators.placement import keys_with_task
from marginflow.sources.files import input_size_within_limit
from marginflow.sources.scratch import stage

SALT_COL = "_salt"

# Expected sample size for a group at the row limit, giving size estimates accurate to about 10%.
_PROBE_ROWS = 100


@dataclass(frozen=True)
class HotGroups:
    """The groups that are too large for one task, with the number of slices (salt buckets) for each.

    This affects only partitioning, never the results.
    """

    keys: tuple[str, ...]
    slices: DataFrame | None

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotGroups":
        """Detect hot groups by estimating sizes from a small sample, as Spark does before a sort."""
        fraction = min(1.0, _PROBE_ROWS / settings.max_group_rows(df.sparkSession))
        sample_df = df.select(*keys).sample(fraction, seed=0)
        return cls.of_sizes(sample_df, keys, F.count("*") / fraction)

    @classmethod
    def of_sizes(
        cls, summary_df: DataFrame, keys: Sequence[str], size_expr: Column
    ) -> "HotGroups":
        """Detect hot groups by aggregating `size_expr` over a summary of the table."""
        max_rows = settings.max_group_rows(summary_df.sparkSession)
        slice_counts_df = aggregate_by(
            summary_df, keys, _slices=F.ceil(size_expr / max_rows)
        )
        hot_keys_df = stage(slice_counts_df.filter("_slices > 1"), "hot-groups")
        return cls(tuple(keys), None if hot_keys_df.isEmpty() else hot_keys_df)

    def __bool__(self) -> bool:
        return self.slices is not None

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to a hot group."""
        return self._match(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a hot group."""
        return self._match(df, "left_anti")

    def salt(self, df: DataFrame, row_id_col: str) -> DataFrame:
        """Add a salt column by hashing `row_id_col`. Rows outside hot groups always get salt 0."""
        salt_expr = F.pmod(F.xxhash64(row_id_col), F.expr("coalesce(_slices, 1)"))
        return self._match(df, "left").withColumn(SALT_COL, salt_expr).drop("_slices")

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate a table with one row per group for each salt value, to join it to salted rows."""
        exploded_salts = F.expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
        return (
            self._match(lookup_df, "left")
            .withColumn(SALT_COL, exploded_salts)
            .drop("_slices")
        )

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        return lookup_small(df, self.slices, self.keys, how, nulls_match=True)


def join_parents(
    details_df: DataFrame,
    parents_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join detail rows to their parent document or item, handling heavily skewed keys.

    Hot keys are salted, and only their parent rows are replicated. `details_df` must be read
    directly from files: the salt uses row position, which distinguishes duplicates and is then
    stable across task retries.
    """
    is_broadcast = input_size_within_limit(
        parents_df, settings.auto_broadcast_bytes(details_df.sparkSession)
    )
    hot_groups = None if is_broadcast else HotGroups.find(details_df, keys)
    if not hot_groups:
        return details_df.join(parents_df, list(keys), how)
    salted_df = hot_groups.salt(
        details_df.withColumn("_place", F.monotonically_increasing_id()), "_place"
    )
    return salted_df.join(
        hot_groups.replicate(parents_df), [*keys, SALT_COL], how
    ).drop("_place", SALT_COL)


def with_group_totals(
    df: DataFrame,
    hot_groups: HotGroups,
    row_id_col: str,
    aggregates: dict[str, Column],
    lookup_dfs: Sequence[DataFrame] = (),
    base_df: DataFrame | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row and join lookup tables with one row per group.

    The window and the joins share one shuffle and one sort. Hot groups are salted for that step
    and get their totals from a separate aggregation with a map-side combine. That aggregation
    reads `base_df`, if given: the same rows before any expensive columns were added.
    Null keys form groups but never match a lookup row.
    """
    keys = list(hot_groups.keys)
    if not hot_groups:
        return _window_and_join(df, keys_with_task(df, keys), aggregates, lookup_dfs)
    hot_aggregates = {
        f"_whole_{name}": aggregate for name, aggregate in aggregates.items()
    }
    hot_totals_df = aggregate_by(
        hot_groups.inside(df if base_df is None else base_df), keys, **hot_aggregates
    )
    salted_df = _window_and_join(
        hot_groups.salt(df, row_id_col),
        [*keys, SALT_COL],
        aggregates,
        [hot_groups.replicate(lookup_df) for lookup_df in lookup_dfs],
    )
    salted_df = lookup_small(
        salted_df, hot_totals_df, keys, nulls_match=True, bounded_by=hot_groups.slices
    )
    total_exprs = {name: F.coalesce(f"_whole_{name}", name) for name in aggregates}
    return derive_columns(salted_df, **total_exprs).drop(SALT_COL, *hot_aggregates)


def _window_and_join(
    df: DataFrame,
    keys: list[str],
    aggregates: dict[str, Column],
    lookup_dfs: Sequence[DataFrame],
) -> DataFrame:
    for lookup_df in lookup_dfs:
        df = df.join(lookup_df, keys, "left")
    group_window = Window.partitionBy(*keys)
    return df.withColumns(
        {name: aggregate.over(group_window) for name, aggregate in aggregates.items()}
    )
