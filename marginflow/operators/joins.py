"""Lookup joins that handle large tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow import settings
from marginflow.operators.placement import TASK_COL, keys_with_task
from marginflow.sources.files import input_size_within_limit


def broadcast_if_small(
    side: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to `side` if its input files are within the broadcast size limit.

    An aggregate of a large table still has large input files. Either `stage` it first, or pass a
    DataFrame that is an upper bound on its size as `bounded_by`. If the check fails, `side` is
    returned unchanged for a shuffle join.
    """
    size_reference_df = side if bounded_by is None else bounded_by
    can_broadcast = input_size_within_limit(
        size_reference_df, settings.max_broadcast_bytes(side.sparkSession)
    )
    return F.broadcast(side) if can_broadcast else side


def lookup(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup table of any size on shared `keys`, listed most selective first.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from
    a shuffle, which is not the case when `side` was just grouped by the same keys. Null-safe
    equality forces a separate shuffle for the join, so it is used even when nulls must not match;
    null keys are then filtered out of `side` first. Inputs co-partitioned by a `Placement` are
    joined without a shuffle, unless `nulls_match` is set.
    """
    if TASK_COL in side.columns and not nulls_match:
        return rows.join(side, keys_with_task(side, keys), how)
    if not nulls_match:
        side = side.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    key_aliases = {key: f"_side_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined_df = rows.join(
        side.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def lookup_small(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Join like `lookup`, broadcasting `side` if it fits. Use for master data and period summaries."""
    hinted_df = broadcast_if_small(side, bounded_by)
    if hinted_df is side or nulls_match:
        return lookup(rows, hinted_df, keys, how, nulls_match)
    return rows.join(hinted_df, list(keys), how)
