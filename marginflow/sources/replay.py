"""Replay historical data in arrival order to backfill an incremental job."""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.concurrency import run_concurrently

DEFAULT_BATCHES = 3


def build_arrival_filters(
    df: DataFrame, num_batches: int = DEFAULT_BATCHES
) -> list[Column]:
    """Build ordered `loaded_at` range filters that cover all time and match similar row counts."""
    arrival_micros = F.unix_micros("loaded_at")
    probabilities = [index / num_batches for index in range(1, num_batches)]
    quantiles = df.select(arrival_micros.alias("at")).approxQuantile(
        "at", probabilities, 0.01
    )
    bounds = [-(2**63), *map(int, quantiles), 2**63 - 1]
    return [
        (arrival_micros >= start) & (arrival_micros < end)
        for start, end in pairwise(bounds)
    ]


def split_by_arrival(
    df: DataFrame, num_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split a DataFrame into consecutive batches by `loaded_at`, leaving the rows unchanged."""
    return [
        df.filter(batch_filter)
        for batch_filter in build_arrival_filters(df, num_batches)
    ]


def replay_batches(
    tables_by_inbox: Mapping[str, DataFrame], num_batches: int = DEFAULT_BATCHES
) -> Iterator[int]:
    """Append each table to its inbox folder one batch at a time, yielding each batch's index.

    All tables use the same batch boundaries, computed from the first table.
    """
    first_df = next(iter(tables_by_inbox.values()))
    for batch_index, batch_filter in enumerate(
        build_arrival_filters(first_df, num_batches)
    ):
        writes = (
            partial(df.filter(batch_filter).write.parquet, inbox, mode="append")
            for inbox, df in tables_by_inbox.items()
        )
        run_concurrently(first_df.sparkSession, *writes)
        yield batch_index
