"""Maximum inner product search using query-aware LSH with collision counting (Huang et al., 2015).

Each hash function is one random projection, stored as a sorted array. A vector *collides* with a
query in an array if it lies in a window centred on the query's own projection. Vectors that reach
the collision threshold are scored exactly. If too few of them lie within the search radius, the
windows widen: this *virtual rehashing* searches a larger radius without rebuilding the index.

Vectors are hash-partitioned into shards of bounded size, and queries into blocks. Each task indexes
one shard and searches it for one block, and the per-shard top-k results are merged. Blocks are
processed a few at a time, in *waves*, so that shuffle files take a fixed multiple of the vectors'
size regardless of the number of queries.
"""

from collections.abc import Callable
from math import ceil, erf, floor, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.llm.arrays import sizes_to_parent_indices, concat_ranges
from marginflow.sources.scratch import scratch_path, stage, working_tables

# Window half-width, in search radii. Best separates neighbours from vectors a third further away.
_HALF_WINDOW = 1.15
_RADIUS_GROWTH = 1.25
_PAGES = 256
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    projections: int = 128,
    miss_rate: float = 0.05,
    shard_rows: int = 8192,
    seed: int = 0,
    wave_blocks: int = 2,
) -> DataFrame:
    """Return the approximate top `k` vectors by inner product for each query.

    The output columns are `query_id`, `rank`, `vec_id` and `score`. Ids are integers, and a query
    never matches the vector with the same id. Scores are exact, in double precision; ties are
    broken by the smaller id. The probability of missing a true neighbour is at most about
    `miss_rate`. Queries with fewer than `k` candidates return all of them.

    Rows are dropped if the id or vector is null, or the vector is zero or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically greatest
    vector. Shorter vectors are zero-padded. If either input is empty, the result is empty.

    `wave_blocks` blocks of about `shard_rows` queries are processed at once. Raising `wave_blocks`
    trades disk space for parallelism and does not change the result.
    """
    if k < 1 or not 0 < projections < 256 or not 0 < miss_rate < 1:
        raise ValueError(
            "k must be positive, projections 1 to 255, and miss_rate a probability"
        )
    if shard_rows < 1 or wave_blocks < 1:
        raise ValueError("shard_rows and wave_blocks must be positive")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, projections, miss_rate, seed)

    spark = vectors.sparkSession
    results_path = scratch_path(spark, "neighbours")
    with working_tables(spark):
        vectors_df = stage(_clean_vectors(vectors, id_col, vector_col), "vectors")
        queries_df = stage(_clean_vectors(queries, id_col, vector_col), "queries")
        num_shards, num_blocks = (
            max(ceil(df.count() / shard_rows), 1) for df in (vectors_df, queries_df)
        )
        vectors_df, queries_df = _assign_hash_buckets(
            vectors_df, "shard", num_shards
        ), _assign_hash_buckets(queries_df, "block", num_blocks)
        for first_block in range(0, num_blocks, wave_blocks):
            wave = range(first_block, min(first_block + wave_blocks, num_blocks))
            candidates_df = _search_wave(
                vectors_df, queries_df, range(num_shards), wave, search_shard
            )
            _select_top_k(candidates_df, k).write.parquet(results_path, mode="append")
    return spark.read.schema(_RESULT_SCHEMA).parquet(results_path)


class CollisionIndex:
    """LSH index over the sorted random projections of one shard's vectors.

    Vectors are scaled into the unit ball and mapped onto the unit sphere by adding one coordinate,
    so a larger inner product with a query means a smaller distance from it. Each sorted array is
    split into equal-sized pages, and windows are rounded out to page boundaries, so a collision
    check needs only one byte per vector and projection.
    """

    def __init__(
        self, vectors: np.ndarray, projections: int, miss_rate: float, seed: int
    ) -> None:
        self._vectors = vectors
        norms = np.linalg.norm(vectors, axis=1)
        self._scale = norms.max()
        extra_coord = np.sqrt(np.maximum(1 - (norms / self._scale) ** 2, 0))
        augmented = np.column_stack((vectors / self._scale, extra_coord))
        self._directions = np.random.default_rng(seed).normal(
            size=(projections, augmented.shape[1])
        )
        projected = self._directions @ augmented.T

        order = np.argsort(projected, axis=1)
        page_rows = ceil(len(vectors) / _PAGES)
        self._fences = np.take_along_axis(
            projected, order[:, page_rows::page_rows], axis=1
        )
        self._pages = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            self._pages, order, np.arange(len(vectors)) // page_rows, axis=1
        )

        collision_prob = erf(_HALF_WINDOW / sqrt(2))
        collision_dist = NormalDist(
            projections * collision_prob,
            sqrt(projections * collision_prob * (1 - collision_prob)),
        )
        self._threshold = min(floor(collision_dist.inv_cdf(miss_rate)), projections)

    def typical_radius(self, k: int) -> float:
        """Estimate the median `k`-th nearest neighbour distance from a sample of the index."""
        sample = self._vectors[:: max(len(self._vectors) // 15, 1)]
        scores = np.sort(sample @ self._vectors.T, axis=1)[
            :, -min(k + 1, len(self._vectors))
        ]
        return max(
            float(np.median(self._distance(scores, np.linalg.norm(sample, axis=1)))),
            1e-3,
        )

    def search(
        self, query: np.ndarray, k: int, radius: float, exclude_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the top `k` non-excluded vectors, highest first.

        The radius grows until `k` scored vectors lie within it.
        """
        query_norm = np.linalg.norm(query)
        unvisited = ~exclude_mask
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        while unvisited.any():
            new_rows = np.flatnonzero(unvisited & self.candidates(query, radius))
            unvisited[new_rows] = False
            rows = np.concatenate((rows, new_rows))
            scores = np.concatenate(
                (scores, (self._vectors[new_rows] * query).sum(axis=1))
            )
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            kth_distance = (
                self._distance(scores[-1], query_norm) if len(rows) == k else np.inf
            )
            if kth_distance <= radius:
                break
            radius = min(radius * _RADIUS_GROWTH, kth_distance)
        return rows, scores

    def candidates(self, query: np.ndarray, radius: float) -> np.ndarray:
        """Return a mask of the vectors that meet the collision threshold at this radius."""
        centres = (self._directions[:, :-1] @ (query / np.linalg.norm(query)))[:, None]
        half_width = _HALF_WINDOW * radius
        first_page = (self._fences < centres - half_width).sum(
            axis=1, keepdims=True, dtype=np.uint8
        )
        last_page = (~(self._fences > centres + half_width)).sum(
            axis=1, keepdims=True, dtype=np.uint8
        )
        in_window = self._pages - first_page <= last_page - first_page
        return in_window.view(np.uint8).sum(axis=0, dtype=np.uint8) >= self._threshold

    def _distance(self, scores: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * scores / query_norms / self._scale, 0))


def _clean_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_df = typed_df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _assign_hash_buckets(df: DataFrame, bucket_col: str, num_buckets: int) -> DataFrame:
    return df.withColumn(bucket_col, F.pmod(F.xxhash64("id"), F.lit(num_buckets)))


def _search_wave(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    shards: range,
    blocks: range,
    search_shard: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Return every shard's candidate neighbours for the queries in `blocks`."""

    def explode_range(values: range) -> Column:
        return F.explode(F.sequence(F.lit(values[0]).cast("long"), F.lit(values[-1])))

    def group_by_shard_and_block(df: DataFrame):
        num_partitions = min(2 * len(shards) * len(blocks), 1 << 16)
        return df.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    wave_queries_df = queries_df.filter(F.col("block").between(blocks[0], blocks[-1]))
    return (
        group_by_shard_and_block(vectors_df.withColumn("block", explode_range(blocks)))
        .cogroup(
            group_by_shard_and_block(
                wave_queries_df.withColumn("shard", explode_range(shards))
            )
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = candidates_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    projections: int,
    miss_rate: float,
    seed: int,
) -> pa.Table:
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    query_ids = block["id"].to_numpy()
    results = [(query_ids[:0], ids[:0], np.empty(0))]
    if len(ids) and len(query_ids):
        matrix = _to_matrix(
            pa.concat_arrays(shard["vector"].chunks + block["vector"].chunks)
        )
        index = CollisionIndex(matrix[: len(ids)], projections, miss_rate, seed)
        radius = index.typical_radius(k)
        for query_id, query in zip(query_ids, matrix[len(ids) :]):
            rows, scores = index.search(query, k, radius, ids == query_id)
            results.append((np.full(len(rows), query_id), ids[rows], scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    columns = concat_ranges(np.zeros_like(lengths), lengths)
    matrix[sizes_to_parent_indices(lengths), columns] = vectors.flatten().to_numpy()
    return matrix
