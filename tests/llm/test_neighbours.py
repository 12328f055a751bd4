"""Tests for collision-counting nearest neighbour search against a brute-force inner product scan."""

import numpy as np
import pytest

from marginflow.llm.neighbours import CollisionIndex, nearest_neighbours
from marginflow.llm.queries import nearest_embeddings
from tests.llm.corpora import read_table_rows, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result, rows, every, k=20):
    """Validate the ranks and scores in `result`, then return recall@k."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    neighbours_by_query = dict(list(result.sort_values("rank").groupby("query_id")))
    assert neighbours_by_query.keys() == set(ids[ids % every == 0])
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    n_hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = np.where(
            ids == query_id, -np.inf, vectors @ vectors[index_by_id[query_id]]
        )
        assert neighbours["rank"].tolist() == list(range(1, k + 1))
        assert neighbours.score.is_monotonic_decreasing and neighbours.vec_id.is_unique
        np.testing.assert_allclose(
            neighbours.score, scores[neighbours.vec_id.map(index_by_id)], atol=1e-12
        )
        n_hits += (neighbours.score >= np.sort(scores)[-k] - 1e-12).sum()
    return n_hits / (k * len(neighbours_by_query))


def test_recall_on_embeddings_table(spark, large):
    rows = read_table_rows(large, "embeddings", "vec_id", "embedding")
    assert (
        compute_recall(nearest_embeddings(spark, large).toPandas(), rows, every=20)
        >= 0.95
    )


def test_recall_across_shards_with_varying_vector_norms(spark):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate(
            (rng.normal(size=(1500, 24)) * rng.lognormal(size=(1500, 1))).tolist()
        )
    )
    vectors = spark.createDataFrame(rows, SCHEMA)
    result = nearest_neighbours(
        vectors, vectors.where("vec_id % 3 = 0"), shard_rows=400
    )
    assert compute_recall(result.toPandas(), rows, every=3) >= 0.95


def test_result_is_independent_of_batch_count(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(120, 8)).tolist()))
    vectors = spark.createDataFrame(rows, SCHEMA)
    multi_batch, single_batch = (
        sorted(
            nearest_neighbours(
                vectors, vectors, 5, shard_rows=40, wave_blocks=size
            ).collect()
        )
        for size in (1, 3)
    )
    assert multi_batch == single_batch and len(single_batch) == 120 * 5


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    duplicates = [(vec_id, [1.0, 1.0]) for vec_id in range(10, 60)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [9.0, None],
        [9.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *duplicates,
        *duplicates[:3],
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (99, [3.0]),
    ]
    vectors = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    result = nearest_neighbours(
        vectors, vectors.where("vec_id <= 10"), k=3, shard_rows=20
    )
    assert sorted(map(tuple, result.collect())) == [
        (10, 1, 99, 3),
        (10, 2, 11, 2),
        (10, 3, 12, 2),
    ]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_than_k_candidates(spark, count):
    vectors = spark.createDataFrame(
        [(1, [1.0]), (2, [-1.0]), (3, [-2.0])][:count], SCHEMA
    )
    assert nearest_neighbours(vectors, vectors).count() == count * (count - 1)


def test_collision_threshold_prunes_most_vectors():
    vectors = np.random.default_rng(2).normal(size=(8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(vectors, projections=128, miss_rate=0.05, seed=0)
    assert index.candidates(vectors[0], index.typical_radius(20)).mean() < 0.4
