"""Tests that the sketch join and an all-pairs comparison find the same connected components."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marginflow.llm.components import find_component_roots
from marginflow.llm.jaccard import drop_near_duplicates, jaccard_join, near_duplicates
from marginflow.llm.parity_sketch import Sketcher
from marginflow.llm.queries import jaccard_components
from tests.llm.corpora import (
    assert_preserves_columns,
    apply_random_edits,
    make_documents_df,
    edge_case_documents,
    random_text,
    read_table_rows,
)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard(documents, percent=80, width=5):
    shingle_sets = [shingles(text, width) for _, text in documents]
    components = [{idx} for idx in range(len(shingle_sets))]
    for i, j in combinations(range(len(shingle_sets)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if (
            min_size
            and 100 * min_size >= percent * max_size
            and components[i] is not components[j]
        ):
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if 100 * overlap >= percent * (min_size + max_size - overlap):
                merged = components[i] | components[j]
                for idx in merged:
                    components[idx] = merged
    ids = [doc_id for doc_id, _ in documents]
    component_ids = [
        min({ids[idx] for idx in members} - {None}, default=None)
        for members in components
    ]
    return Counter(zip(ids, map(len, shingle_sets), component_ids))


def found(result):
    return Counter(
        map(tuple, result.select("doc_id", "n_shingles", "component_id").collect())
    )


def adversarial_corpus():
    """Build near-duplicates at threshold and size-band boundaries, a chain and two large clusters."""
    rng, texts = random.Random(1), []
    for seed, n_words in enumerate(
        [1, 4, 5, 8, 9, 12, 19, 20, 35, 36, 37, 68, 130, 132, 260, 1030]
    ):
        base = random_text(seed, n_words)
        extended = [
            f"{base} {random_text(seed + 99, (n_words - 4) // 4 + extra)}"
            for extra in (0, 1)
        ]
        texts += [base, base.upper(), extended[seed % 2]]
        texts += [
            apply_random_edits(base, i, rng.randrange(1, 2 + n_words // 30))
            for i in range(4)
        ]
    chain_words = random_text(500, 400).split()
    texts += [" ".join(chain_words[pos : pos + 100]) for pos in range(0, 300, 9)]
    texts += [
        apply_random_edits(random_text(600, 150), i, rng.randrange(5))
        for i in range(150)
    ]
    texts += [
        f"{random_text(700, 120)} {random_text(i + 800, rng.randrange(8, 60))}"
        for i in range(120)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts)) + edge_case_documents()


@pytest.mark.parametrize(
    ("percent", "width", "tile_shingles"),
    [(80, 5, 100_000), (80, 5, 6_000), (40, 2, 20_000)],
)
def test_components_match_brute_force(spark, percent, width, tile_shingles):
    documents = make_documents_df(spark, adversarial_corpus())
    result = near_duplicates(
        documents, percent / 100, width, tile_shingles=tile_shingles
    )
    assert found(result) == brute_force_jaccard(adversarial_corpus(), percent, width)
    assert_preserves_columns(result, documents, "n_shingles", "component_id")


@pytest.mark.parametrize(
    ("percent", "width", "tile_shingles"), [(80, 5, 20_000), (40, 2, 50_000)]
)
def test_link_counts_match_brute_force(spark, percent, width, tile_shingles):
    corpus = adversarial_corpus()
    shingle_sets = [shingles(text, width) for _, text in corpus]
    link_counts = Counter()
    for i, j in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            link_counts.update((i, j))

    documents = make_documents_df(spark, corpus)
    result = jaccard_join(documents, percent / 100, width, tile_shingles=tile_shingles)
    expected = Counter(
        (doc_id, link_counts[idx]) for idx, (doc_id, _) in enumerate(corpus)
    )
    assert Counter(map(tuple, result.select("doc_id", "n_links").collect())) == expected
    assert found(result) == brute_force_jaccard(corpus, percent, width)
    assert_preserves_columns(result, documents, "n_shingles", "component_id", "n_links")


def test_jaccard_components_on_documents_table(spark, tiny):
    documents = read_table_rows(tiny, "documents", "doc_id", "text")
    assert found(jaccard_components(spark, tiny)) == brute_force_jaccard(documents)


def test_deduplication_keeps_one_row_per_component(spark):
    text = random_text(1, 200)
    documents = make_documents_df(
        spark,
        [
            (3, text),
            (2, apply_random_edits(text, 1, 1)),
            (4, text),
            *edge_case_documents(),
        ],
    )
    deduplicated = drop_near_duplicates(documents)
    expected = [2, 9001, 9002, 9003, 9004, 9005, 9006, 9007, 9008, 9008, None, 9011]
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(expected)
    assert deduplicated.dtypes == documents.dtypes


def test_empty_table(spark):
    assert near_duplicates(make_documents_df(spark, [])).isEmpty()
    assert jaccard_join(make_documents_df(spark, [])).isEmpty()


def test_hamming_distance_never_exceeds_symmetric_difference():
    sketcher = Sketcher(5, Fraction(4, 5))
    texts = [apply_random_edits(random_text(1, 300), seed, seed) for seed in range(40)]
    sketches = sketcher.bits(*sketcher.shingle_sets(pa.array(texts)), band=9)
    distances = np.bitwise_count(sketches ^ sketches[0]).sum(axis=1)
    differences = np.array([len(shingles(text) ^ shingles(texts[0])) for text in texts])
    assert (
        distances <= differences
    ).all() and distances.sum() > 0.9 * differences.sum()


def test_finds_component_roots_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(60), 60)
    pairs = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 200))]
    edges = spark.createDataFrame(
        [sorted(pair) for pair in pairs], "low long, high long"
    )
    expected = {node: 0 for node in range(1, 60)} | {
        node: 100 for node in [*range(101, 200), 999]
    }
    assert dict(find_component_roots(edges).collect()) == expected
