"""Tests for suffix sorting and repeated substring removal against brute-force implementations."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginflow.llm.queries import repeated_passages
from marginflow.llm.repeats import remove_repeats
from marginflow.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpora import (
    assert_preserves_columns,
    apply_random_edits,
    make_documents_df,
    edge_case_documents,
    random_text,
    read_table_rows,
)


def brute_force_repeats(documents, length):
    """Yield each document's id, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in documents]
    counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(documents, texts):
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                removed_mask[pos : pos + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        yield doc_id, tuple(zip(boundaries[::2], boundaries[1::2])), kept_bytes


def adversarial_corpus(length):
    rng = random.Random(1)
    passage = random_text(1, 400)
    texts = [
        f"a{passage[:length]}b",
        f"c{passage[:length]}d",
        f"e{passage[500 : 499 + length]}f",
        f"g{passage[500 : 499 + length]}h",
        passage[1000 : 1000 + length // 2],
        passage[1000 + length // 2 : 1000 + length],
        passage[1000 : 1000 + length],
        "y" * length,
        "z" * (length + 1),
        "é😀" * 900,
        f"{random_text(2, 80)} and again {random_text(2, 80)}",
    ]
    texts += [apply_random_edits(random_text(3, 300), i, 3) for i in range(12)]
    for i in range(60):
        shared = random_text(4, 200)[
            : rng.choice([length // 2 + 5, length - 1, length + 1, 3 * length])
        ]
        texts.append(f"{random_text(i + 10, 30)}{shared}{random_text(i + 100, 30)}")
    return list(enumerate(texts)) + edge_case_documents()


@pytest.mark.parametrize(("length", "bucket_pieces"), [(200, 2000), (200, 2), (13, 5)])
def test_removal_matches_brute_force(spark, length, bucket_pieces):
    documents = make_documents_df(spark, adversarial_corpus(length))
    result = remove_repeats(documents, length, bucket_pieces=bucket_pieces)
    rows = [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result.collect()
    ]
    assert Counter(rows) == Counter(
        brute_force_repeats(adversarial_corpus(length), length)
    )
    assert_preserves_columns(result, documents, "removed", "kept")


def test_repeated_passages_on_documents_table(spark, tiny):
    expected = set()
    for doc_id, spans, kept_bytes in brute_force_repeats(
        read_table_rows(tiny, "documents", "doc_id", "text"), 200
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.add(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert set(map(tuple, repeated_passages(spark, tiny).collect())) == expected


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "")]])
def test_empty_table_and_empty_texts(spark, documents):
    result = remove_repeats(make_documents_df(spark, documents)).collect()
    assert [(row.removed, row.kept) for row in result] == [([], b"")] * len(documents)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 255]), max_size=70), st.integers(1, 9)
        )
    )
)
def test_concatenated_buckets_form_suffix_array(runs):
    text = b"".join(bytes(pattern) * n_repeats for pattern, n_repeats in runs)
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), bucket_suffixes=64)
    suffix_array = np.concatenate(list(sorter.sorted_buckets(np.arange(len(text)))))
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
