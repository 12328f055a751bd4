"""Tests for the prefix-filtered decontamination join against a brute-force n-gram scan."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from marginflow.llm.decontamination import drop_contaminated, find_contamination
from marginflow.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    assert_preserves_columns,
    make_documents_df,
    edge_case_documents,
    random_text,
    read_table_rows,
)

ITEM_WORDS = random_text(1, 30).split()
ITEMS = [
    (1, " ".join(ITEM_WORDS)),
    (10, " ".join(ITEM_WORDS[15:])),
    (10, " ".join(ITEM_WORDS[15:])),
    (2, "Short, item!"),
    (3, "漢字"),
    (4, "a b a b a b a b a b"),
    (5, None),
    (6, "?!"),
    (None, "an item without any id"),
]
DOCUMENTS = [
    (1, f"{random_text(2, 20)} {', '.join(ITEM_WORDS).upper()}. {random_text(3, 20)}"),
    (2, " ".join(ITEM_WORDS[:9])),
    (3, " ".join(ITEM_WORDS[:10])),
    (4, " ".join([*ITEM_WORDS[:12], "changed", *ITEM_WORDS[13:]])),
    (5, "short ITEM short item, then short-item and a short other item"),
    (6, "b a b a b a b a b a"),
    (7, "b a b a b a b a b a b a b"),
    (8, "An item without any ID"),
    (9, " ".join([*ITEM_WORDS[:5], "changed", *ITEM_WORDS[6:10]])),
    *edge_case_documents(),
]


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_matches(documents, items):
    """Yield each document's id, word count, matched word positions and matched item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for pos in range(max(len(words) - 9, bool(words))):
            ngram_index[words[pos : pos + 10]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in documents:
        words = tokenize(text)
        hits = set()
        item_ids = set()
        for length in lengths:
            for pos in range(len(words) - length + 1):
                if words[pos : pos + length] in ngram_index:
                    hits.update(range(pos, pos + length))
                    item_ids |= ngram_index[words[pos : pos + length]]
        yield doc_id, len(words), tuple(sorted(hits)), tuple(sorted(item_ids - {None}))


@pytest.fixture
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def test_hits_match_brute_force(spark, items):
    documents = make_documents_df(spark, DOCUMENTS)
    result = find_contamination(documents, items)
    rows = []
    for row in result.collect():
        hits = tuple(pos for start, end in row.hit_spans for pos in range(start, end))
        assert (row.n_hit, row.contaminated) == (len(hits), bool(hits))
        assert all(
            left.end < right.start
            for left, right in zip(row.hit_spans, row.hit_spans[1:])
        )
        rows.append((row.doc_id, row.n_words, hits, tuple(row.item_ids)))
    assert Counter(rows) == Counter(brute_force_matches(DOCUMENTS, ITEMS))
    added_columns = ("n_words", "hit_spans", "n_hit", "item_ids", "contaminated")
    assert_preserves_columns(result, documents, *added_columns)


def test_partial_containment_tolerates_one_changed_word(spark, items):
    changed_twice = " ".join(
        [*ITEM_WORDS[:2], "one", *ITEM_WORDS[3:7], "two", *ITEM_WORDS[8:10]]
    )
    documents = make_documents_df(
        spark, [DOCUMENTS[8], (20, changed_twice), (21, " ".join(ITEM_WORDS[9::-1]))]
    )
    result = find_contamination(documents, items, containment=0.6)
    assert dict(result.select("doc_id", "n_hit").collect()) == {9: 10, 20: 0, 21: 0}


def test_keeps_clean_documents_with_broadcast_disabled(spark, items, configure):
    configure(
        {
            "spark.marginflow.maxBroadcastBytes": "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    documents = make_documents_df(spark, DOCUMENTS)
    decontaminated = drop_contaminated(documents, items)
    clean_ids = [
        doc_id
        for doc_id, _, hits, _ in brute_force_matches(DOCUMENTS, ITEMS)
        if not hits
    ]
    assert Counter(row.doc_id for row in decontaminated.collect()) == Counter(clean_ids)
    assert decontaminated.dtypes == documents.dtypes


def test_empty_tables(spark, items):
    assert find_contamination(make_documents_df(spark, []), items).isEmpty()
    assert drop_contaminated(
        make_documents_df(spark, DOCUMENTS), items.limit(0)
    ).count() == len(DOCUMENTS)


def test_benchmark_overlap_on_documents_table(spark, small):
    documents = read_table_rows(small, "documents", "doc_id", "text")
    benchmark = read_table_rows(small, "benchmark", "item_id", "text")
    expected = set()
    for doc_id, n_words, hits, item_ids in brute_force_matches(documents, benchmark):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.add((doc_id, n_words, len(hits), len(item_ids), digest, bool(hits)))
    assert set(map(tuple, benchmark_overlap(spark, small).collect())) == expected
