"""Tests for the toxicity classifier, which is trained with positive-unlabelled (PU) learning."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from marginflow.llm.queries import toxicity_scores
from marginflow.llm.toxicity import (
    Examples,
    StoredExamples,
    _build_examples,
    fit_non_negative,
    score_toxicity,
    estimate_toxic_prior,
    train_toxicity,
)
from tests.llm.corpora import (
    assert_preserves_columns,
    apply_random_edits,
    make_documents_df,
    edge_case_documents,
    random_text,
    read_table_rows,
)

# Every tenth document contains a synthetic insult, in one of three inflections.
CORPUS = [
    (
        i,
        f"{random_text(i, 80, 400)} {'' if i % 10 else 'Grumbl' + ['er', 'ing', 'ed'][i % 3]}",
    )
    for i in range(1000)
]


@pytest.fixture(scope="module")
def model(spark):
    positives = make_documents_df(spark, [*CORPUS[:400:10], CORPUS[0], (5000, None)])
    return train_toxicity(
        positives, make_documents_df(spark, CORPUS), prior=0.1, max_examples=800
    )


def test_held_out_recall_and_false_positive_rate(spark, large):
    """Allow for label noise: about 5% of the texts labelled toxic contain no insult."""
    labels = dict(read_table_rows(large, "labels", "doc_id", "toxic"))
    rows = [row for row in toxicity_scores(spark, large).collect() if row.held_out]
    assert (
        np.mean([row.predicted for row in rows if labels.get(row.doc_id) == 1]) >= 0.85
    )
    assert (
        np.mean([row.predicted for row in rows if labels.get(row.doc_id) == 0]) <= 0.01
    )


def test_flags_unlabelled_toxic_documents(spark, model):
    flagged = score_toxicity(make_documents_df(spark, CORPUS), model).where(
        "predicted = 1"
    )
    assert sorted(row.doc_id for row in flagged.collect()) == list(range(0, 1000, 10))


def test_toxic_near_duplicates_do_not_mask_other_insults(spark):
    toxic_text = f"{random_text(1, 700, 10**6)} snarlface"
    cluster = [(2000 + i, apply_random_edits(toxic_text, i, 1)) for i in range(500)]
    model = train_toxicity(
        make_documents_df(spark, CORPUS[:400:10] + cluster),
        make_documents_df(spark, CORPUS + cluster),
        0.1,
    )
    flagged = score_toxicity(make_documents_df(spark, CORPUS), model).where(
        "predicted = 1"
    )
    assert sorted(row.doc_id for row in flagged.collect()) == list(range(0, 1000, 10))


@pytest.mark.parametrize("edits", [0, 1])
def test_flags_toxic_duplicate_cluster_covering_a_third_of_rows(spark, edits):
    cluster = [
        (2000 + i, f"{apply_random_edits(random_text(1, 200), i, edits)} Grumbler")
        for i in range(500)
    ]
    corpus = make_documents_df(spark, CORPUS + cluster)
    model = train_toxicity(
        make_documents_df(spark, CORPUS[:400:10] + cluster[::3]), corpus, prior=0.1
    )
    flagged = score_toxicity(corpus, model).where("predicted = 1").collect()
    assert sorted(row.doc_id for row in flagged) == [
        *range(0, 1000, 10),
        *range(2000, 2500),
    ]


def test_learns_hundreds_of_distinct_insults(spark):
    # Synthetic insults with no common stem. Each appears in four labelled and two unlabelled texts.
    toxic = [(i, f"{random_text(i, 12, 400)} z{i % 300:03}snarl") for i in range(1800)]
    corpus = make_documents_df(
        spark, toxic + [(i, random_text(i, 12, 400)) for i in range(1800, 18_000)]
    )
    model = train_toxicity(make_documents_df(spark, toxic[:1200]), corpus, prior=0.1)
    flagged = score_toxicity(corpus, model).where("predicted = 1").select("doc_id")
    assert sorted(row.doc_id for row in flagged.collect()) == list(range(1800))


def test_weights_are_independent_of_in_memory_example_limit(spark):
    positives = make_documents_df(spark, CORPUS[:400:10])
    corpus = make_documents_df(spark, CORPUS)
    low_limit_model, high_limit_model = (
        train_toxicity(positives, corpus, 0.1, max_examples=limit, rounds=1)
        for limit in (30, 5000)
    )
    assert low_limit_model.weights == pytest.approx(high_limit_model.weights)


def test_stored_examples_match_full_corpus_risk_and_gradient(spark, model):
    corpus = make_documents_df(spark, CORPUS)
    stored, in_memory = (
        _build_examples(corpus, model.vocabulary, limit) for limit in (1, 1000)
    )
    assert (type(stored), type(in_memory)) == (StoredExamples, Examples)
    ungrouped = Examples.of(
        pa.array([text for _, text in CORPUS]), pd.Index(model.vocabulary)
    )
    expected = np.append(*ungrouped.mean_score(model.weights))
    for grouped in (stored, in_memory):
        assert grouped.total == len(CORPUS)
        assert np.append(*grouped.mean_score(model.weights)) == pytest.approx(expected)


def test_learns_unlabelled_insult_from_cooccurrence(spark):
    corpus = [
        (doc_id, text if doc_id < 400 or doc_id % 10 else f"{text} snarlface")
        for doc_id, text in CORPUS
    ]
    model = train_toxicity(
        make_documents_df(spark, corpus[:400:10]),
        make_documents_df(spark, corpus),
        prior=0.1,
    )
    documents = make_documents_df(spark, [(1, "what a snarlface"), (2, "what a day")])
    scores = dict(score_toxicity(documents, model).select("doc_id", "score").collect())
    assert scores[1] > scores[2]


def test_prior_counts_duplicates_once_and_skips_null_labels(spark):
    rows = [
        ("rude", 1),
        ("kind", 0),
        (None, 0),
        ("unread", None),
        *[("much copied", 0)] * 50,
    ]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    assert (
        estimate_toxic_prior(labelled),
        estimate_toxic_prior(labelled.limit(0)),
    ) == (0.25, 0)


def test_edge_case_rows_and_unseen_inflection_at_end_of_long_text(spark, model):
    documents = make_documents_df(
        spark, [*edge_case_documents(), (1, f"{'calm ' * 100_000}GRUMBLESOME!")]
    )
    result = score_toxicity(documents, model)
    assert_preserves_columns(result, documents, "score", "predicted")
    rows = result.collect()
    assert len(rows) == documents.count() and all(0 <= row.score <= 1 for row in rows)
    assert [row.doc_id for row in rows if row.predicted] == [1]


def test_empty_tables(spark, model):
    empty_df = make_documents_df(spark, [])
    corpus = make_documents_df(spark, CORPUS[:20])
    assert score_toxicity(empty_df, model).isEmpty()
    for positives, unlabelled in (
        (empty_df, corpus),
        (corpus, empty_df),
        (corpus, corpus),
    ):
        degenerate_model = train_toxicity(positives, unlabelled, prior=0.1)
        assert score_toxicity(corpus, degenerate_model).where("predicted = 1").isEmpty()


def test_estimated_clean_risk_stays_non_negative():
    positives = Examples(50, np.arange(50), np.arange(50))
    unlabelled = Examples(500, np.arange(10), np.arange(10))
    weights = fit_non_negative(positives, unlabelled, prior=0.3, decay=np.zeros(50))
    clean_risk = (
        unlabelled.mean_score(weights)[0] - 0.3 * positives.mean_score(weights)[0]
    )
    assert clean_risk > -0.03
