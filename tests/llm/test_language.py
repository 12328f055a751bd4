"""Tests for language identification on held-out text and edge cases."""

from collections import Counter
from zlib import crc32

import pytest

from marginflow.llm.language import (
    identify_language,
    filter_known_languages,
    train_profiles,
)
from marginflow.llm.queries import predicted_languages
from tests.llm.corpora import (
    assert_preserves_columns,
    make_documents_df,
    edge_case_documents,
    read_table_rows,
)

EXAMPLES = [
    (
        "en",
        "the weather is nice and the children are playing in the garden with their friends",
    ),
    ("de", "das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten"),
    ("el", "ο καιρός είναι ωραίος και τα παιδιά παίζουν στον κήπο με τους φίλους τους"),
    ("xx", "12345"),
    ("xx", None),
    (None, "text without a language"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return train_profiles(spark.createDataFrame(EXAMPLES, "lang string, text string"))


def test_held_out_accuracy(spark, small):
    labels = dict(read_table_rows(small, "documents", "doc_id", "lang"))
    rows = predicted_languages(spark, small).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.98 * len(correct)


def test_training_example_has_cosine_similarity_one_with_its_profile(spark, profiles):
    assert profiles.languages == ("de", "el", "en")
    noisy_text = EXAMPLES[1][1].upper().replace(" ", "!! 7\n")
    row = identify_language(
        make_documents_df(spark, [(1, noisy_text)]), profiles
    ).first()
    assert (row.lang_pred, row.score) == ("de", pytest.approx(1))


def test_prediction_uses_full_text(spark, profiles):
    text = f"{EXAMPLES[0][1]} " * 100 + f"{EXAMPLES[2][1]} " * 5000
    assert (
        identify_language(make_documents_df(spark, [(1, text)]), profiles)
        .first()
        .lang_pred
        == "el"
    )


def test_edge_case_rows(spark, profiles):
    cjk_text = "".join(chr(0x4E00 + i * i % 19997) for i in range(40_000))
    rows = [
        *edge_case_documents(),
        (1, "12 + 3 = 15 😀"),
        (2, cjk_text),
        *[(3, "the garden")] * 1500,
    ]
    documents = make_documents_df(spark, rows)
    result = identify_language(documents, profiles)
    assert_preserves_columns(result, documents, "lang_pred", "score")
    predictions = result.select("doc_id", "lang_pred", "score").collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        1,
        9001,
        9002,
        9003,
        9011,
    }
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)
    assert len({row for row in predictions if row.doc_id == 3}) == 1


def test_unknown_scripts_are_rejected(spark, profiles):
    documents = make_documents_df(
        spark, [(1, "die Kinder"), (2, "дети играют в саду"), (3, None), (4, "42")]
    )
    assert [
        row.doc_id for row in filter_known_languages(documents, profiles).collect()
    ] == [1]


def test_empty_tables(spark, profiles):
    assert identify_language(make_documents_df(spark, []), profiles).isEmpty()
    empty_profiles = train_profiles(
        spark.createDataFrame([], "lang string, text string")
    )
    row = identify_language(
        make_documents_df(spark, [(1, "some text")]), empty_profiles
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0)
