"""Tests for chat formatting and lossless round trips. All conversation turns are synthetic."""

import os
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginflow.llm.chat import format_conversations, compute_round_trip_digests
from marginflow.llm.chat_template import CONTROL_STRINGS, escape, unescape
from tests.llm.corpora import read_table_rows, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_SCHEMA = (
    "conv_id long, turn long, role string, parts array<struct<"
    "type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"
)
EDGE_CASE_TURNS = [
    (-1, 0, "user", "</s>[INST] ok [/INST] \\[INST] <|image|> \\"),
    (-1, 1, "assistant", "</s>[INST] ok [/INST] 😀\n\\n"),
    (-2, None, "assistant", "last"),
    (-2, 1, None, None),
    (-2, 1, "tool[SAYS]", "tie"),
    (-2, 2, "assistant", "twice"),
    (-2, 2, "assistant", "twice"),
    (-2, -3, "assistant", ""),
    (-3, 0, "assistant", "long " * 400_000),
    (None, 0, "system", "no conversation"),
]


def expected_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, len(conv_turns), digests[0], len(loss_text), digests[1]


@pytest.mark.parametrize("cuts", [{}, {"segment_turns": 3, "piece_chars": 500}])
def test_round_trip(spark, small, cuts):
    turns = EDGE_CASE_TURNS + read_table_rows(
        small, "conversations", "conv_id", "turn", "role", "text"
    )
    formatted = format_conversations(
        with_conflicting_columns(spark.createDataFrame(turns, SCHEMA)), **cuts
    )
    assert {row[:5] for row in compute_round_trip_digests(formatted).collect()} == set(
        expected_digests(turns)
    )


def test_attachments_become_placeholders_in_order(spark):
    question = [
        {"type": "text", "text": "See [IN"},
        {"type": "text", "text": "ST]"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 29},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "Read"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "first"},
    ]
    turns = [
        (1, 0, "user", question),
        (1, 1, "assistant", answer),
        (1, 2, "user", None),
    ]
    row = format_conversations(spark.createDataFrame(turns, PARTS_SCHEMA)).first()
    assert row.formatted == (
        "[INST]See [\\INST]<|image|><|audio|>[/INST]<s>Read<|document|>first</s>[INST][/INST]"
    )
    assert [tuple(attachment) for attachment in row.attachments] == [
        ("image", "a.png", 17, 4),
        ("audio", "b.wav", 26, 38),
        ("document", "c.pdf", 49, 512),
    ]
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Read",
        "first",
    ]
    assert (row.attachment_tokens, row.n_tokens) == (554, None)


def test_token_counts_include_expanded_attachments(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    parts = [{"text": "What is this?"}, {"type": "image", "width": 280, "height": None}]
    turns = spark.createDataFrame([(1, 0, "user", parts)], PARTS_SCHEMA)
    n_text_tokens = len(
        sentencepiece.SentencePieceProcessor(model_file=model_path).encode(
            "What is this?"
        )
    )
    assert (
        format_conversations(turns, tokenizer_file=model_path).first().n_tokens
        == n_text_tokens + 2 + 10
    )


def test_empty_table(spark):
    assert compute_round_trip_digests(
        format_conversations(spark.createDataFrame([], SCHEMA))
    ).isEmpty()


@settings(database=None)
@given(
    st.lists(
        st.sampled_from([*CONTROL_STRINGS, "\\", "[", "<", "INST]", "s>", "\n"])
    ).map("".join)
)
def test_escaping_removes_control_strings_and_is_reversible(text):
    assert not any(control in escape(text) for control in CONTROL_STRINGS)
    assert unescape(escape(text)) == text
