"""Format conversations for training, with loss masks and attachment metadata."""

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marginflow.llm.chat_template import (
    Flattener,
    TokenCosts,
    parse_turns,
    typed_part,
    unescape,
)

Rows = Iterator[dict]

_FORMATTED_SCHEMA = (
    "segment long, piece int, n_turns long, formatted string, "
    "loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<type: string, uri: string, position: long, tokens: long>>, "
    "attachment_tokens long, n_tokens long"
)
_ROUND_TRIP_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_LAST_SEGMENT = (1 << 63) - 1
_BATCH_ROWS = 64


def format_conversations(
    turns: DataFrame,
    costs: TokenCosts = TokenCosts(),
    tokenizer_file: str | None = None,
    segment_turns: int = 1000,
    piece_chars: int = 1 << 20,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and content as `formatted` chat template strings.

    Content comes from `parts`, an array of structs with a `type` (text, image, audio or document)
    and any of `text`, `uri`, `width`, `height`, `seconds` and `pages`. If there is no such column,
    or its value is null, content falls back to the `text` column. Other columns are ignored.

    `loss_spans` marks the assistant's text as `[start, end)` code point ranges. `attachments` lists
    each placeholder's `position`, `uri` and the number of `tokens` it expands to. `n_tokens` is the
    total, counting each control string as one token; it requires a SentencePiece `tokenizer_file`.

    A conversation usually produces one row. Large ones are partitioned into `segment`s of
    `segment_turns` turn numbers, and a new `piece` starts at the next turn once `piece_chars` is
    reached. Concatenating the strings in `segment`, `piece` order gives the full conversation.

    Turns are sorted by number (nulls last), then role and content; duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null `conv_id` form a single conversation.
    """
    model_proto = Path(tokenizer_file).read_bytes() if tokenizer_file else None
    has_parts = dict(turns.dtypes).get("parts", "").startswith("array<struct<")
    segment = F.coalesce(F.floor(F.col("turn") / segment_turns), F.lit(_LAST_SEGMENT))
    text = F.col("text") if "text" in turns.columns else F.lit(None)
    content_df = turns.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
        (F.col("parts") if has_parts else F.lit(None).cast("array<int>")).alias(
            "parts"
        ),
    )

    def format_partition(rows: Rows) -> Rows:
        count_tokens = _make_token_counter(model_proto) if model_proto else None
        for (conv_id, segment_id), segment_rows in groupby(
            rows, itemgetter("conv_id", "segment")
        ):
            key = {"conv_id": conv_id, "segment": segment_id}
            visitor = Flattener(costs, count_tokens)
            piece = 0
            for row in segment_rows:
                if visitor.length >= piece_chars:
                    yield key | {"piece": piece} | visitor.result()
                    visitor = Flattener(costs, count_tokens)
                    piece = piece + 1
                parts = (
                    [{"text": row["text"]}] if row["parts"] is None else row["parts"]
                )
                visitor.add_turn(row["role"], map(typed_part, filter(None, parts)))
            yield key | {"piece": piece} | visitor.result()

    sorted_df = content_df.repartition("conv_id", "segment").sortWithinPartitions(
        "conv_id", "segment", F.asc_nulls_last("turn"), "role", "text", "parts"
    )
    return _map_rows(sorted_df, format_partition, _FORMATTED_SCHEMA)


def compute_round_trip_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests for validation against the source.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans. Partial digests cannot be merged, so
    a conversation's pieces stream through a single task, which keeps only a few in memory.
    """

    def digest_partition(rows: Rows) -> Rows:
        for conv_id, pieces in groupby(rows, itemgetter("conv_id")):
            turns_hash = sha256()
            loss_hash = sha256()
            n_turns = 0
            loss_chars = 0
            n_chars = 0
            for piece in pieces:
                text = piece["formatted"]
                n_chars += len(text)
                for role, content in parse_turns(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                for span in piece["loss_spans"]:
                    loss_text = unescape(text[span["start"] : span["end"]])
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield {
                "conv_id": conv_id,
                "n_turns": n_turns,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_chars": loss_chars,
                "loss_sha256": loss_hash.hexdigest(),
                "formatted_chars": n_chars,
            }

    sorted_df = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "piece"
    )
    return _map_rows(
        sorted_df.select("conv_id", "formatted", "loss_spans"),
        digest_partition,
        _ROUND_TRIP_SCHEMA,
    )


def _map_rows(
    df: DataFrame, transform: Callable[[Rows], Rows], columns_ddl: str
) -> DataFrame:
    """Stream each partition through `transform`, which yields `conv_id` plus `columns_ddl`."""
    schema = StructType.fromDDL(f"conv_id {dict(df.dtypes)['conv_id']}, {columns_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def stream_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = _BATCH_ROWS
        chunks = (
            batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
        )
        for results in batched(
            transform(row for chunk in chunks for row in chunk.to_pylist()), step
        ):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return df.mapInArrow(stream_rows, schema)


def _make_token_counter(model_proto: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=model_proto)
    return lambda text: len(tokenizer.encode(text))
