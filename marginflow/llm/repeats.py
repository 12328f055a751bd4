"""Exact substring deduplication: remove all long repeated byte strings by blockwise suffix sorting.

A *window* is the first `min_bytes` of a suffix, and its *anchor* is its minimizer: the fixed-length
substring with the smallest hash. Equal windows have equal anchors, so anchors partition the
suffixes of the corpus into buckets that can be sorted independently. Consecutive windows usually
share an anchor, and are shuffled together as one *piece* of text.

1. Count anchors across the corpus. Singleton buckets need no sorting.
2. Extract the remaining pieces, deduplicating them before and after the shuffle.
3. Split buckets that are still too large using longer anchors, and finally whole windows.
4. Sort the suffixes of a few buckets at a time (`suffix_array`), and emit the windows that equal
   an adjacent window in sort order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    map_slices,
    flatten_bytes,
    to_list_array,
    sizes_to_parent_indices,
    concat_ranges,
    find_runs,
    mix64,
    sliding_byte_view,
    split_batches,
    to_struct_array,
    substrings,
    rebatch_by_key,
)
from marginflow.llm.frames import enrich_from_lookup, select_keyed_texts, text_key
from marginflow.llm.suffix_array import find_repeated_starts
from marginflow.operators.joins import lookup, lookup_small
from marginflow.sources.scratch import stage, working_tables

Batches = Iterator[pa.RecordBatch]

# Caps piece length in periodic text, the only case where one anchor spans more than a window.
_MAX_PIECE_WINDOWS = 1024
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_pieces: int = 2000,
) -> DataFrame:
    """Add the columns `removed` (the repeated byte spans) and `kept` (the remaining bytes).

    A byte is removed if it lies in a substring of `min_bytes` UTF-8 bytes that also occurs at
    another position, in the same document or another; all occurrences are removed. Spans are
    maximal, sorted, half-open `[start, end)` ranges. `kept` is binary, since a span may end inside
    a multi-byte character.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Each input row
    produces one output row, and duplicate rows count as repeats of each other. `bucket_pieces`
    limits how much a task sorts at once and does not change the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_keyed_texts(documents, id_col, text_col)
    with working_tables(documents.sparkSession):
        pieces = stage(_find_candidate_pieces(texts, min_bytes), "pieces")
        pieces = _split_skewed_buckets(pieces, min_bytes, bucket_pieces)
        partitioned_df = pieces.filter("text IS NOT NULL").repartition("anchor")
        repeats_df = partitioned_df.sortWithinPartitions("anchor").mapInArrow(
            partial(_find_repeats_in_buckets, min_bytes), pieces.schema
        )
        spans = (
            repeats_df.unionByName(pieces.filter("text IS NULL"))
            .groupBy("id", "variant")
            .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        )
        spans = stage(spans, "spans", keep=True)

    @F.arrow_udf("removed array<struct<start: long, end: long>>, kept binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return map_slices(_remove_spans, texts, spans)

    def build_result(lookup_row: Column) -> Column:
        return remove_spans_udf(F.col(text_col), lookup_row.spans)

    return enrich_from_lookup(
        documents, spans, text_key(id_col, text_col), build_result
    )


@dataclass(frozen=True)
class _Runs:
    """Runs of windows that share an anchor, as byte ranges `[starts, ends)` in the texts `rows`.

    `recurs` flags runs that contain their anchor more than once, and so may have internal repeats.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int, anchor_bytes: int) -> "_Runs":
        data, offsets = flatten_bytes(texts)
        hashes = _substring_hashes(data, anchor_bytes)
        anchor_positions = _find_minimizer_positions(hashes, window - anchor_bytes + 1)

        stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        boundaries = np.union1d(find_runs(anchor_positions)[0], offsets[:-1])
        rows = np.searchsorted(offsets[:-1], boundaries, "right") - 1
        boundaries, rows = (
            boundaries[boundaries < stops[rows]],
            rows[boundaries < stops[rows]],
        )
        anchors = hashes[anchor_positions[boundaries]].view(np.int64)

        run_starts, run_lengths = find_runs(
            rows, anchors, (boundaries - offsets[rows]) // _MAX_PIECE_WINDOWS
        )
        starts = boundaries[run_starts]
        rows = rows[run_starts]
        ends = np.minimum(np.append(starts, len(data))[1:], stops[rows]) + window - 1
        return cls(
            rows,
            starts - offsets[rows],
            ends - offsets[rows],
            anchors[run_starts],
            run_lengths > 1,
        )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length`-byte substring at each position, using prefix doubling."""
    covered = min(length, 8)
    hashes = mix64(sliding_byte_view(data, "<u8") << np.uint64(64 - 8 * covered))
    while covered < length:
        step = min(covered, length - covered)
        shifted = hashes[step:]
        hashes = hashes[:-step] * (GOLDEN_GAMMA + np.uint64(2 * covered))
        hashes += shifted
        covered += step
    return hashes


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of `width` hashes."""
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _find_candidate_pieces(texts: DataFrame, window: int) -> DataFrame:
    """Return the pieces whose anchor occurs more than once. A null `text` marks a known repeat.

    Singleton pieces are collected and then excluded, because a partial aggregation can track the
    only occurrence of a unique anchor but not every occurrence of a frequent one.
    """
    anchor_bytes = (window + 1) // 2
    key_schema = f"id {texts.schema['id'].dataType.simpleString()}, variant long"

    def extract_anchors(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            runs = _Runs.of(batch["text"], window, anchor_bytes)
            occurrences = runs.recurs.astype(np.int64) + 1
            yield _build_keyed_batch(
                batch,
                runs.rows,
                start=runs.starts,
                anchor=runs.anchors,
                times=occurrences,
            )

    location_aggs = [F.first(name).alias(name) for name in ("id", "variant", "start")]
    singletons_df = (
        texts.mapInArrow(
            extract_anchors, f"{key_schema}, start long, anchor long, times long"
        )
        .groupBy("anchor")
        .agg(F.sum("times").alias("times"), *location_aggs)
        .filter("times = 1")
        .repartition("id", "variant")
        .groupBy("id", "variant")
        .agg(F.collect_list("start").alias("lone"))
    )
    joined_df = lookup(texts, singletons_df, ["id", "variant"], nulls_match=True)
    return joined_df.withColumn("start", F.lit(0).cast("long")).mapInArrow(
        partial(_split_into_pieces, window, anchor_bytes),
        f"{key_schema}, start long, end long, anchor long, recurs boolean, text binary",
    )


def _split_into_pieces(window: int, anchor_bytes: int, batches: Batches) -> Batches:
    """Split texts at document offset `start` into pieces, skipping the singletons in `lone`."""
    for batch in split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        runs = _Runs.of(batch["text"], window, anchor_bytes)
        is_singleton = np.zeros(len(data), bool)
        singleton_rows, singleton_starts = _explode_lists(batch["lone"])
        is_singleton[offsets[singleton_rows] + singleton_starts.to_numpy()] = True
        is_candidate = ~is_singleton[offsets[runs.rows] + runs.starts]
        rows = runs.rows[is_candidate]
        starts = runs.starts[is_candidate]
        ends = runs.ends[is_candidate]
        doc_offsets = batch["start"].to_numpy()[rows]
        pieces = _build_keyed_batch(
            batch,
            rows,
            start=doc_offsets + starts,
            end=doc_offsets + ends,
            anchor=runs.anchors[is_candidate],
            recurs=runs.recurs[is_candidate],
            text=substrings(data, offsets[rows] + starts, offsets[rows] + ends),
        )
        yield from _deduplicate_pieces(pieces)


def _deduplicate_pieces(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return one piece per distinct text for sorting, and the spans of all duplicated pieces."""
    codes = pieces["text"].dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    rows = np.flatnonzero(counts[codes] > 1)
    starts = pieces["start"].to_numpy()[rows]
    ends = pieces["end"].to_numpy()[rows]
    return pieces.take(np.sort(first_indices)), _build_span_batch(
        pieces, rows, starts, ends
    )


def _split_skewed_buckets(
    pieces: DataFrame, window: int, bucket_pieces: int
) -> DataFrame:
    """Re-bucket the windows of oversized buckets using longer anchors.

    Boilerplate gives many different pieces the same anchor, and longer anchors separate them. Once
    the anchor is the whole window, a bucket holds only duplicates, which are deduplicated batch by
    batch.
    """
    finished_dfs = []
    for anchor_bytes in (window - window // 10, window):
        bucket_sizes = pieces.filter("anchor IS NOT NULL").groupBy("anchor").count()
        skewed_anchors = stage(
            bucket_sizes.filter(F.col("count") > bucket_pieces).select("anchor"),
            "crowded",
        )
        if skewed_anchors.isEmpty():
            break
        finished_dfs.append(
            lookup_small(pieces, skewed_anchors, ["anchor"], "left_anti")
        )
        skewed_df = lookup_small(pieces, skewed_anchors, ["anchor"], "left_semi")
        rebucketed_df = skewed_df.withColumn(
            "lone", F.array().cast("array<long>")
        ).mapInArrow(partial(_split_into_pieces, window, anchor_bytes), pieces.schema)
        pieces = stage(rebucketed_df, "pieces")
    return reduce(DataFrame.unionByName, finished_dfs, pieces)


def _find_repeats_in_buckets(window: int, batches: Batches) -> Batches:
    """Yield the repeated spans in batches of pieces. The input must be sorted by anchor."""
    duplicate_spans = []

    def iter_distinct_pieces() -> Batches:
        for batch in split_batches(batches):
            distinct_pieces, spans = _deduplicate_pieces(batch)
            duplicate_spans.append(spans)
            yield distinct_pieces

    for bucket_batch in rebatch_by_key(iter_distinct_pieces(), "anchor"):
        yield _find_repeated_spans(bucket_batch, window)
        yield from duplicate_spans
        duplicate_spans.clear()


def _find_repeated_spans(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find repeats by suffix-sorting complete buckets, skipping those whose anchor occurs once."""
    _, bucket_sizes = find_runs(pieces["anchor"].to_numpy())
    anchor_recurs = pieces["recurs"].to_numpy(zero_copy_only=False)
    pieces = pieces.filter(np.repeat(bucket_sizes > 1, bucket_sizes) | anchor_recurs)
    data, offsets = flatten_bytes(pieces["text"])
    window_counts = np.diff(offsets) - window + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    repeated = find_repeated_starts(data, starts, window)
    starts = starts[repeated]
    rows = sizes_to_parent_indices(window_counts)[repeated]
    run_starts, run_lengths = find_runs(rows, starts - np.arange(len(starts)))
    rows = rows[run_starts]
    starts = starts[run_starts] - offsets[rows] + pieces["start"].to_numpy()[rows]
    return _build_span_batch(pieces, rows, starts, starts + run_lengths + window - 1)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans, and return them with the remaining bytes."""
    data, offsets = flatten_bytes(texts)
    rows, flat_spans = _explode_lists(spans)
    starts, ends = (
        offsets[rows] + flat_spans.field(name).to_numpy() for name in ("start", "end")
    )
    order = np.argsort(starts)
    rows, starts, max_ends = (
        rows[order],
        starts[order],
        np.maximum.accumulate(ends[order]),
    )
    run_starts, run_lengths = find_runs(rows, np.cumsum(starts > np.roll(max_ends, 1)))
    rows, starts, ends = (
        rows[run_starts],
        starts[run_starts],
        max_ends[run_starts + run_lengths - 1],
    )

    segment_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(data)
    )
    kept_data = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_lengths = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    kept_offsets = sizes_to_offsets(np.diff(offsets) - removed_lengths)
    removed_spans = to_struct_array(
        start=starts - offsets[rows], end=ends - offsets[rows]
    )
    return to_struct_array(
        removed=to_list_array(removed_spans, np.bincount(rows, minlength=len(texts))),
        kept=substrings(kept_data, kept_offsets[:-1], kept_offsets[1:]),
    )


def _explode_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    return (
        sizes_to_parent_indices(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in ("id", "variant")} | columns
    )


def _build_span_batch(
    pieces: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    null_columns = {
        name: pa.nulls(len(rows), pieces[name].type)
        for name in ("anchor", "recurs", "text")
    }
    return _build_keyed_batch(pieces, rows, start=starts, end=ends, **null_columns)
