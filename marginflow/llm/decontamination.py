"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each benchmark item is split into sliding *windows* of words, each represented as a set of short
shingles. A document span *contains* a window if it has the same length and is missing at most
`slack` of its shingles. A matching span must include at least one of any `slack + 1` shingles, so
only the `slack + 1` with the lowest corpus frequency are used as join keys. Candidates are pruned
by length and position, then verified against the actual words.

The corpus is never shuffled by shingle: a size-capped bitmap filter of the benchmark shingles is
applied during the scan, so only candidate occurrences are emitted. The benchmark can be any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.llm.arrays import (
    sizes_to_offsets,
    map_slices,
    to_list_array,
    split_batches,
    substrings,
)
from marginflow.llm.frames import (
    enrich_from_lookup,
    select_keyed_texts,
    text_key,
    unique_column_name,
)
from marginflow.llm.words import NOT_ALPHANUMERIC, Words, lower_ascii, word_count
from marginflow.operators.joins import lookup, lookup_small
from marginflow.sources.scratch import stage, working_tables

Batches = Iterator[pa.RecordBatch]

# Matches one word, consistent with the `NOT_ALPHANUMERIC` delimiters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIN_FILTER_BITS = 1 << 24
_MAX_FILTER_BITS = 1 << 28


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `n_words`, `hit_spans`, `n_hit`, `item_ids` and `contaminated` columns.

    `benchmark` must have `item_id` and `text` columns. Words are runs of letters, digits and
    non-ASCII characters, with A-Z lowercased. An item shorter than `window_words` produces one
    window; an item with no words produces none. With `containment` set to 1, a window must match
    exactly. Otherwise, at least that fraction of its shingles must match, and the number allowed
    to be missing is also the maximum distance, in words, of each from its expected position.

    `hit_spans` holds the maximal runs of matched words, from `start` to `end` (exclusive), and
    `n_hit` is the number of matched words. `item_ids` is sorted, with no duplicates or nulls. Null
    text has no words. Returns one row per input row.
    """
    hits = _find_hits(
        documents, benchmark, window_words, shingle_words, containment, id_col, text_col
    )

    def build_result(match: Column) -> Column:
        return F.struct(
            word_count(F.col(text_col), NOT_ALPHANUMERIC).alias("n_words"),
            F.coalesce(match.hit_spans, F.array()).alias("hit_spans"),
            F.zeroifnull(match.n_hit).alias("n_hit"),
            F.coalesce(match.item_ids, F.array()).alias("item_ids"),
            match.isNotNull().alias("contaminated"),
        )

    return enrich_from_lookup(
        documents, hits, text_key(id_col, text_col), build_result, likely_small=True
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `find_contamination` does not flag, unchanged."""
    hits = _find_hits(
        documents, benchmark, window_words, shingle_words, containment, id_col, text_col
    )
    clean_col = unique_column_name(documents, "clean")
    join_keys = text_key(id_col, text_col)
    flagged = enrich_from_lookup(
        documents,
        hits,
        join_keys,
        lambda match: F.struct(match.isNull().alias(clean_col)),
        likely_small=True,
    )
    return flagged.filter(F.col(clean_col)).drop(clean_col)


@dataclass(frozen=True)
class _ShingleFilter:
    """Shingle membership bitmap, one bit per hash bucket. `widths` are shingle lengths in words."""

    bits: np.ndarray
    widths: tuple[int, ...]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_ShingleFilter":
        count, widths = shingles.agg(F.count("*"), F.collect_set("width")).first()
        n_bits = min(
            max(1024 << count.bit_length(), _MIN_FILTER_BITS), _MAX_FILTER_BITS
        )
        bitmap_words = (
            shingles.groupBy(
                F.shiftright(F.pmod("token", F.lit(n_bits)), 6).alias("word")
            )
            .agg(F.expr("bit_or(shiftleft(1L, int(token & 63)))").alias("bits"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, "<i8")
        bits[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
        return cls(bits.view(np.uint8), tuple(sorted(widths)))

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, word positions and hashes of matches; may include false positives."""
        for width in self.widths:
            hashes, sizes = words.shingles(width)
            tokens = hashes.view(np.int64)
            offsets = sizes_to_offsets(sizes)
            matches = np.flatnonzero(
                self.bits[tokens >> 3 & len(self.bits) - 1] >> (tokens & 7) & 1
            )
            rows = np.searchsorted(offsets, matches, "right") - 1
            yield rows, matches - offsets[rows], tokens[matches]


def _find_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    containment: float,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return one row per contaminated document."""
    if not (1 <= shingle_words <= window_words and 0 < containment <= 1):
        raise ValueError(
            "shingles must fit in a window, and containment must lie in (0, 1]"
        )
    texts = select_keyed_texts(documents, id_col, text_col)
    with working_tables(documents.sparkSession):
        windows = stage(_build_windows(benchmark, window_words), "windows")
        shingles = stage(
            _window_shingles(windows, shingle_words, containment), "shingles"
        )
        prefixes = stage(
            _select_prefix_shingles(shingles, _corpus_frequencies(texts, shingles)),
            "prefixes",
        )
        probes = _find_occurrences(texts, _ShingleFilter.of(prefixes), window_words)
        matches = _verify_candidates(lookup_small(probes, prefixes, ["token"], "inner"))
        document_hits = _aggregate_by_document(
            lookup_small(matches, windows, ["window"], "inner")
        )
        return stage(document_hits, "hits", keep=True)


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    words = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(_WORD_PATTERN), 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    items = benchmark.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def _window_shingles(
    windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Explode distinct windows into shingles (`token`, `offset`) with length, width and slack."""

    def hash_slice(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, NOT_ALPHANUMERIC)
        by_width = (words.shingles(width) for width in range(1, shingle_words + 1))
        hash_lists = [
            to_list_array(hashes.view(np.int64), sizes) for hashes, sizes in by_width
        ]
        widths = np.minimum(words.counts, shingle_words)
        return pa.concat_arrays(hash_lists).take(
            (widths - 1) * len(texts) + np.arange(len(texts))
        )

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return map_slices(hash_slice, texts)

    length = F.size(F.split("window", " "))
    width = F.least(length, F.lit(shingle_words))
    slack = F.floor((length - width + 1) * (1 - containment) + 1e-9).cast("int")
    return (
        windows.select("window")
        .distinct()
        .select(
            "window",
            length.alias("length"),
            width.alias("width"),
            slack.alias("slack"),
            F.posexplode(hash_shingles("window")).alias("offset", "token"),
        )
    )


def _corpus_frequencies(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    shingle_filter = _ShingleFilter.of(shingles)

    def count_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            for _, _, tokens in shingle_filter.occurrences(
                Words.split(batch["text"], NOT_ALPHANUMERIC)
            ):
                unique_tokens, token_counts = np.unique(tokens, return_counts=True)
                yield pa.record_batch({"token": unique_tokens, "times": token_counts})

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "token long, times long"
    )
    return partial_counts.groupBy("token").agg(F.sum("times").alias("frequency"))


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's `slack + 1` rarest shingles, then drop those absent from the corpus."""
    by_frequency = Window.partitionBy("window").orderBy(
        F.zeroifnull("frequency"), "token", "offset"
    )
    with_frequency = lookup(shingles, frequencies, ["token"])
    ranked = with_frequency.withColumn("rank", F.row_number().over(by_frequency))
    return ranked.filter("rank <= slack + 1 AND frequency > 0").drop(
        "rank", "frequency"
    )


def _find_occurrences(
    texts: DataFrame, shingle_filter: _ShingleFilter, context_words: int
) -> DataFrame:
    """Return candidate shingle positions with the surrounding words, starting at `context_start`."""

    def list_occurrences(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = Words.split(batch["text"], NOT_ALPHANUMERIC)
            for rows, positions, tokens in shingle_filter.occurrences(words):
                counts = words.counts[rows]
                offsets = words.bounds[rows]
                first = np.maximum(positions - context_words + 1, 0)
                last = np.minimum(positions + context_words, counts) - 1
                starts = words.starts[offsets + first]
                ends = words.ends[offsets + last]
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(rows),
                        "variant": batch["variant"].take(rows),
                        "n_words": counts,
                        "position": positions,
                        "token": tokens,
                        "context_start": first,
                        "context": substrings(words.data, starts, ends),
                    }
                )

    return texts.mapInArrow(
        list_occurrences,
        f"id {texts.schema['id'].dataType.simpleString()}, variant long, n_words long, "
        "position long, token long, context_start long, context binary",
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the window-length spans around candidate shingles that pass the containment check."""
    slack = F.col("slack")
    width = F.col("width")
    last_offset = F.col("length") - F.col("width")

    def get_nearby_offsets(offset: Column) -> Column:
        first = F.greatest(offset - slack, F.lit(0))
        return F.sequence(first, F.least(offset + slack, last_offset))

    def is_missing(offset: Column) -> Column:
        shingle = F.slice("wanted", offset + 1, width)
        nearby_offsets = get_nearby_offsets(offset)
        return ~F.exists(
            nearby_offsets, lambda i: F.slice("stretch", i + 1, width) == shingle
        )

    spans = (
        candidates.filter("n_words >= length")
        .withColumn("around", F.split(F.col("context").cast("string"), " +"))
        .withColumn("wanted", F.split("window", " "))
        .withColumn("place", F.explode(get_nearby_offsets(F.col("offset"))))
        .withColumn("start", F.col("position") - F.col("place"))
        .filter("start >= 0 AND start + length <= n_words")
        .withColumn(
            "stretch", F.expr("slice(around, int(start - context_start) + 1, length)")
        )
    )
    n_missing = F.size(F.filter(F.sequence(F.lit(0), last_offset), is_missing))
    return spans.filter(n_missing <= slack).select(
        "id", "variant", "window", "start", "length"
    )


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    occurrences = F.collect_set(F.expr("struct(start, start + length - 1 AS last)"))
    hit_positions = F.flatten(
        F.transform(occurrences, lambda span: F.sequence(span.start, span.last))
    )
    aggregated = matches.groupBy("id", "variant").agg(
        F.sort_array(F.array_distinct(hit_positions)).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )

    def find_run_boundaries(step: int) -> Column:
        return F.filter(
            "hit", lambda pos, i: ~F.get("hit", i + step).eqNullSafe(pos + step)
        )

    def build_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last + 1).alias("end"))

    return aggregated.select(
        "id",
        "variant",
        F.zip_with(find_run_boundaries(-1), find_run_boundaries(1), build_span).alias(
            "hit_spans"
        ),
        F.size("hit").cast("long").alias("n_hit"),
        "item_ids",
    )
