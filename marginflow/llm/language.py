"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1 values. A trigram *binds* its three letters
by multiplying their vectors, each permuted by position. A text *bundles* its trigrams by summing
their vectors, and a language prototype bundles the trigrams of all its training examples. Trigrams
are weighted by the square root of their count so that a few frequent ones do not dominate.

All vectors are integer-valued, so results do not depend on how rows are partitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.llm.arrays import (
    as_binary,
    sizes_to_offsets,
    map_slices,
    mix64,
    split_batches,
    to_struct_array,
    iter_text_slices,
)
from marginflow.llm.frames import unique_column_name, with_struct_fields

Batches = Iterator[pa.RecordBatch]

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_SPACE = ord(" ")
_LETTER_BITS = 21
_MAX_BATCH_COUNTS = 1 << 22
# Trigram vectors are recomputed for each slice of texts, so use larger slices than the default.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, sorted by language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the nearest prototype's language and cosine similarity for each text."""
        vectors = np.zeros((len(texts), self.prototypes.shape[1]))
        for trigrams, counts in _trigram_counts(texts):
            vectors += _bundle_trigram_vectors(
                _weights(counts, np.float32), trigrams, vectors.shape[1]
            )
        norms = np.linalg.norm(vectors, axis=1)
        norm_products = np.outer(norms, np.linalg.norm(self.prototypes, axis=1))
        similarities = vectors @ self.prototypes.T / np.maximum(norm_products, 1)
        scores = np.column_stack((np.where(norms > 0, -np.inf, 0), similarities))
        labels = pa.array((UNDETERMINED, *self.languages)).take(scores.argmax(axis=1))
        return to_struct_array(lang_pred=labels, score=scores.max(axis=1).clip(0, 1))


def train_profiles(
    examples: DataFrame,
    dimensions: int = 2048,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Train one prototype vector per language from the trigrams of the labelled examples.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Only
    the prototypes are collected to the driver; more than `MAX_LANGUAGES` raises `ValueError`.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and 192 at least")

    def count_trigrams(batches: Batches) -> Batches:
        for batch in split_batches(batches, _SLICE_BYTES):
            lang_ids, languages = pd.factorize(
                batch["lang"].to_numpy(zero_copy_only=False)
            )
            for trigrams, counts in _trigram_counts(batch["text"], lang_ids):
                rows, columns = np.nonzero(counts)
                labels = pa.array(languages, pa.string()).take(rows)
                arrays = [labels, trigrams[columns], counts[rows, columns]]
                yield pa.record_batch(arrays, ["lang", "trigram", "count"])

    def bundle_trigrams(batches: Batches) -> Batches:
        for batch in batches:
            for language, group in batch.to_pandas().groupby("lang"):
                weights = _weights(group["count"].to_numpy()[None], np.float64)
                vector = _bundle_trigram_vectors(
                    weights, group["trigram"].to_numpy(), dimensions
                )
                yield pa.record_batch({"lang": [language], "vector": list(vector)})

    labelled = examples.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    )
    prototypes_df = (
        labelled.where("lang IS NOT NULL")
        .mapInArrow(count_trigrams, "lang string, trigram long, count long")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(bundle_trigrams, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "value"))).value.alias(
                "prototype"
            )
        )
    )
    table = prototypes_df.limit(MAX_LANGUAGES + 1).toArrow().sort_by("lang")
    if table.num_rows > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} different values")
    prototypes = (
        table["prototype"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    return LanguageProfiles(tuple(table["lang"].to_pylist()), prototypes)


def identify_language(
    documents: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the full text's cosine similarity to that language (0 to 1).

    Texts that are null or have no letters get `und` and a score of 0, as do all texts if `profiles`
    is empty. Ties go to the language that sorts first. Returns one row per input row.
    """
    return with_struct_fields(documents, _make_predictor(profiles)(text_col))


def filter_known_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_score: float | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Drop documents that have no letters or score below `min_score` for every trained language.

    The cosine similarity of unrelated vectors has mean 0 and standard deviation
    1 / sqrt(dimensions). `min_score` defaults to three standard deviations.
    """
    if min_score is None:
        min_score = 3 / profiles.prototypes.shape[1] ** 0.5
    pred_col = unique_column_name(documents, "language")
    scored = documents.withColumn(pred_col, _make_predictor(profiles)(text_col))
    is_known = (F.col(pred_col).lang_pred != UNDETERMINED) & (
        F.col(pred_col).score >= min_score
    )
    return scored.where(is_known).drop(pred_col)


def _make_predictor(profiles: LanguageProfiles):
    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return map_slices(profiles.predict, texts, max_bytes=_SLICE_BYTES)

    return predict_language


def _trigram_counts(
    texts: pa.Array, groups: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of trigrams with their counts per text, or per group if `groups` is given.

    Letters are lowercased, and anything between or around words is normalised to a single space.
    """
    if not len(texts):
        return
    groups = np.arange(len(texts)) if groups is None else groups
    parts = [_trigrams(texts[rows]) for rows in iter_text_slices(texts, 1 << 16)]
    trigrams, sizes = map(np.concatenate, zip(*parts))
    encoded = pa.array(trigrams).dictionary_encode()
    trigram_ids = encoded.indices.to_numpy()
    vocab = encoded.dictionary.to_numpy()
    rows = np.repeat(groups.astype(np.int32), sizes)
    n_groups = groups.max() + 1
    double_space = _SPACE << _LETTER_BITS | _SPACE
    bigrams = vocab >> _LETTER_BITS, vocab % (1 << 2 * _LETTER_BITS)
    within_text = (bigrams[0] != double_space) & (bigrams[1] != double_space)

    chunk_size = min(len(vocab), _MAX_BATCH_COUNTS // n_groups)
    for start in range(0, len(vocab), chunk_size):
        in_chunk = (
            slice(None)
            if chunk_size == len(vocab)
            else trigram_ids // chunk_size == start // chunk_size
        )
        flat_indices = rows[in_chunk] * np.int32(chunk_size) + (
            trigram_ids[in_chunk] - start
        )
        counts = np.bincount(flat_indices, minlength=n_groups * chunk_size).reshape(
            n_groups, chunk_size
        )
        columns = np.flatnonzero(within_text[start : start + chunk_size])
        yield vocab[start + columns], counts.take(columns, axis=1)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram at each position and the count per text. Two spaces separate texts."""
    padded = [
        f" {text.decode(errors='replace')} " for text in as_binary(texts).to_pylist()
    ]
    offsets = sizes_to_offsets(np.array([len(text) for text in padded]))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32).astype(
        np.int64
    )
    char_map = np.bincount(code_points)
    unique_chars = map(chr, np.flatnonzero(char_map).tolist())
    char_map[char_map > 0] = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE for char in unique_chars
    ]
    letters = char_map.take(code_points)

    keep_mask = letters != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    letters = np.append(letters.take(positions), (_SPACE, _SPACE))
    trigrams = (letters[:-2] << _LETTER_BITS | letters[1:-1]) << _LETTER_BITS | letters[
        2:
    ]
    return trigrams, np.diff(np.searchsorted(positions, offsets))


def _weights(counts: np.ndarray, dtype: type) -> np.ndarray:
    return np.rint(4 * np.sqrt(counts, dtype=dtype))


def _bundle_trigram_vectors(
    weights: np.ndarray, trigrams: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return a weighted sum of the trigram vectors for each row of `weights`.

    Vectors are bit-packed, with a set bit representing -1, so binding is XOR and the permutation
    is a rotation by one machine word.
    """
    word_seeds = np.arange(dimensions // 64, dtype=np.uint64) << _LETTER_BITS
    sums = np.zeros((len(weights), dimensions))
    for start in range(0, len(trigrams), 1024):
        chunk = trigrams[start : start + 1024].view(np.uint64)
        chunk_weights = weights[:, start : start + 1024]
        packed_vectors = np.zeros((len(chunk), len(word_seeds)), np.uint64)
        for position in range(3):
            letters = chunk >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1
            packed_vectors ^= np.roll(
                mix64(letters[:, None] | word_seeds), position, axis=1
            )
        sign_bits = np.unpackbits(packed_vectors.view(np.uint8), axis=1).astype(
            weights.dtype
        )
        sums += chunk_weights.sum(axis=1, keepdims=True) - 2 * (
            chunk_weights @ sign_bits
        )
    return sums
