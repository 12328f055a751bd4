"""Vectorized tokenization and word shingling, without allocating a Python object per word.

Texts are UTF-8 bytes. Only A-Z is lower-cased and only ASCII characters separate words, so the
result is the same in every engine and locale.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marginflow.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    map_slices,
    flatten_bytes,
    sizes_to_parent_indices,
    concat_ranges,
    find_runs,
    mix64,
    sliding_byte_view,
)

# Word separator sets: whitespace, and all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where word `i` is `data[starts[i]:ends[i]]`.

    Text `t` contains the words from `bounds[t]` up to `bounds[t + 1]` (exclusive). In `data`,
    every separator is replaced with a space.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split each text into lower-cased words. Null texts produce no words."""
        raw_bytes, text_offsets = flatten_bytes(texts)
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        normalized = (
            np.insert(raw_bytes, text_offsets, _SPACE)
            .tobytes()
            .translate(translation_table)
        )
        data = np.frombuffer(normalized, np.uint8)
        in_word = data != _SPACE
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2].copy()
        bounds = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
        return cls(data, starts, ends, bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        uint64_view = sliding_byte_view(self.data, "<u8")
        lengths = self.ends - self.starts

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_chunks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        num_tail_chunks = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, num_tail_chunks)
        chunk_offsets = 8 * concat_ranges(
            np.ones_like(num_tail_chunks), num_tail_chunks
        )
        tail_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(num_tail_chunks)[:-1]
        )
        return hashes

    def stem_hashes(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return prefix hashes of words longer than `prefix_length` bytes (max 8), and counts per text."""
        long_indices = np.flatnonzero(self.ends - self.starts > prefix_length)
        prefixes = (
            sliding_byte_view(self.data, "<u8")[self.starts[long_indices]]
            & _LOW_BYTE_MASKS[prefix_length]
        )
        return mix64(prefixes), np.diff(np.searchsorted(long_indices, self.bounds))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles in order, and the shingle count per text.

        A text with at least one word but fewer than `width` produces one shingle of all its words.
        """
        word_counts = self.counts
        pad_positions = np.repeat(self.bounds[1:], width - 1)
        padded_hashes = np.insert(self.hashes(), pad_positions, 0)
        rolling_hashes = padded_hashes[: max(len(padded_hashes) - width + 1, 0)].copy()
        for offset in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        text_starts = self.bounds[:-1] + (width - 1) * np.arange(len(word_counts))
        return (
            mix64(rolling_hashes[concat_ranges(text_starts, shingle_counts)]),
            shingle_counts,
        )


def distinct_per_text(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's hashes, returning them with the distinct count per text."""
    hashes = hashes.copy()
    offsets = sizes_to_offsets(sizes).tolist()
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    run_starts, _ = find_runs(hashes, sizes_to_parent_indices(sizes))
    return hashes[run_starts], np.diff(np.searchsorted(run_starts, offsets))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column, separators: bytes = WHITE_SPACE) -> Column:
    """Count the words in a text column, returning 0 for null."""

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda batch: pa.array(Words.split(batch, separators).counts), texts
        )

    return count_words(text)
