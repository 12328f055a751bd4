"""Parity sketches of shingle sets, with the bounds needed for an exact similarity join.

A sketch is a row of 32-bit blocks, and each shingle flips one bit of one block. Shingles common to
two sets cancel out, so the Hamming distance between two sketches is at most the size of the sets'
symmetric difference. Similar sets differ in fewer shingles than their sketches have blocks, so by
the pigeonhole principle some blocks contain exactly the same shingles in both sets.

Sets are sketched per size band. Band `b` contains the sizes with bit length `b`, and each pair is
compared in the band of its larger set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from marginflow.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    find_runs,
    mix64,
)
from marginflow.llm.words import WHITE_SPACE, Words, distinct_per_text


@dataclass(frozen=True)
class BandKeys:
    """Sketch join keys for a batch of texts, with one band per text.

    Text `rows[i]` has `counts[i]` keys, and shares at least `needed[i]` of them with every
    similar text it is compared with in `bands[i]`.
    """

    rows: np.ndarray
    bands: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    needed: np.ndarray


@dataclass(frozen=True)
class Sketcher:
    """Builds parity sketches for a given shingle width and minimum Jaccard similarity."""

    shingle_words: int
    threshold: Fraction

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and the set sizes."""
        return distinct_per_text(
            *Words.split(texts, WHITE_SPACE).shingles(self.shingle_words)
        )

    def exact_set(self, text: bytes) -> set[bytes]:
        """Return a text's unhashed shingles for exact verification."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def are_similar(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether two sets meet the Jaccard threshold, using integer arithmetic."""
        total_size = len(left) + len(right)
        return total_size - 2 * len(left & right) <= self.max_difference(total_size)

    def max_difference(self, total_size: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum symmetric difference of two similar sets with this combined size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def bits(self, hashes: np.ndarray, sizes: np.ndarray, band: int) -> np.ndarray:
        """Build the sketches for one band, with one row of blocks per set."""
        num_blocks = self._block_count(np.int64(band))
        sketches = np.zeros(len(sizes) * num_blocks, np.uint32)
        block_indices = sizes_to_parent_indices(sizes) * num_blocks + _hash_to_block(
            hashes, num_blocks
        )
        np.bitwise_xor.at(
            sketches, block_indices, np.uint32(1) << (hashes & 31).astype(np.uint32)
        )
        return sketches.reshape(len(sizes), num_blocks)

    def within_reach(
        self, sketches: np.ndarray, sizes: np.ndarray, row: int, candidates: np.ndarray
    ) -> list[int]:
        """Return the candidate rows whose Hamming distance from `row` still allows a match."""
        distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(axis=1)
        return candidates[
            distances <= self.max_difference(sizes[candidates] + sizes[row])
        ].tolist()

    def band_keys(self, hashes: np.ndarray, sizes: np.ndarray) -> Iterator[BandKeys]:
        """Yield join keys for each set's own band, then each higher band that may hold a match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_sizes = sizes * denominator // numerator
        rows = np.flatnonzero(sizes)
        bands = size_to_band(sizes[rows])
        offsets = sizes_to_offsets(sizes)
        while len(rows):
            max_sizes_in_band = np.minimum(max_match_sizes[rows], (1 << bands) - 1)
            max_diffs = self.max_difference(sizes[rows] + max_sizes_in_band)
            row_hashes = hashes[concat_ranges(offsets[rows], sizes[rows])]
            keys, counts = self._keys(row_hashes, sizes[rows], bands, max_diffs)
            yield BandKeys(rows, bands, keys, counts, np.maximum(counts - max_diffs, 1))
            has_next_band = bands < size_to_band(max_match_sizes[rows])
            rows = rows[has_next_band]
            bands = bands[has_next_band] + 1

    def _keys(
        self,
        hashes: np.ndarray,
        sizes: np.ndarray,
        bands: np.ndarray,
        max_diffs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute one join key per non-empty block by XORing its full shingle hashes.

        Equal blocks get equal keys, and unlike the 32-bit blocks, the keys rarely collide. Sets
        so sparse that they might match only on empty blocks share an extra sentinel key.
        """
        set_indices = sizes_to_parent_indices(sizes)
        block_starts, _ = find_runs(
            set_indices,
            _hash_to_block(hashes, np.repeat(self._block_count(bands), sizes)),
        )
        counts = np.bincount(set_indices[block_starts], minlength=len(sizes))
        is_sparse = counts <= max_diffs
        keys = np.insert(
            np.bitwise_xor.reduceat(hashes, block_starts),
            sizes_to_offsets(counts)[1:][is_sparse],
            0,
        )
        counts += is_sparse
        return keys ^ np.repeat(mix64(bands.astype(np.uint64)), counts), counts

    def _block_count(self, bands: np.ndarray) -> np.ndarray:
        """Allow over 1.5x as many blocks as can differ, so a join can skip the most frequent."""
        return self.max_difference(2 << bands) * 3 // 2 + 16


def size_to_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band (bit length) of each set size."""
    return np.frexp(sizes)[1].astype(np.int64)


def _hash_to_block(hashes: np.ndarray, num_blocks: np.ndarray) -> np.ndarray:
    """Map hashes to blocks monotonically, so a block's shingles are contiguous in a sorted set."""
    return (hashes >> 32).view(np.int64) * num_blocks >> 32
