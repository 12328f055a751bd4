"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

A sample of the suffixes is ranked first: those whose position, modulo a period, lies in a
difference cover. For any two positions, some offset smaller than the period moves both into the
sample. Two suffixes that match on their first `PERIOD` bytes can therefore be ordered by two ranks,
however long their common prefix is, and the suffix array can be built one bucket at a time.
"""

from collections.abc import Iterator

import numpy as np

from marginflow.llm.arrays import sizes_to_parent_indices, find_runs, sliding_byte_view

# A minimal difference cover: every residue modulo 64 is the difference of two of these.
PERIOD = 64
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
# For each gap, a residue `r` in the cover such that `(r + gap) % PERIOD` is also in the cover.
_COVER_RESIDUE_BY_GAP = np.array(
    [
        DIFFERENCE_COVER[np.isin((DIFFERENCE_COVER + gap) % PERIOD, DIFFERENCE_COVER)][
            0
        ]
        for gap in range(PERIOD)
    ]
)


class SuffixSorter:
    """Sorts selected suffixes of a byte string with only sample ranks and one bucket in memory."""

    def __init__(self, data: np.ndarray, bucket_suffixes: int = 1 << 15) -> None:
        self._bucket_suffixes = bucket_suffixes
        self._leads = sliding_byte_view(data, ">u8")
        self._heads = sliding_byte_view(data, f"S{PERIOD}")
        self._ranks = self._rank_sample(len(data))

    def sorted_buckets(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the start positions in lexicographic suffix order, one bucket at a time."""
        for bucket, tie_sizes in self._buckets_by_head(suffixes):
            yield self._resolve(bucket, tie_sizes)

    def _buckets_by_head(
        self, suffixes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield range-partitioned buckets sorted by `PERIOD`-byte prefix, with tie group sizes."""
        keys = self._leads[suffixes].astype(np.uint64)
        step = max(self._bucket_suffixes // 32, 1)
        splitters = np.unique(np.sort(keys[::step])[32::32])
        bucket_ids = np.searchsorted(splitters, keys).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket_id in range(len(splitters) + 1):
            indices = np.flatnonzero(bucket_ids == bucket_id)
            bucket = suffixes[indices[np.argsort(keys[indices])]]
            prefixes = self._heads[bucket]
            order = np.argsort(prefixes, kind="stable")
            yield bucket[order], find_runs(prefixes[order])[1]

    def _rank_sample(self, length: int) -> np.ndarray:
        """Rank sampled suffixes by prefix doubling. Positions past the end get negative ranks."""
        positions = (
            np.arange(0, length + 2 * PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        count = int(np.searchsorted(positions, length))
        ranks = count - 1 - np.arange(len(positions))
        unresolved, offset = [], 0
        for bucket, tie_sizes in self._buckets_by_head(positions[:count]):
            ranks[_sample_index(bucket)] = offset + np.repeat(
                np.cumsum(tie_sizes) - tie_sizes, tie_sizes
            )
            unresolved.append(
                _sample_index(bucket[np.repeat(tie_sizes > 1, tie_sizes)])
            )
            offset += len(bucket)

        tied = np.concatenate(unresolved)
        step = len(DIFFERENCE_COVER)
        while len(tied):
            shifted = tied + step
            next_ranks = np.where(
                shifted < count, ranks[np.minimum(shifted, count)], count - 1 - shifted
            )
            order = np.argsort((ranks[tied] << 32) + next_ranks)
            tied, next_ranks = tied[order], next_ranks[order]
            old_starts, old_sizes = find_runs(ranks[tied])
            starts, sizes = find_runs(ranks[tied], next_ranks)
            ranks[tied] += np.repeat(starts, sizes) - np.repeat(old_starts, old_sizes)
            tied = tied[np.repeat(sizes > 1, sizes)]
            step = 2 * step
        return ranks

    def _resolve(self, bucket: np.ndarray, tie_sizes: np.ndarray) -> np.ndarray:
        """Break all ties in a bucket with a vectorised quicksort on the sample ranks."""
        indices = np.arange(len(bucket))
        while (tie_sizes > 1).any():
            indices = indices[np.repeat(tie_sizes > 1, tie_sizes)]
            tie_sizes = tie_sizes[tie_sizes > 1]
            suffixes = bucket[indices]
            pivots = np.repeat(
                suffixes[np.cumsum(tie_sizes) - (tie_sizes + 1) // 2], tie_sizes
            )
            partition_ids = 3 * sizes_to_parent_indices(tie_sizes) + self._compare(
                suffixes, pivots
            )
            order = np.argsort(partition_ids, kind="stable")
            bucket[indices], tie_sizes = (
                suffixes[order],
                find_runs(partition_ids[order])[1],
            )
        return bucket

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first `PERIOD` bytes match, returning -1, 0 or 1."""
        shift = (_COVER_RESIDUE_BY_GAP[(right - left) % PERIOD] - left) % PERIOD
        ranks = self._ranks
        return np.sign(
            ranks[_sample_index(left + shift)] - ranks[_sample_index(right + shift)]
        )


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER) + _COVER_INDEX[positions % PERIOD]
    )


def find_repeated_starts(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the `starts` whose `length`-byte substring also occurs at another start.

    Such suffixes are adjacent in the suffix array, so only adjacent entries are compared.
    """
    substrings = sliding_byte_view(data, f"S{length}")
    is_repeated = np.zeros(len(data), bool)
    previous = starts[:0]
    for bucket in SuffixSorter(data).sorted_buckets(starts):
        sorted_starts = np.concatenate((previous, bucket))
        _, sizes = find_runs(substrings[sorted_starts])
        is_repeated[sorted_starts[np.repeat(sizes > 1, sizes)]] = True
        previous = sorted_starts[-1:]
    return is_repeated[starts]
