"""Hash-based suffix sorting for one block of suffixes within a task.

Polynomial prefix hashes give the hash of any substring in constant time, so binary search finds the longest common
prefix (LCP) of two suffixes, and hence their order, in logarithmic time. A merge sort uses that comparison, and the
result is verified against the raw bytes, so a hash collision causes a retry but never an incorrect result.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from civic_metrics.llm.arrays import splitmix64, concat_ranges

MAX_ATTEMPTS = 8


def hash_base(attempt: int) -> int:
    """Return an odd base for polynomial hashing modulo 2^64, different for each attempt."""
    return int(splitmix64(np.array([attempt + 1], np.uint64))[0]) | 1


class PrefixHashes:
    """Polynomial hashes of the substrings of `data`."""

    def __init__(self, data: np.ndarray, base: int):
        self.prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.full(len(data), base, np.uint64).cumprod() * data, out=self.prefixes[1:]
        )
        # Multiplying by `shifts[i]` makes the hash of a substring starting at i position-independent.
        self.shifts = np.full(len(data) + 1, pow(base, -1, 2**64), np.uint64)
        self.shifts[0] = 1
        self.shifts.cumprod(out=self.shifts)

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (self.prefixes[starts + lengths] - self.prefixes[starts]) * self.shifts[
            starts
        ]

    def of_all(self, length: int) -> np.ndarray:
        """Return the hashes of all substrings of the given length, indexed by start position."""
        return (self.prefixes[length:] - self.prefixes[:-length]) * self.shifts[
            :-length
        ]

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length for each pair of start positions, capped at `max_lengths`."""
        lcp = max_lengths.copy()
        mismatches = np.flatnonzero(
            self.of(left, max_lengths) != self.of(right, max_lengths)
        )
        left = left[mismatches]
        right = right[mismatches]
        high = max_lengths[mismatches]
        low = np.zeros_like(high)
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high) // 2
            is_match = self.of(left, middle) == self.of(right, middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle)
        lcp[mismatches] = low
        return lcp


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    bucket_sizes: np.ndarray,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts`, truncated to `lengths`, within consecutive buckets of `bucket_sizes`.

    Returns the suffix array, as indices into `starts`, and the LCP array: the length of the prefix each entry shares
    with the previous one, or 0 at the start of a bucket. `bases` are the hash bases to try.
    """
    padded = np.pad(data, (0, lengths.max(initial=0) + 1))
    bucket_positions = concat_ranges(np.zeros_like(bucket_sizes), bucket_sizes)
    successor_indices = np.flatnonzero(bucket_positions)
    for base in bases or map(hash_base, range(MAX_ATTEMPTS)):
        comparator = _SuffixComparator(padded, starts, lengths, base)
        order = _merge_sort(comparator, bucket_positions)
        predecessors = order[successor_indices - 1]
        successors = order[successor_indices]
        lcp = np.zeros(len(order), np.int64)
        lcp[successor_indices] = comparator.shared(predecessors, successors)
        if comparator.verify(predecessors, successors, lcp[successor_indices]):
            return order, lcp
    raise RuntimeError("Substring hashes collided under every base.")


class _SuffixComparator:
    """Vectorised comparison of suffix pairs."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self.data = data
        self.starts = starts
        self.lengths = lengths
        self.hashes = PrefixHashes(data, base)

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lengths = np.minimum(self.lengths[left], self.lengths[right])
        return self.hashes.common_extension(
            self.starts[left], self.starts[right], max_lengths
        )

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.shared(left, right)
        return self._byte(left, lcp) < self._byte(right, lcp)

    def verify(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is in order and has a common prefix of exactly `lcp` bytes."""
        windows = sliding_window_view(self.data, lcp.max(initial=0) + 1)
        is_mismatch = windows[self.starts[left]] != windows[self.starts[right]]
        is_mismatch[np.arange(len(lcp)), lcp] = True
        next_left = self._byte(left, lcp)
        next_right = self._byte(right, lcp)
        return bool(
            np.all(
                (is_mismatch.argmax(axis=1) == lcp)
                & ((next_left < next_right) | (next_left < 0))
            )
        )

    def _byte(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte at the given offset in each suffix, or -1 past its end."""
        return np.where(
            offsets < self.lengths[suffixes],
            self.data[self.starts[suffixes] + offsets],
            np.int16(-1),
        )


def _merge_sort(
    comparator: _SuffixComparator, bucket_positions: np.ndarray
) -> np.ndarray:
    """Sort all buckets at once with a bottom-up merge sort. `bucket_positions` is each suffix's index in its bucket.

    Two runs are merged by binary searching the left run for the insertion point of each element of the right run.
    """
    order = np.arange(len(bucket_positions))
    for level in range(int(bucket_positions.max(initial=0)).bit_length()):
        width = 1 << level
        right_indices = np.flatnonzero(bucket_positions & width)
        right_run_starts = right_indices - bucket_positions[right_indices] % width
        right_suffixes = order[right_indices]
        insertion_points = right_run_starts - width
        for step in [*(1 << power for power in reversed(range(level))), 1]:
            insertion_points += step * ~comparator.precedes(
                right_suffixes, order[insertion_points + step - 1]
            )
        # The running maximum is a no-op unless hashes collide, in which case it keeps the result a valid permutation.
        target_indices = (
            np.maximum.accumulate(insertion_points) + right_indices - right_run_starts
        )
        merged = np.full_like(order, -1)
        merged[target_indices] = right_suffixes
        merged[merged < 0] = np.delete(order, right_indices)
        order = merged
    return order
