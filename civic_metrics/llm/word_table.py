"""A compact lookup table from words to token IDs, for use within tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from civic_metrics.llm.arrays import RaggedArray, gather_ranges


class WordTable(NamedTuple):
    """Sorted 64-bit word hashes, each with the offset and length of its slice of `ids`."""

    keys: np.ndarray = np.empty(0, np.uint64)
    starts: np.ndarray = np.empty(0, np.int32)
    lengths: np.ndarray = np.empty(0, np.uint8)
    ids: np.ndarray = np.empty(0, np.uint8)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, RaggedArray]:
        """Return a mask of the `keys` present in the table, and the token IDs for those keys."""
        order = np.argsort(keys)
        positions = np.empty(len(keys), np.int64)
        positions[order] = np.searchsorted(self.keys, keys[order])
        is_known = positions < len(self.keys)
        is_known[is_known] = self.keys[positions[is_known]] == keys[is_known]
        positions = positions[is_known]
        return is_known, gather_ranges(
            self.ids, self.starts[positions], self.lengths[positions]
        )

    def extended(self, keys: np.ndarray, ids: RaggedArray) -> WordTable:
        """Return a new table with the given word hashes and token IDs added."""
        order = np.argsort(keys)
        positions = np.searchsorted(self.keys, keys[order])
        lengths = _downcast(ids.lengths)[order]
        return WordTable(
            np.insert(self.keys, positions, keys[order]),
            np.insert(self.starts, positions, ids.offsets[order] + len(self.ids)),
            np.insert(
                self.lengths.astype(np.result_type(self.lengths, lengths)),
                positions,
                lengths,
            ),
            np.concatenate([self.ids, _downcast(ids.values)]),
        )


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative `values` to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def interleave(
    is_first: np.ndarray, first: RaggedArray, second: RaggedArray
) -> RaggedArray:
    """Interleave rows as 32-bit IDs, taking from `first` where `is_first` is true and from `second` otherwise."""
    values = np.concatenate(
        [first.values.astype(np.int32), second.values.astype(np.int32)]
    )
    row_indices = (
        np.where(
            is_first, np.cumsum(is_first), len(first.lengths) + np.cumsum(~is_first)
        )
        - 1
    )
    return RaggedArray.of_lengths(
        values, np.concatenate([first.lengths, second.lengths])
    ).take(row_indices)
