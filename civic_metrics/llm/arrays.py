"""NumPy views of Arrow batches, for the work that tasks do on many texts at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**20


class RaggedArray(NamedTuple):
    """Rows of varying length, end to end: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> RaggedArray:
        return cls(values, running_total(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """The bytes of a string or binary array. A null is an empty row."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """The numbers of a list array. A null is an empty row."""
        return cls.of_lengths(
            column.flatten().to_numpy(zero_copy_only=False), list_lengths(column)
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Per row, the total of whole-numbered `amounts`, which line up with the values."""
        return np.diff(running_total(amounts)[self.offsets])

    def where(self, wanted: np.ndarray) -> RaggedArray:
        return RaggedArray.of_lengths(self.values[wanted], self.sums(wanted))

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        return gather_ranges(self.values, starts, self.offsets[rows + 1] - starts)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """The memory of each row as one binary value."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, offsets, data]
        )


def running_total(amounts) -> np.ndarray:
    """Zero, followed by the cumulative sums."""
    totals = np.zeros(len(amounts) + 1, np.int64)
    totals[1:] = amounts
    return np.cumsum(totals, out=totals)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    offsets = running_total(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """One row for each of several ranges of `values`."""
    return RaggedArray.of_lengths(values[concat_ranges(starts, lengths)], lengths)


def list_lengths(column: pa.Array) -> np.ndarray:
    return pc.list_value_length(column).fill_null(0).to_numpy()


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Cut a batch into runs of whole texts of about `size` bytes, so that working memory does not follow the batch."""
    windows = RaggedArray.of_bytes(texts).offsets[:-1] // size
    cuts = np.flatnonzero(np.diff(windows)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    ]


def dictionary_encode_lists(parts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Lists of strings as lists of numbers, and the distinct strings that the numbers stand for."""
    encoded = parts.flatten().dictionary_encode()
    return (
        RaggedArray.of_lengths(encoded.indices.to_numpy(), list_lengths(parts)),
        encoded.dictionary,
    )


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """The words between ASCII white space of each text, as numbers into a vocabulary. A null text has none."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return dictionary_encode_lists(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def code_points(words: pa.Array) -> RaggedArray:
    """The characters of words without spaces. Bytes that are not UTF-8 become replacement characters."""
    data = RaggedArray.of_bytes(words)
    spaced = np.insert(data.values, data.offsets[1:], ord(" ")).tobytes()
    points = np.frombuffer(spaced.decode(errors="replace").encode("utf-32-le"), "<u4")
    is_gap = points == ord(" ")
    return RaggedArray.of_lengths(
        points[~is_gap], np.diff(np.flatnonzero(is_gap), prepend=-1) - 1
    )


def map_characters(points: np.ndarray, function: Callable[[str], int]) -> np.ndarray:
    """`function` of each code point's character, called once per distinct character."""
    table = np.bincount(points)
    present = np.flatnonzero(table)
    table[present] = [function(chr(point)) for point in present]
    return table[points]


def dense_ids(keys: np.ndarray) -> np.ndarray:
    """Number the distinct `keys` from 0, in order of first appearance."""
    return pd.factorize(keys)[0]


def is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Whether each key equals an earlier one."""
    return np.diff(np.maximum.accumulate(dense_ids(keys)), prepend=-1) == 0


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every task."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit keys with the SplitMix64 finaliser."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def struct_array(**fields) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
