"""Word shingles and their SuperMinHash signatures (Ertl, 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civic_metrics.llm.arrays import (
    RaggedArray,
    hash_strings,
    splitmix64,
    concat_ranges,
    split_words,
)

# Must be prime so that any stride visits each slot exactly once.
NUM_SLOTS = 193

# A signature value stores a rank in its top byte and a random fraction in the remaining bits.
FRACTION_BITS = 56
EMPTY_SLOT = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, size: int) -> RaggedArray:
    """Return the sorted 64-bit hashes of each text's distinct `size`-word shingles, after ASCII lowercasing.

    A text with fewer than `size` words yields a single shingle, and a text with no words yields none.
    """
    words, vocabulary = split_words(pc.ascii_lower(texts))
    # Zero-pad every text so that short texts still fill a complete shingle.
    word_hashes = np.insert(
        hash_strings(vocabulary)[words.values],
        np.repeat(words.offsets[1:], size - 1),
        0,
    )
    shingle_counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    starts = concat_ranges(
        words.offsets[:-1] + np.arange(len(texts)) * (size - 1), shingle_counts
    )
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        shingle_hashes = splitmix64(shingle_hashes + word_hashes[starts + offset])

    shingles = RaggedArray.of_lengths(shingle_hashes, shingle_counts)
    for row in shingles.rows():
        row.sort()
    is_first_occurrence = shingle_hashes != np.roll(shingle_hashes, 1)
    is_first_occurrence[shingles.offsets[:-1][shingle_counts > 0]] = True
    return shingles.where(is_first_occurrence)


def compute_signatures(sets: RaggedArray) -> np.ndarray:
    """Compute a signature of `NUM_SLOTS` values for each set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.

    Each element visits the slots in its own order and generates j plus a random fraction for its j-th slot; each slot
    keeps the minimum. An element that is the minimum in one slot is thus unlikely to be so in another, which gives lower
    variance than independent hashes. Values increase with j, so a set terminates early once all its slots are filled.
    The order is a random start and stride, which is a pairwise uniform permutation and needs no per-element table.
    """
    signatures = np.full((len(sets.lengths), NUM_SLOTS), EMPTY_SLOT, np.uint64)
    elements, set_ids = sets.values, sets.owners
    slots = (elements % np.uint64(NUM_SLOTS)).astype(np.int64)
    strides = ((elements >> np.uint64(32)) % np.uint64(NUM_SLOTS - 1)).astype(
        np.int64
    ) + 1
    for rank in range(NUM_SLOTS):
        if not len(elements):
            break
        fractions = splitmix64(elements + np.uint64(rank)) >> np.uint64(
            64 - FRACTION_BITS
        )
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * NUM_SLOTS + slots,
            fractions | np.uint64(rank << FRACTION_BITS),
        )
        active_indices = np.flatnonzero((signatures.max(axis=1) == EMPTY_SLOT)[set_ids])
        elements = elements[active_indices]
        set_ids = set_ids[active_indices]
        strides = strides[active_indices]
        slots = (slots[active_indices] + strides) % NUM_SLOTS
    return signatures


def rows_per_band(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band size with a false negative rate at `similarity` within `max_miss_rate`, else 1."""
    valid_sizes = [
        rows
        for rows in range(1, NUM_SLOTS + 1)
        if (1 - similarity**rows) ** (NUM_SLOTS // rows) <= max_miss_rate
    ]
    return max(valid_sizes, default=1)


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Return each signature's LSH keys, hashing every band of `band_size` slots together with its band index."""
    num_bands = NUM_SLOTS // band_size
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(band_size):
        keys = splitmix64(keys + signatures[:, row * num_bands : (row + 1) * num_bands])
    return keys.view(np.int64)
