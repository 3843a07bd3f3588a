"""Exact substring deduplication with a distributed sparse suffix array.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer: the shorter substring within it
that has the smallest hash. Equal windows have the same anchor at the same offset, and adjacent windows usually share
one. Only suffixes that start at an anchor occurring at least twice in the corpus are sorted. Spark buckets them by
anchor. Each task sorts its buckets forwards and backwards from the anchor, and the two longest common prefix (LCP)
arrays identify exactly which windows are equal.

A skewed anchor that is too frequent for one task is salted into parts. The first occurrence of each window in each part
is carried over to another pass with longer anchors, so the result is exact however often a passage or line is repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from civic_metrics.llm.arrays import RaggedArray, dense_ids, gather_ranges, is_duplicate
from civic_metrics.llm.cuts import cuts_or_empty, merge_cut_ranges, remaining_bytes
from civic_metrics.llm.frames import annotate, map_texts, deduplicate_by_key, steps
from civic_metrics.llm.suffix_sort import PrefixHashes, hash_base, sort_suffixes
from civic_metrics.operators.joins import union_all

# Beyond this length, some strings collide modulo 2^64 for every hash base.
MAX_WINDOW = 512

# Long documents are split into overlapping regions of this many windows to bound task memory.
REGION_WINDOWS = 2**16

# The low bits of an anchor's rank store its position within a slice of regions.
POSITION_BITS = 20

# Number of suffixes a task sorts at once, unless a single bucket is larger.
BLOCK_SUFFIXES = 2**12


@dataclass(frozen=True)
class _PassConfig:
    window: int
    anchor: int
    base: int


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Positions are offsets into a slice's concatenated regions."""

    regions: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchor_starts: np.ndarray
    anchors: np.ndarray


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 100, bucket_limit: int = 2**14
) -> DataFrame:
    """Remove every `min_length`-byte substring that also occurs at a smaller `doc_id` or earlier in the same text.

    Substrings may overlap, never span documents, and are matched against the original input. Adds or replaces two
    columns: `kept`, the remaining UTF-8 bytes (a removal may split a character), and `removed`, the maximal removed
    ranges. Null text is treated as empty. Rows with a null id are dropped, and the rest are deduplicated by id.
    `bucket_limit` is the approximate maximum number of suffixes a task sorts per anchor; it does not affect the result.
    """
    if not 1 <= min_length <= MAX_WINDOW or bucket_limit < 2:
        raise ValueError(
            f"min_length must be from 1 to {MAX_WINDOW}, and bucket_limit at least 2."
        )
    docs = deduplicate_by_key(docs)
    regions = _split_into_regions(docs, min_length)
    duplicate_ranges = []
    with steps(docs.sparkSession, "suffix-array") as save:
        for pass_index, anchor_length in enumerate(
            chain([min_length // 3, min_length * 4 // 5], repeat(min_length))
        ):
            this_pass = _PassConfig(
                min_length, max(anchor_length, 1), hash_base(pass_index)
            )
            candidates = save(_repeated_anchors(regions, this_pass, bucket_limit, save))
            pass_results = save(
                _compare_windows(
                    regions.join(candidates, ["doc_id", "start"]), this_pass
                )
            )
            duplicate_ranges.append(pass_results.where(col("text").isNull()))
            regions = pass_results.where(col("text").isNotNull()).drop("end")
            if regions.isEmpty():
                break
        cut_ranges = merge_cut_ranges(union_all(duplicate_ranges))
    return annotate(
        docs,
        cut_ranges,
        kept=remaining_bytes("doc.text", "cuts"),
        removed=cuts_or_empty(),
    )


def _split_into_regions(docs: DataFrame, window_size: int) -> DataFrame:
    """Split documents into regions (`doc_id`, `start`, binary `text`) so that each window is in exactly one region."""
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary")).where(
        length("text") >= window_size
    )
    starts = sequence(lit(0), length("text") - window_size, lit(REGION_WINDOWS))
    region_text = substring(
        "text", col("start") + 1, lit(REGION_WINDOWS + window_size - 1)
    )
    exploded = texts.withColumn("start", explode(starts))
    return exploded.select(
        "doc_id", col("start").cast("long"), region_text.alias("text")
    )


def _repeated_anchors(
    regions: DataFrame, this_pass: _PassConfig, bucket_limit: int, save
) -> DataFrame:
    """Return each region's anchors that occur more than once in the corpus, with their number of salted parts."""
    schema = "doc_id long, start long, anchor long, uses long"
    anchor_counts = save(
        map_texts(
            regions,
            partial(_count_anchors, this_pass=this_pass),
            schema,
            REGION_WINDOWS,
        )
    )
    totals = (
        anchor_counts.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .where(col("uses") > 1)
    )
    # Both join sides are materialised, so adaptive query execution can split the skewed partition of a frequent anchor.
    repeated = save(
        totals.select("anchor", ceil(col("uses") / bucket_limit).alias("parts"))
    )
    by_region = anchor_counts.join(repeated, "anchor").groupBy("doc_id", "start")
    return by_region.agg(collect_list(struct("anchor", "parts")).alias("wanted"))


def _compare_windows(regions: DataFrame, this_pass: _PassConfig) -> DataFrame:
    """Return ranges of duplicate windows (null `text`) and ranges that need another pass (non-null `text`)."""
    schema = "anchor long, parts long, doc_id long, start long, lead long, text binary"
    fragments = map_texts(
        regions,
        partial(_extract_fragments, this_pass=this_pass),
        schema,
        REGION_WINDOWS,
    )
    fragments = fragments.withColumn("part", pmod(xxhash64("doc_id", "start"), "parts"))
    buckets = fragments.repartition("anchor", "part").sortWithinPartitions(
        "anchor", "part", "doc_id", "start"
    )
    compare = partial(_compare_buckets, this_pass=this_pass)
    return buckets.mapInArrow(compare, "doc_id long, start long, end long, text binary")


def _find_anchor_runs(regions: RaggedArray, this_pass: _PassConfig) -> _AnchorRuns:
    hashes = (
        PrefixHashes(regions.values, this_pass.base)
        .of_all(this_pass.anchor)
        .view(np.int64)
    )
    # Break ties between equal hashes in a window by taking the leftmost position.
    min_ranks = hashes >> POSITION_BITS << POSITION_BITS | np.arange(len(hashes))
    width = 1
    num_candidates = this_pass.window - this_pass.anchor + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
        width = width + step

    window_limits = regions.offsets[1:] - this_pass.window + 1
    is_boundary = np.concatenate([[True], min_ranks[1:] != min_ranks[:-1], [True]])
    is_boundary[regions.offsets[:-1]] = is_boundary[window_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    region_ids = np.searchsorted(regions.offsets, boundaries[:-1], "right") - 1
    in_region = boundaries[:-1] < window_limits[region_ids]
    starts = boundaries[:-1][in_region]
    anchor_starts = min_ranks[starts] & (2**POSITION_BITS - 1)
    return _AnchorRuns(
        region_ids[in_region],
        starts,
        np.diff(boundaries)[in_region],
        anchor_starts,
        hashes[anchor_starts],
    )


def _count_anchors(batch: pa.RecordBatch, this_pass: _PassConfig) -> dict:
    runs = _find_anchor_runs(RaggedArray.of_bytes(batch["text"]), this_pass)
    keys = dense_ids(runs.anchors) * len(batch) + runs.regions
    first_indices = np.flatnonzero(~is_duplicate(keys))
    return {
        "doc_id": batch["doc_id"].take(runs.regions[first_indices]),
        "start": batch["start"].take(runs.regions[first_indices]),
        "anchor": runs.anchors[first_indices],
        "uses": np.bincount(dense_ids(keys)),
    }


def _extract_fragments(batch: pa.RecordBatch, this_pass: _PassConfig) -> dict:
    """Extract the bytes of each run of windows whose anchor is in `wanted`. `lead` is the anchor's offset in them."""
    regions = RaggedArray.of_bytes(batch["text"])
    runs = _find_anchor_runs(regions, this_pass)
    candidate_anchors, part_counts = batch["wanted"].flatten().flatten()
    candidate_indices = pc.index_in(runs.anchors, candidate_anchors)
    is_candidate = candidate_indices.is_valid().to_numpy(zero_copy_only=False)
    runs = _AnchorRuns(*(field[is_candidate] for field in runs))
    return {
        "anchor": runs.anchors,
        "parts": part_counts.take(candidate_indices.drop_null()),
        "doc_id": batch["doc_id"].take(runs.regions),
        "start": batch["start"].to_numpy()[runs.regions]
        + runs.starts
        - regions.offsets[runs.regions],
        "lead": runs.anchor_starts - runs.starts,
        "text": gather_ranges(
            regions.values, runs.starts, runs.windows + this_pass.window - 1
        ).to_binary(),
    }


def _bucket_starts(fragments: pa.RecordBatch) -> np.ndarray:
    anchors = fragments["anchor"].to_numpy()
    parts = fragments["part"].to_numpy()
    return np.flatnonzero(
        np.append(True, (anchors[1:] != anchors[:-1]) | (parts[1:] != parts[:-1]))
    )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted fragments into blocks aligned to bucket boundaries."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        bucket_starts = _bucket_starts(pending)
        block_starts = bucket_starts[
            np.append(True, np.diff(bucket_starts // BLOCK_SUFFIXES) > 0)
        ]
        for start, end in zip(block_starts, block_starts[1:]):
            yield pending[start:end]
        pending = pending[block_starts[-1] :]
    if pending:
        yield pending


def _compare_buckets(
    batches: Iterable[pa.RecordBatch], this_pass: _PassConfig
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_by_bucket(batches):
        fragments = RaggedArray.of_bytes(block["text"])
        bucket_sizes = np.diff(_bucket_starts(block), append=len(block))
        is_repeat = _mark_repeats(
            fragments, block["lead"].to_numpy(), bucket_sizes, this_pass.window
        )
        is_valid_window = (
            np.arange(is_repeat.shape[1])
            <= (fragments.lengths - this_pass.window)[:, None]
        )
        is_unresolved = (
            is_valid_window & ~is_repeat & (block["parts"].to_numpy() > 1)[:, None]
        )
        for mask in (is_repeat, is_unresolved):
            rows, columns = np.nonzero(np.diff(mask, prepend=False, append=False))
            rows = rows[::2]
            local_starts = columns[::2]
            lengths = columns[1::2] - columns[::2] + this_pass.window - 1
            starts = block["start"].to_numpy()[rows] + local_starts
            texts = pa.nulls(len(rows), pa.binary())
            if mask is is_unresolved:
                texts = gather_ranges(
                    fragments.values, fragments.offsets[rows] + local_starts, lengths
                ).to_binary()
            ranges = {
                "doc_id": block["doc_id"].take(rows),
                "start": starts,
                "end": starts + lengths,
                "text": texts,
            }
            yield pa.record_batch(ranges)


def _mark_repeats(
    fragments: RaggedArray,
    anchor_offsets: np.ndarray,
    bucket_sizes: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Return a (fragment, window) mask of the windows that also occur in an earlier fragment of the same bucket.

    Two windows that start `offset` bytes before their anchors are equal if the backward suffixes from the anchors share
    `offset` bytes and the forward suffixes share the rest. Such suffixes are contiguous in a suffix array.
    """
    data = fragments.values
    num_fragments = len(anchor_offsets)
    anchor_starts = fragments.offsets[:-1] + anchor_offsets
    suffix_lengths = fragments.lengths - anchor_offsets
    forward_order, forward_lcp = sort_suffixes(
        data, anchor_starts, suffix_lengths, bucket_sizes
    )
    backward_order, backward_lcp = sort_suffixes(
        data[::-1], len(data) - anchor_starts, anchor_offsets, bucket_sizes
    )
    forward_ranks = np.argsort(forward_order)
    backward_ranks = np.argsort(backward_order)

    is_repeat = np.zeros((num_fragments, anchor_offsets.max() + 1), bool)
    for offset in range(anchor_offsets.max() + 1):
        rows = np.flatnonzero(
            (anchor_offsets >= offset) & (suffix_lengths >= window_size - offset)
        )
        backward_groups = np.cumsum(backward_lcp < offset)[backward_ranks[rows]]
        forward_groups = np.cumsum(forward_lcp < window_size - offset)[
            forward_ranks[rows]
        ]
        is_repeat[rows, anchor_offsets[rows] - offset] = is_duplicate(
            backward_groups * (num_fragments + 1) + forward_groups
        )
    return is_repeat
