"""Remove byte ranges from documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, collect_list, size, struct

from civic_metrics.llm.arrays import (
    RaggedArray,
    list_lengths,
    concat_ranges,
    running_total,
    struct_array,
)
from civic_metrics.llm.frames import broadcast_if_small, text_udf
from civic_metrics.storage import materialize

RANGES_TYPE = "array<struct<start: long, end: long>>"


def merge_cut_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted `cuts` array.

    Input rows have `doc_id`, `start` and an exclusive `end`. The result is materialised and ready to join to the
    documents.
    """
    merge_udf = arrow_udf(_merge_ranges, RANGES_TYPE)
    ranges_by_doc = ranges.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("cuts")
    )
    cuts = materialize(ranges_by_doc.withColumn("cuts", merge_udf("cuts")), "cuts")
    return broadcast_if_small(cuts, 32 * (size("cuts") + 1))


def cuts_or_empty() -> Column:
    """Return the joined `cuts` column, replacing null with an empty array."""
    return coalesce("cuts", array().cast(RANGES_TYPE))


def remaining_bytes(text_col: str, cuts: str) -> Column:
    """Return the UTF-8 bytes of `text_col` with the ranges in `cuts` removed. Null text is treated as empty."""
    return text_udf(_apply_cuts, "binary")(text_col, cuts)


def _flatten_ranges(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every range."""
    starts, ends = (field.to_numpy() for field in lists.flatten().flatten())
    return np.repeat(np.arange(len(lists)), list_lengths(lists)), starts, ends


def _merge_ranges(lists: pa.Array) -> pa.Array:
    row_ids, starts, ends = _flatten_ranges(lists)
    # Offset each row into its own interval so that a single sort and running maximum cover the whole batch.
    stride = ends.max(initial=0) + 1
    order = np.argsort(row_ids * stride + starts)
    starts = (row_ids * stride + starts)[order]
    max_ends = np.maximum.accumulate((row_ids * stride + ends)[order])
    is_new_range = starts > np.append(-1, max_ends[:-1])
    merged = struct_array(
        start=starts[is_new_range] % stride,
        end=max_ends[np.roll(is_new_range, -1)] % stride,
    )
    offsets = running_total(np.bincount(row_ids[is_new_range], minlength=len(lists)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), merged)


def _apply_cuts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    text_bytes = RaggedArray.of_bytes(texts)
    row_ids, starts, ends = _flatten_ranges(cuts)
    removed_lengths = RaggedArray.of_lengths(starts, list_lengths(cuts)).sums(
        ends - starts
    )
    retained_bytes = np.delete(
        text_bytes.values,
        concat_ranges(text_bytes.offsets[row_ids] + starts, ends - starts),
    )
    return RaggedArray.of_lengths(
        retained_bytes, text_bytes.lengths - removed_lengths
    ).to_binary()
