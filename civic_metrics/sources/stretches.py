"""Split large nested documents at the boundaries between their top-level items.

A block's initial parser state (e.g. inside a comment or quoted string) and nesting depth depend on earlier blocks. Each
block is therefore scanned once per possible initial state, and the small scan results are then chained in block order.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from civic_metrics.storage import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scanner states: CONTENT is the initial state; LOST means the document structure can no longer be tracked.
CONTENT, LOST = 0, -1

_SCANS_SCHEMA = "ARRAY<STRUCT<state: INT, depth: BIGINT, offsets: ARRAY<INT>>>"


def make_scan_result(
    state: int, depth: int = 0, offsets: Mapping[int, int] | None = None
) -> dict:
    """Build a block's scan result: its final `state`, net change in `depth` and candidate split offsets.

    `offsets` maps each depth, relative to the start of the block, to the first item boundary at that depth.
    """
    levels = range(1, min(offsets or [1]) - 1, -1)
    return {
        "state": state,
        "depth": depth,
        "offsets": [(offsets or {}).get(level) for level in levels],
    }


def find_split_offsets(block_scans: Iterable[list[dict]]) -> list[int | None]:
    """Return the offset of a top-level item boundary in each block, given the blocks' per-state scan results.

    The offset is None for a block with no such boundary, and for every block after the scanner reaches `LOST`.
    """
    split_offsets, state, depth = [], CONTENT, 0
    for scans in block_scans:
        scan = scans[state] if state != LOST else make_scan_result(LOST)
        split_offsets.append(
            scan["offsets"][depth] if 0 <= depth < len(scan["offsets"]) else None
        )
        state = scan["state"]
        depth = depth + scan["depth"]
    return split_offsets


def split_at_item_boundaries(
    blocks: DataFrame,
    scan_fn: Callable[..., list[dict]],
    group_columns: Sequence[str],
    *scan_columns: str,
) -> DataFrame:
    """Regroup blocks into item-aligned segments with `group_columns`, `stretch` (segment index), `data` and `is_last`.

    `blocks` must be numbered. `scan_fn` takes a block's data and `scan_columns`, and returns one result per state.
    """
    segment_index = col("stretch")
    split_offset = col("cut")
    is_last = col("place") == col("places")

    def make_part(index: Column, data: Column, ends_document: Column) -> Column:
        return struct(
            index.alias("stretch"), data.alias("data"), ends_document.alias("is_last")
        )

    before = substring("data", 1, split_offset)
    after = substr("data", split_offset + 1)
    split_parts = array(
        make_part(segment_index, before, lit(False)),
        make_part(segment_index + 1, after, is_last),
    )
    parts = when(
        split_offset.isNull(), array(make_part(segment_index, col("data"), is_last))
    ).otherwise(split_parts)
    # Cast to string so the bytes can be concatenated in one step; the cast does not validate UTF-8.
    ordered_data = sort_array(
        collect_list(struct("seq", col("data").cast("string").alias("data")))
    )["data"]
    blocks_with_offsets = blocks.join(
        materialize(_find_segment_boundaries(blocks, scan_fn, scan_columns), "cuts"),
        "seq",
    )
    grouped = blocks_with_offsets.select(*group_columns, "seq", inline(parts)).groupBy(
        *group_columns, "stretch"
    )
    return grouped.agg(
        array_join(ordered_data, "").cast("binary").alias("data"),
        bool_or("is_last").alias("is_last"),
    )


def _find_segment_boundaries(
    blocks: DataFrame, scan_fn: Callable[..., list[dict]], scan_columns: Sequence[str]
) -> DataFrame:
    """Return each block's `seq`, nullable split offset (`cut`) and the index of the segment it starts in (`stretch`)."""
    scans_type = to_arrow_type(DataType.fromDDL(_SCANS_SCHEMA))

    @arrow_udf(_SCANS_SCHEMA)
    def scan_in_every_state(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(scan_fn, *(column.to_pylist() for column in columns))), scans_type
        )

    # Each document's group stays small: it holds only the per-block scan results, not the text.
    def resolve_boundaries(document: pa.Table) -> pa.Table:
        document = document.sort_by("seq")
        split_offsets = pa.array(
            find_split_offsets(document["scans"].to_pylist()), pa.int32()
        )
        has_boundary = split_offsets.is_valid().to_numpy(zero_copy_only=False)
        return pa.table(
            {
                "seq": document["seq"],
                "cut": split_offsets,
                "stretch": has_boundary.cumsum() - has_boundary,
            }
        )

    scanned = blocks.select(
        "uri", "seq", scan_in_every_state("data", *scan_columns).alias("scans")
    )
    return scanned.groupBy("uri").applyInArrow(
        resolve_boundaries, "seq BIGINT, cut INT, stretch BIGINT"
    )
