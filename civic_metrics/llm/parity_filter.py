"""Candidate pair filter for buckets whose members are similar but mostly below the threshold, such as templated pages.

A set's sketch has one bit per hash bin, holding the parity of that bin's element count (Sandes et al., 2020). The
Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference, so the filter has
no false negatives. It applies to explicit pairs or to whole buckets. Buckets are compared within tasks, in tiles of
bounded size, and only the pairs that pass are emitted as rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from civic_metrics.llm.arrays import RaggedArray, list_lengths, running_total
from civic_metrics.llm.frames import text_udf
from civic_metrics.operators.joins import join_dimension

# Target size of each side of a tile, and the per-member overhead on top of its sketch.
TILE_BYTES, MEMBER_BYTES = 2**19, 256

_PAIR_COLUMNS = ("left", "right", "left_group", "right_group")


def parity_sketches(sets: RaggedArray) -> pa.Array:
    """Build a sketch for each set of 64-bit hashes. Its bit width is a power of two, at least twice the set size."""
    widths = 2 ** np.ceil(np.log2(np.maximum(2 * sets.lengths, 64))).astype(np.int64)
    offsets = running_total(widths)
    set_indices = sets.owners
    bit_positions = offsets[set_indices] + (
        sets.values.view(np.int64) & (widths - 1)[set_indices]
    )
    return RaggedArray(
        np.packbits(np.bincount(bit_positions, minlength=offsets[-1]) & 1), offsets // 8
    ).to_binary()


def filter_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, percent: int
) -> DataFrame:
    """Keep the (`left`, `right`) ID pairs that may meet the similarity threshold.

    `sketches` holds the `size` and `sketch` of each `doc_id`, which are much smaller than the document's text.
    """
    joined = pairs
    sketches = sketches.select("doc_id", "size", "sketch")
    for side in ("left", "right"):
        joined = join_dimension(
            joined, sketches.toDF(side, f"{side}_size", f"{side}_sketch"), [side]
        )
    sizes = col("left_size"), col("right_size")
    distance = greatest(
        text_udf(_hamming_distances, "long")("left_sketch", "right_sketch"),
        F.abs(sizes[0] - sizes[1]),
    )
    return joined.where(_meets_threshold(distance, *sizes, percent)).select(
        pairs.columns
    )


def find_candidate_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return `left`, `right`, their groups and `distance` for pairs within a bucket that may meet the threshold.

    `members` should be materialized, with the columns `band`, `doc_id`, `group`, `size` and `sketch`. Only cross-group
    pairs are returned, and members of a bucket's largest group are never compared with each other.
    """
    group_sizes = members.groupBy("band", "group").agg(
        F.sum(length("sketch") + MEMBER_BYTES).alias("bytes")
    )
    grids = group_sizes.groupBy("band").agg(
        max_by("group", struct("bytes", "group")).alias("largest"),
        ceil((F.sum("bytes") - F.max("bytes")) / TILE_BYTES).alias("rows"),
        ceil(F.sum("bytes") / TILE_BYTES).alias("columns"),
    )
    in_smaller_group = col("group") != col("largest")
    row, column = (pmod(xxhash64("doc_id"), axis) for axis in ("rows", "columns"))

    def make_tile_key(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    row_tiles = transform(
        sequence(lit(0), col("columns") - 1), lambda index: make_tile_key(row, index)
    )
    col_tiles = transform(
        sequence(lit(0), col("rows") - 1), lambda index: make_tile_key(index, column)
    )
    tiled = join_dimension(members, grids.where(col("rows") > 0), ["band"], "inner")
    tiled = tiled.withColumn(
        "tile",
        explode(
            when(in_smaller_group, array_union(row_tiles, col_tiles)).otherwise(
                col_tiles
            )
        ),
    )
    role_flags = [
        in_smaller_group,
        in_smaller_group & (col("tile.row") == row),
        col("tile.column") == column,
    ]
    member = struct("doc_id", "group", "size", "sketch", *role_flags)
    tiles = tiled.groupBy("band", "tile").agg(collect_list(member).alias("members"))
    schema = ", ".join(f"{name} long" for name in (*_PAIR_COLUMNS, "distance"))
    pairs = tiles.drop("band", "tile").mapInArrow(
        partial(_compare_tiles, percent=percent), schema
    )
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.max("distance").alias("distance"))


def _meets_threshold(distance, size, other_size, percent: int):
    """Check whether sets that differ in `distance` elements meet the Jaccard threshold. Accepts columns or arrays."""
    return (100 + percent) * distance <= (100 - percent) * (size + other_size)


def _fold_sketch(sketch: bytes, width: int) -> np.ndarray:
    """XOR-fold a sketch to `width` bytes, which is equivalent to sketching the same set at that width."""
    return np.bitwise_xor.reduce(
        np.frombuffer(sketch, np.uint64).reshape(-1, width // 8)
    )


def _hamming_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    # XOR-folding two concatenated sketches cancels their matching bits.
    pairs = zip(left.to_pylist(), right.to_pylist())
    differences = (_fold_sketch(a + b, min(len(a), len(b))) for a, b in pairs)
    return pa.array(
        [int(np.bitwise_count(bits).sum()) for bits in differences], pa.int64()
    )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fields = [
            field.to_numpy(zero_copy_only=False)
            for field in batch[0].flatten().flatten()
        ]
        split_indices = running_total(list_lengths(batch[0]))[1:-1]
        for tile in zip(*(np.split(field, split_indices) for field in fields)):
            if pairs := list(_compare_sketches(*tile, percent)):
                yield pa.record_batch(
                    list(np.hstack(pairs)), [*_PAIR_COLUMNS, "distance"]
                )


def _compare_sketches(
    ids, groups, sizes, sketches, in_smaller_group, is_left, is_right, percent: int
) -> Iterator[np.ndarray]:
    width = min(map(len, sketches))
    bits = np.stack([_fold_sketch(sketch, width) for sketch in sketches])
    for left in np.flatnonzero(is_left):
        right_indices = np.flatnonzero(
            is_right
            & (groups != groups[left])
            & (~in_smaller_group | (ids > ids[left]))
        )
        distances = np.bitwise_count(bits[right_indices] ^ bits[left]).sum(
            axis=1, dtype=np.int64
        )
        distances = np.maximum(distances, np.abs(sizes[right_indices] - sizes[left]))
        is_candidate = _meets_threshold(
            distances, sizes[right_indices], sizes[left], percent
        )
        if len(candidates := right_indices[is_candidate]):
            yield np.stack(
                np.broadcast_arrays(
                    ids[left],
                    ids[candidates],
                    groups[left],
                    groups[candidates],
                    distances[is_candidate],
                )
            )
