"""Hierarchical packing of documents into sequences of several context sizes.

Each document is split into full windows of the largest tier, and the remainder goes to the smallest tier that fits it.
Tiers are packed largest first: a sequence takes the longest pieces of its own tier that fit, fills its remaining
capacity from smaller tiers, and splits a piece only if no whole piece fits. Sequences with the same tier and similar
attention cost are then grouped into equal-sized training steps to balance load across devices. Sequences left over
in one shard are combined into steps with those from other shards.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    shiftleft,
    xxhash64,
)

from civic_metrics.llm.arrays import RaggedArray, concat_ranges, running_total
from civic_metrics.llm.frames import deduplicate_by_key
from civic_metrics.llm.ranks import index_within_group
from civic_metrics.llm.tokenizing import BroadcastTokenizer
from civic_metrics.storage import intermediate_tables, materialize

PIECE_SCHEMA = """
    doc_id long, start long, length long, ids binary, doc_tokens long,
    sequence_id long, offset long, window long, step_id long, is_spare boolean
"""

# Sequence and step IDs use this many low bits for the index within the shard, and the high bits for the shard number.
SHARD_SHIFT = 32

# Per-document overhead when sizing shards, so that empty documents are distributed too.
DOCUMENT_BYTES = 64


@dataclass(frozen=True)
class PackingLayout:
    """`tiers` are the context sizes, ascending. A training step has `step_tokens` tokens, in sequences of one tier."""

    tiers: tuple[int, ...] = (512, 1024, 2048, 4096)
    step_tokens: int = 32768

    def __post_init__(self):
        if (
            not self.tiers
            or list(self.tiers) != sorted(set(self.tiers))
            or self.tiers[0] < 1
        ):
            raise ValueError("The tiers must be rising positive sizes.")
        if self.step_tokens < self.tiers[-1]:
            raise ValueError("A step must hold a sequence of the largest tier.")

    def tier_of(self, length: int) -> int:
        return next(tier for tier in self.tiers if length <= tier)


class Piece(NamedTuple):
    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    layout: PackingLayout = PackingLayout(),
    shard_bytes: int = 2**22,
    keep_of_ids: Callable[[str], Column] = col,
) -> DataFrame:
    """Tokenize each full `text`, append `eos_token_id` and pack into sequences. Returns one row per document piece.

    A piece has `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens, `ids` as little-endian
    32-bit integers, and its `offset` in sequence `sequence_id`, which has context size `window` and step `step_id`.
    Documents are hash-partitioned by ID into shards of about `shard_bytes`, which are packed independently, so the
    result does not depend on input partitioning. Every sequence except the last in a shard is completely full. Ties in
    length are broken by ID. A null or empty text yields only `eos_token_id`. Rows with a null ID are dropped, the rest
    are deduplicated by ID, and other columns are ignored.

    Each tier has at most one partial step. With multiple shards, this requires materializing the pieces, so callers
    that only need the packing plan can pass `keep_of_ids` to reduce `ids` to a checksum.
    """
    docs = deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text"))
    total_bytes = (
        docs.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + DOCUMENT_BYTES)
        ).first()[0]
        or 1
    )
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_pack(key: tuple, shard: pa.Table) -> pa.Table:
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        shard = shard.sort_by("doc_id")
        ids = tokenizer.encode(shard["text"].combine_chunks())
        ids = RaggedArray.of_lengths(
            np.insert(ids.values, ids.offsets[1:], eos_token_id).astype("<u4"),
            ids.lengths + 1,
        )
        return _pack_shard(
            shard["doc_id"].to_numpy(), ids, layout, key[0].as_py() << SHARD_SHIFT
        )

    num_shards = ceil(total_bytes / shard_bytes)
    sharded = docs.withColumn("shard", pmod(xxhash64("doc_id"), lit(num_shards)))
    pieces = (
        sharded.groupBy("shard")
        .applyInArrow(tokenize_and_pack, PIECE_SCHEMA)
        .withColumn("ids", keep_of_ids("ids"))
    )
    return (
        _regroup_partial_steps(materialize(pieces, "pieces"), layout, num_shards)
        if num_shards > 1
        else pieces
    ).drop("is_spare")


def plan_sequences(lengths: list[int], layout: PackingLayout) -> list[list[Piece]]:
    """Bin-pack documents with the given `lengths` into sequences. All but the last exactly fill a tier."""
    max_window = layout.tiers[-1]
    sequences, pending = [], []
    for doc_index, length in enumerate(lengths):
        remainder_start = length - length % max_window
        sequences += [
            [Piece(max_window, doc_index, start)]
            for start in range(0, remainder_start, max_window)
        ]
        if remainder_start < length:
            pending.append(Piece(length - remainder_start, doc_index, remainder_start))

    # Sorting by length keeps each tier contiguous, so the longest piece that fits comes from the nearest tier.
    pending.sort()
    while pending:
        sequence = []
        capacity = layout.tier_of(pending[-1].length)
        while capacity and pending:
            num_fitting = bisect_right(pending, (capacity, len(lengths)))
            piece = pending.pop(max(num_fitting - 1, 0))
            if not num_fitting:
                insort(
                    pending,
                    Piece(
                        piece.length - capacity, piece.document, piece.start + capacity
                    ),
                )
                piece = piece._replace(length=capacity)
            sequence.append(piece)
            capacity -= piece.length
        sequences.append(sequence)
    return sequences


def _regroup_partial_steps(
    pieces: DataFrame, layout: PackingLayout, num_shards: int
) -> DataFrame:
    """Regroup sequences from partial steps by tier and cost. Each tier takes its step IDs from an extra virtual shard."""
    leftover_pieces = pieces.where("is_spare")
    window = col("window")
    costs = leftover_pieces.groupBy("sequence_id", "window").agg(
        F.sum(col("length") * col("length")).alias("cost")
    )
    base_id = shiftleft(
        array_position(lit(list(layout.tiers)), window) + num_shards - 1, SHARD_SHIFT
    )
    step_id = base_id + expr(f"index DIV ({layout.step_tokens} DIV window)")
    with intermediate_tables(pieces.sparkSession, "spare-sequences") as save:
        ranked = index_within_group(costs, "window", ["cost", "sequence_id"], save)
        assignments = materialize(
            ranked.select("sequence_id", step_id.alias("step_id")), "spare-sequences"
        )
    return pieces.where("NOT is_spare").unionByName(
        leftover_pieces.drop("step_id").join(assignments, "sequence_id")
    )


def _assign_balanced_steps(
    windows: np.ndarray, costs: np.ndarray, step_tokens: int
) -> np.ndarray:
    """Return each sequence's step index, batching the sequences of each tier in cost order."""
    order = np.lexsort((costs, windows))
    tier_counts = np.unique(windows, return_counts=True)[1]
    ranks = concat_ranges(np.zeros_like(tier_counts), tier_counts)
    steps = np.empty(len(order), np.int64)
    steps[order] = np.cumsum(ranks % (step_tokens // windows[order]) == 0) - 1
    return steps


def _pack_shard(
    doc_ids: np.ndarray, token_ids: RaggedArray, layout: PackingLayout, base_id: int
) -> pa.Table:
    plan = plan_sequences(token_ids.lengths.tolist(), layout)
    lengths, doc_indices, starts = np.array(
        [piece for sequence in plan for piece in sequence]
    ).T
    sequences = RaggedArray.of_lengths(lengths, list(map(len, plan)))
    sequence_indices = sequences.owners
    piece_offsets = running_total(lengths)
    windows = np.array([layout.tier_of(length) for length in sequences.sums(lengths)])
    # Attention does not cross piece boundaries, so a sequence's cost is the sum of its squared piece lengths.
    steps = _assign_balanced_steps(
        windows, sequences.sums(lengths**2), layout.step_tokens
    )
    token_offsets = token_ids.offsets[doc_indices] + starts
    return pa.table(
        {
            "doc_id": doc_ids[doc_indices],
            "start": starts,
            "length": lengths,
            "ids": [
                token_ids.values[start:end].tobytes()
                for start, end in zip(token_offsets, token_offsets + lengths)
            ],
            "doc_tokens": token_ids.lengths[doc_indices],
            "sequence_id": base_id + sequence_indices,
            "offset": piece_offsets[:-1]
            - piece_offsets[sequences.offsets[sequence_indices]],
            "window": windows[sequence_indices],
            "step_id": base_id + steps[sequence_indices],
            "is_spare": (np.bincount(steps)[steps] < layout.step_tokens // windows)[
                sequence_indices
            ],
        }
    )
