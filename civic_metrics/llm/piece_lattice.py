"""Segment words by joining their substrings to the piece table and running Viterbi over each resulting lattice."""

from __future__ import annotations

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    explode,
    expr,
    flatten,
    from_json,
    get,
    least,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    repeat,
    right,
    sequence,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from civic_metrics.llm.piece_table import PieceTable
from civic_metrics.operators.columns import compute_once

UNKNOWN_ID = -1

# The edges for this many characters take about 100 MB, so a task can aggregate them without spilling.
TASK_CHARACTERS = 200_000

# Spark copies the accumulator at every fold step, so long words are folded in short blocks. The result is the same.
LONG_WORD, BLOCK_CHARACTERS = 128, 32

_EDGE_FIELDS = "id long, score double, label long, guard long, low long, high long"
_EDGES_TYPE = f"array<struct<end int, start int, {_EDGE_FIELDS}>>"


def segment_words(words: DataFrame, pieces: PieceTable) -> DataFrame:
    """Add `ids`, the best segmentation of each `word`. Expects materialized, distinct, non-empty words of any length."""
    word_length = length("word")
    edge_table = pieces.edges()
    is_long = word_length > LONG_WORD
    short_word_chars, long_word_chars = words.agg(
        F.sum(when(~is_long, word_length)), F.sum(when(is_long, word_length))
    ).first()
    lattices = _with_edges(
        _repartition_texts(words.where(~is_long), short_word_chars or 0, "word"),
        "word",
        lit(1),
        edge_table,
        pieces,
    )

    def backtrack(best_edges: Column) -> Column:
        return _path_ids(
            _backtrack_path(best_edges, F.size(best_edges) - 1, 0), col("word"), pieces
        )

    ids = aggregate("edges", _initial_states(1), _make_viterbi_step(pieces), backtrack)
    segmented = lattices.select(*words.columns, ids.alias("ids"))
    return (
        segmented.unionByName(
            _segment_in_blocks(
                words.where(is_long), long_word_chars, edge_table, pieces
            )
        )
        if long_word_chars
        else segmented
    )


def _repartition_texts(
    texts: DataFrame, total_chars: int, *partition_cols: str
) -> DataFrame:
    """Repartition the texts up front to avoid shuffling their much larger edge lists."""
    return texts.repartition(total_chars // TASK_CHARACTERS + 1, *partition_cols)


def _unknown_edge(pieces: PieceTable) -> dict:
    default_guard = {"guard": 1, "low": UNKNOWN_ID, "high": len(pieces.ids)}
    return {
        "id": UNKNOWN_ID,
        "score": pieces.unknown_score,
        "label": UNKNOWN_ID,
        **default_guard,
    }


def _with_edges(
    texts: DataFrame,
    text_col: str,
    min_end: Column,
    edge_table: pa.Table,
    pieces: PieceTable,
) -> DataFrame:
    """Add `edges`: the pieces in `text_col` ending at or after position `min_end`, sorted by end, then longest first."""
    # Safe to broadcast: at most one row per vocabulary piece.
    edge_lookup = broadcast(texts.sparkSession.createDataFrame(edge_table))
    end = col("end")
    size = col("size")
    unknown_edge = _unknown_edge(pieces)
    # With an increasing id as the first grouping key, each text's edges reach the sort already in order.
    with_ends = texts.withColumn("number", monotonically_increasing_id())
    with_ends = with_ends.withColumn(
        "end", explode(sequence(min_end, length(text_col)))
    )
    substrings = with_ends.withColumn(
        "size", explode(sequence(least(end, lit(pieces.longest)), lit(1)))
    )
    lattice = substrings.withColumn(
        "piece", substring(text_col, end - size + 1, size)
    ).join(edge_lookup, "piece", "left")
    lattice = lattice.where(col("id").isNotNull() | (size == 1)).fillna(unknown_edge)
    edge = struct(end, (end - size).alias("start"), *unknown_edge)
    return lattice.groupBy("number", *texts.columns).agg(
        sort_array(collect_list(edge)).alias("edges")
    )


def _initial_states(count: int) -> Column:
    """Return `count` initial Viterbi states for the positions before a word's first character."""
    return array_repeat(
        expr(f"struct(0, 0, {UNKNOWN_ID}, 0, {UNKNOWN_ID}, 1, 0, 0)"), count
    ).cast(_EDGES_TYPE)


def _make_viterbi_step(pieces: PieceTable) -> Callable[[Column, Column], Column]:
    """Build the fold step that tracks the last edge of the best path to each position. Edges must be sorted by end."""

    def relax_edge(best_edges: Column, edge: Column) -> Column:
        score = (
            best_edges[edge["start"]]["score"] + edge["score"]
            if pieces.is_unigram
            else edge["score"]
        )
        scored_edge = edge.withField("score", score) if pieces.is_unigram else edge
        is_new_position = F.size(best_edges) == edge["end"]
        is_better = is_new_position | (score > best_edges[edge["end"]]["score"])
        label = best_edges[(edge["end"] - edge["guard"]).cast("int")]["label"]
        is_admissible = (label >= edge["low"]) & (label < edge["high"])
        prefix = when(is_new_position, best_edges).otherwise(
            F.slice(best_edges, 1, edge["end"])
        )
        return when(
            is_better & is_admissible, concat(prefix, array(scored_edge))
        ).otherwise(best_edges)

    return relax_edge


def _backtrack_path(
    best_edges: Column, end_position: Column, lower_bound: int
) -> Column:
    """Return the edges on the best path to `end_position` that end after `lower_bound`."""

    def step(path: Column, position: Column) -> Column:
        return when(
            path[0]["start"] == position, concat(array(best_edges[position]), path)
        ).otherwise(path)

    return aggregate(
        sequence(end_position, lit(lower_bound + 1)),
        array(best_edges[end_position]),
        step,
    )


def _path_ids(path: Column, text: Column, pieces: PieceTable) -> Column:
    """Return the token ids along a path. Out-of-vocabulary characters fall back to the ids of their UTF-8 bytes."""

    def edge_to_ids(edge: Column) -> Column:
        hex_bytes = regexp_extract_all(
            F.hex(substring(text, edge["end"], lit(1))), lit(".."), 0
        )
        fallback_ids = transform(
            hex_bytes, lambda byte: lit(pieces.byte_ids)[conv(byte, 16, 10).cast("int")]
        )
        return when(edge["id"] == UNKNOWN_ID, fallback_ids).otherwise(
            array(edge["id"].cast("int"))
        )

    return flatten(transform(path, edge_to_ids))


def _segment_in_blocks(
    words: DataFrame, total_chars: int, edge_table: pa.Table, pieces: PieceTable
) -> DataFrame:
    """Segment long words by finding edges per block in parallel and collecting them by word as packed integers.

    Positions in a block start at its overlap, the preceding `pieces.longest` characters, since no edge starts earlier.
    """
    overlap = pieces.longest
    id_radix = pieces.processor.get_piece_size() + 1
    keyed_words = words.withColumn("key", md5("word"))
    with_parts = keyed_words.withColumn(
        "parts",
        regexp_extract_all(
            "word", lit(f"(?s).{{1,{max(BLOCK_CHARACTERS, overlap)}}}"), 0
        ),
    )
    block_texts = transform(
        "parts",
        lambda part, i: concat_ws("", right(get("parts", i - 1), lit(overlap)), part),
    )
    blocks = _repartition_texts(
        with_parts.select("key", posexplode(block_texts).alias("block", "text")),
        total_chars,
        "key",
        "block",
    )

    padding = when(col("block") == 0, overlap).otherwise(0)
    codes = transform(
        "edges",
        lambda edge: ((edge["end"] + padding) * id_radix + edge["id"] + 1).cast("int"),
    )
    block = struct(
        "block",
        concat(repeat(lit(" "), padding), "text").alias("text"),
        codes.alias("codes"),
    )
    lattices = _with_edges(
        blocks, "text", overlap - padding + 1, edge_table, pieces
    ).select("key", block.alias("block"))
    blocks_by_word = lattices.groupBy("key").agg(
        sort_array(collect_list("block")).alias("blocks")
    )
    with_best_edges = compute_once(
        blocks_by_word, best=_fold_blocks(col("blocks"), edge_table, id_radix, pieces)
    )
    ids = _backtrack_blocks(col("best"), id_radix, pieces)
    return keyed_words.join(
        with_best_edges.select("key", ids.alias("ids")), "key"
    ).drop("key")


def _edge_decoder(
    edge_table: pa.Table, id_radix: int, pieces: PieceTable
) -> Callable[[Column], Column]:
    """Build a function that decodes packed integers into edge structs."""
    unknown_edge = {**_unknown_edge(pieces), "size": 1}
    rows = [list(unknown_edge.values())] * id_radix
    for row in edge_table.to_pylist():
        rows[row["id"] + 1] = [
            row.get(name, len(row["piece"])) for name in unknown_edge
        ]
    # Use a single JSON literal, which the optimizer constant-folds into an array.
    edge_lookup = from_json(lit(json.dumps(rows)), "array<array<double>>")

    def decode_edge(code: Column, row: Column) -> Column:
        end = (code / id_radix).cast("int")
        *fields, size = [row[i].alias(name) for i, name in enumerate(unknown_edge)]
        return struct(end.alias("end"), (end - size).alias("start"), *fields)

    def decode_edges(codes: Column) -> Column:
        return zip_with(
            codes,
            transform(codes, lambda code: edge_lookup[code % id_radix]),
            decode_edge,
        ).cast(_EDGES_TYPE)

    return decode_edges


def _scan(
    items: Column,
    initial_state: Column,
    step: Callable[[Column, Column], Column],
    output_type: str,
) -> Column:
    """Scan `items` with `step`, which maps a state and an item to the next `state` and an `output`.

    Returns the outputs in reverse order. They are accumulated in chunks to avoid copying all of them at every step.
    """
    chunk_size = ceil(sqrt(F.size(items))).cast("int")
    empty_outputs = array().cast(f"array<{output_type}>")

    def make_accumulator(state: Column, outputs: Column) -> Column:
        return struct(state.alias("state"), outputs.alias("outputs"))

    def scan_item(acc: Column, item: Column) -> Column:
        def prepend_output(result: Column) -> Column:
            return make_accumulator(
                result["state"], concat(array(result["output"]), acc["outputs"])
            )

        return transform(array(step(acc["state"], item)), prepend_output)[0]

    def scan_chunk(acc: Column, chunk_start: Column) -> Column:
        def merge_chunk(chunk_acc: Column) -> Column:
            return make_accumulator(
                chunk_acc["state"], concat(chunk_acc["outputs"], acc["outputs"])
            )

        return aggregate(
            F.slice(items, chunk_start, chunk_size),
            init_accumulator(acc["state"]),
            scan_item,
            merge_chunk,
        )

    def init_accumulator(state: Column) -> Column:
        # The initial accumulator must be nullable wherever a later one might be null.
        return make_accumulator(
            *(when(lit(True), field) for field in (state, empty_outputs))
        )

    return aggregate(
        sequence(lit(1), F.size(items), chunk_size),
        init_accumulator(initial_state),
        scan_chunk,
    )["outputs"]


def _fold_blocks(
    blocks: Column, edge_table: pa.Table, id_radix: int, pieces: PieceTable
) -> Column:
    """Run the Viterbi forward pass, packing the length and id of the best edge to each position into one integer.

    The final states of each block initialize the next. Blocks are returned in reverse order.
    """
    n_states = pieces.longest + 1
    decode_edges = _edge_decoder(edge_table, id_radix, pieces)

    def fold_block(state: Column, block: Column) -> Column:
        def finalize(best_edges: Column) -> Column:
            codes = transform(
                best_edges,
                lambda edge: (edge["end"] - edge["start"]) * id_radix + edge["id"] + 1,
            )
            output = struct(block["text"].alias("text"), codes.alias("codes"))
            return struct(
                F.slice(best_edges, -n_states, n_states).alias("state"),
                output.alias("output"),
            )

        return aggregate(
            decode_edges(block["codes"]), state, _make_viterbi_step(pieces), finalize
        )

    return _scan(
        blocks,
        _initial_states(n_states),
        fold_block,
        "struct<text string, codes array<long>>",
    )


def _backtrack_blocks(blocks: Column, id_radix: int, pieces: PieceTable) -> Column:
    """Return the best path's token ids. Its first edge in each block determines where to resume in the preceding one."""

    def decode_edge(code: Column, end: Column) -> Column:
        start = end - (code / id_radix).cast("int")
        return struct(
            end.alias("end"), start.alias("start"), (code % id_radix - 1).alias("id")
        )

    def backtrack_block(consumed_chars: Column, block: Column) -> Column:
        def finalize(path: Column) -> Column:
            ids = _path_ids(path, block["text"], pieces)
            return struct(
                (pieces.longest - path[0]["start"]).alias("state"), ids.alias("output")
            )

        best_edges = array(transform(block["codes"], decode_edge))
        path = transform(
            best_edges,
            lambda edges: _backtrack_path(
                edges, F.size(edges) - 1 - consumed_chars, pieces.longest
            ),
        )
        return transform(path, finalize)[0]

    return flatten(_scan(blocks, lit(0), backtrack_block, "array<int>"))
