"""Exact top-k inner-product search with vector-approximation files (VA-files).

The index is a table of pages. Each page stores its exact vectors and a quantized copy with one byte per component,
identifying a cell in the page's grid. A search scans only the cells to compute lower and upper score bounds, then
reads exact vectors until no remaining candidate can reach the k-th result. Candidates are read in descending order
of upper bound, analogous to ascending order of lower bound in a distance search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
)

from civic_metrics.llm.arrays import RaggedArray, concat_ranges
from civic_metrics.llm.frames import deduplicate_by_key
from civic_metrics.operators.ordering import top_n_per_group
from civic_metrics.storage import materialize

NUM_CELLS = 256
PAGE_SCHEMA = "page long, ids array<long>, origin array<long>, step array<long>, cells binary, vectors binary"

# Number of queries whose score bounds for a page are held in memory at once.
SCAN_QUERIES = 256


def fixed_point_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and `vector`, converting each `embedding` component x to floor(scale * x) for exact scoring.

    Drops rows with a null ID, a null vector, or a null or non-finite component, and deduplicates by ID. Other columns
    are ignored.
    """
    components = col("embedding").cast("array<double>")
    valid_df = embeddings.select(col("vec_id").cast("long"), components)
    valid_df = valid_df.where(forall("embedding", lambda x: F.abs(x) < np.inf))
    vector = transform("embedding", lambda x: floor(x * scale))
    return deduplicate_by_key(valid_df, "vec_id", "embedding").select(
        "vec_id", vector.alias("vector")
    )


def build_index(vectors: DataFrame, page_vectors: int = 4096) -> DataFrame:
    """Build and materialize the VA-file for integer `vectors`. Pages follow the input order, avoiding a shuffle."""
    pages = vectors.select("vec_id", "vector").mapInArrow(
        partial(_build_pages, size=page_vectors), PAGE_SCHEMA
    )
    return materialize(pages, "vector-approximations")


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    tile_queries: int = 4096,
    tile_pages: int = 4,
) -> DataFrame:
    """Return the top `k` indexed vectors by inner product for each query, excluding the query's own `vec_id`.

    Output columns are `query_id`, 1-based `rank`, `vec_id` and `score`. Ties go to the smaller ID, and a query with
    fewer than `k` candidates returns them all. Shorter vectors are zero-padded. Scores that could overflow 64 bits
    raise an error. Neither side is broadcast: each task scores about `tile_queries` queries against about
    `tile_pages` pages.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    num_query_buckets = max(1, ceil(queries.count() / tile_queries))
    num_page_buckets = max(1, ceil(index.count() / tile_pages))
    queries = queries.select(
        "vec_id",
        "vector",
        pmod(F.hash("vec_id"), lit(num_query_buckets)).alias("block"),
    )
    queries = queries.withColumn(
        "lane", explode(sequence(lit(0), lit(num_page_buckets - 1)))
    )
    pages = index.withColumn(
        "block", explode(sequence(lit(0), lit(num_query_buckets - 1)))
    )
    pages = pages.withColumn("lane", pmod(F.hash("page"), lit(num_page_buckets)))

    tiles = queries.groupBy("block", "lane").cogroup(pages.groupBy("block", "lane"))
    schema = "query_id long, vec_id long, score long"
    tile_results = tiles.applyInArrow(
        lambda query_table, page_table: _search_tile(query_table, page_table, k), schema
    )
    top_k = top_n_per_group(
        tile_results, ["query_id"], [desc("score"), asc("vec_id")], k
    )
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    rows = RaggedArray.of_lists(vectors)
    matrix = np.zeros((len(vectors), rows.lengths.max(initial=1)), "<i8")
    matrix[rows.owners, concat_ranges(np.zeros_like(rows.lengths), rows.lengths)] = (
        rows.values
    )
    return matrix


def _build_pages(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), size):
            page = batch.slice(start, size)
            ids = page["vec_id"].to_numpy()
            vectors = _to_matrix(page["vector"])
            origin = vectors.min(axis=0)
            step = vectors.max(axis=0) // NUM_CELLS - origin // NUM_CELLS + 1
            cells = ((vectors - origin) // step).astype(np.uint8)
            fields = {"page": ids[0], "ids": ids, "origin": origin, "step": step}
            fields |= {"cells": cells.tobytes(), "vectors": vectors.tobytes()}
            yield pa.record_batch({name: [value] for name, value in fields.items()})


def _search_tile(queries: pa.Table, pages: pa.Table, k: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"].combine_chunks())
    results = [np.empty((0, 2), np.int64)] * len(query_ids)
    for page in pages.to_pylist():
        ids, origin, step = (np.array(page[name]) for name in ("ids", "origin", "step"))
        num_dims = min(len(origin), query_vectors.shape[1])
        cells = np.frombuffer(page["cells"], np.uint8).reshape(len(ids), -1)
        vectors = np.frombuffer(page["vectors"], "<i8").reshape(cells.shape)[
            :, :num_dims
        ]
        cell_mins = (origin + cells * step.astype(float))[:, :num_dims]
        for start in range(0, len(query_ids), SCAN_QUERIES):
            query_batch = query_vectors[start : start + SCAN_QUERIES, :num_dims]
            for i, (query, lower, upper) in enumerate(
                zip(
                    query_batch, *_score_bounds(query_batch, cell_mins, step[:num_dims])
                ),
                start,
            ):
                candidates = _select_candidates(
                    lower, upper, np.flatnonzero(ids != query_ids[i]), k
                )
                results[i] = _refine_top_k(
                    results[i], query, candidates, upper, ids, vectors, k
                )
    matches = np.concatenate([np.empty((0, 2), np.int64), *results])
    match_query_ids = np.repeat(query_ids, [len(result) for result in results])
    return pa.table(
        {"query_id": match_query_ids, "vec_id": matches[:, 0], "score": matches[:, 1]}
    )


def _score_bounds(
    queries: np.ndarray, cell_mins: np.ndarray, step: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's lower and upper score bounds for the cells with lower corners `cell_mins`."""
    queries = queries.astype(float)
    extent = step - 1.0
    magnitude = np.abs(queries) @ (np.abs(cell_mins).max(axis=0) + extent)
    if magnitude.max() >= 2**62:
        raise OverflowError(
            "These vectors are too large for 64-bit scores; choose a smaller scale."
        )
    rounding_error = magnitude * (len(step) + 4) * np.finfo(float).eps
    corner_scores = queries @ cell_mins.T
    lower = corner_scores + (np.minimum(queries, 0) @ extent - rounding_error)[:, None]
    return (
        lower,
        corner_scores + (np.maximum(queries, 0) @ extent + rounding_error)[:, None],
    )


def _select_candidates(
    lower: np.ndarray, upper: np.ndarray, eligible: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of vectors that could be in the top k, sorted by descending upper bound."""
    if len(eligible) > k:
        eligible = eligible[upper[eligible] >= np.partition(lower[eligible], -k)[-k]]
    return eligible[np.argsort(-upper[eligible])]


def _refine_top_k(
    top_k: np.ndarray,
    query: np.ndarray,
    candidates: np.ndarray,
    upper: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> np.ndarray:
    """Update the `top_k` (ID, score) pairs with exact scores, in growing batches, until the k-th result is final."""
    offset = 0
    while offset < len(candidates) and (
        len(top_k) < k or upper[candidates[offset]] >= top_k[-1, 1]
    ):
        indices = candidates[offset : 2 * offset + k]
        top_k = np.concatenate(
            [top_k, np.column_stack([ids[indices], vectors[indices] @ query])]
        )
        top_k = top_k[np.lexsort((top_k[:, 0], -top_k[:, 1]))[:k]]
        offset = offset + len(indices)
    return top_k
