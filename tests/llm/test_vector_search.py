import math
import random

import numpy as np
import pytest

from civic_metrics.llm.queries import nearest_vectors
from civic_metrics.llm.vector_search import (
    _score_bounds,
    _select_candidates,
    build_index,
    fixed_point_vectors,
    search,
)
from tests.llm.support import read_table_rows, with_extra_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, is_query, k: int) -> list[tuple]:
    valid_vectors = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for query_id in sorted(filter(is_query, valid_vectors)):
        candidates = [
            (-sum(x * y for x, y in zip(valid_vectors[query_id], vector)), vec_id)
            for vec_id, vector in valid_vectors.items()
        ]
        top_k = sorted(pair for pair in candidates if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def search_all(spark, rows, k: int) -> list:
    vectors = fixed_point_vectors(
        with_extra_columns(
            spark.createDataFrame(rows, SCHEMA), "vector", "score", "block"
        )
    )
    return sorted(
        search(
            build_index(vectors, page_vectors=16),
            vectors,
            k,
            tile_queries=50,
            tile_pages=3,
        ).collect()
    )


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]
    result = nearest_vectors(spark, sample_dir)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert sorted(result.collect()) == brute_force_top_k(
        rows, lambda vec_id: vec_id % 100 == 0, 10
    )


def test_ties_duplicates_and_edge_case_vectors_across_tiles(spark):
    rng = random.Random(0)
    vectors = [
        [rng.choice([-1.0, 0.0, 0.3, 1.0]) for _ in range(3)] for _ in range(120)
    ] + [[1.0, 1.0, 1.0]] * 60
    vectors += [
        None,
        [],
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [-math.inf],
        [2.0],
        [0.5] * 300,
        [-1e-9] * 3,
    ]
    vectors += [[5e5 + i / 1024, -5e5] for i in range(20)]
    rows = [*enumerate(vectors, -5), (0, vectors[5]), (None, [1.0])]
    assert search_all(spark, rows, 4) == brute_force_top_k(rows, lambda _: True, 4)


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0])], [(1, [1.0]), (2, [-1.0]), (3, None)]]
)
def test_fewer_than_k_candidates(spark, rows):
    assert search_all(spark, rows, 10) == brute_force_top_k(rows, lambda _: True, 10)


def test_quantized_score_bounds_hold_and_prune_most_vectors():
    vectors = np.random.default_rng(0).integers(-500, 500, (4000, 32))
    step = np.full(32, 4)
    (lower,), (upper,) = _score_bounds(
        vectors[:1], (vectors // step * step).astype(float), step
    )
    assert np.all((lower <= vectors @ vectors[0]) & (vectors @ vectors[0] <= upper))
    assert 10 <= len(_select_candidates(lower, upper, np.arange(4000), 10)) < 40
