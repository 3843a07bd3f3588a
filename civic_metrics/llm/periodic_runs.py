"""Detect and collapse periodic runs, i.e. word sequences that repeat consecutively within a text."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from civic_metrics.llm.arrays import (
    RaggedArray,
    running_total,
    split_words,
    struct_array,
)
from civic_metrics.llm.frames import extend_struct, text_udf
from civic_metrics.llm.synchronising_sets import MIN_REPEATS, Runs, find_runs
from civic_metrics.operators.columns import compute_once

RESULT_TYPE = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

# Sized so that the window ids for one slice of text fit in the CPU cache.
RUN_SLICE_BYTES = 2**18


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add or replace the `n_words`, `runs` and `collapsed` columns, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of at least `min_words`
    words and at least `min_repeats` times its smallest `period`. `runs` lists all runs, including overlapping and
    nested ones, sorted by `start` and then period; `start` and `length` are measured in words. `collapsed` drops every
    word that falls after the first period of any run and joins the rest with single spaces.

    Null or blank text has no words or runs and collapses to ''. Texts are never truncated, and duplicate rows are
    preserved.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"Runs of fewer than {MIN_REPEATS} periods cannot all be found."
        )
    collapse_udf = text_udf(
        partial(
            _detect_and_collapse_runs, min_words=min_words, min_repeats=min_repeats
        ),
        RESULT_TYPE,
        RUN_SLICE_BYTES,
    )
    with_runs = compute_once(
        docs.select(struct("*").alias("doc")), found=collapse_udf("doc.text")
    )
    return extend_struct(
        with_runs,
        "doc",
        **{name: col("found")[name] for name in ("n_words", "runs", "collapsed")},
    )


def _detect_and_collapse_runs(
    texts: pa.Array, min_words: int, min_repeats: int
) -> pa.Array:
    words, vocabulary = split_words(texts)
    runs = find_runs(words)
    is_long_enough = runs.lengths >= np.maximum(min_words, min_repeats * runs.periods)
    runs = Runs(*(field[is_long_enough] for field in runs))

    offsets = pa.array(
        running_total(np.bincount(runs.rows, minlength=len(texts))), pa.int32()
    )
    run_structs = struct_array(
        start=runs.starts, length=runs.lengths, period=runs.periods
    )
    retained_ids = words.where(_keep_mask(words, runs))
    retained_words = pa.ListArray.from_arrays(
        pa.array(retained_ids.offsets, pa.int32()), vocabulary.take(retained_ids.values)
    )
    collapsed = pc.binary_join(retained_words, pa.scalar(" ", vocabulary.type))
    return struct_array(
        n_words=words.lengths,
        runs=pa.ListArray.from_arrays(offsets, run_structs),
        collapsed=collapsed,
    )


def _keep_mask(words: RaggedArray, runs: Runs) -> np.ndarray:
    starts = words.offsets[runs.rows] + runs.starts
    coverage_deltas = np.zeros(len(words.values) + 1, np.int64)
    np.add.at(coverage_deltas, starts + runs.periods, 1)
    np.add.at(coverage_deltas, starts + runs.lengths, -1)
    return np.cumsum(coverage_deltas[:-1]) == 0
