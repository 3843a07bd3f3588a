"""Preserve source record order, which determines precedence between a record and its correction."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    monotonically_increasing_id,
    posexplode,
)

from civic_metrics.operators.joins import create_local_df
from civic_metrics.sources.landed_files import LandedFile, make_file_resolver
from civic_metrics.storage import materialize

_SPLIT_SCHEMA = """
    uri STRING, split BIGINT, seq BIGINT, place BIGINT, places BIGINT, file STRING, modified BIGINT, taken_lines BIGINT
"""


def with_file_order(df: DataFrame, files: Sequence[LandedFile]) -> DataFrame:
    """Number rows in the order of `files`. Each `split` of a `uri` must have been read in order by a single task.

    Replaces `split` with `seq` (1-based row number across all files), `place` (row number within the file), `places`
    (the file's row count), `file` (its name), `modified` and `taken_lines`. Rows are materialized once to keep the
    numbering stable. They are not sorted: only one count per split is collected, to compute cumulative offsets.
    """
    materialized_df = materialize(
        df.withColumn("_read", monotonically_increasing_id()), "landed-records"
    )
    counts_df = materialized_df.groupBy("uri", "split").agg(
        F.min("_read").alias("first"), count("*").alias("rows")
    )
    resolve_file = make_file_resolver(files)
    splits = defaultdict(list)
    for split in sorted(counts_df.collect()):
        splits[resolve_file(split.uri)].append(split)

    offsets, seq = [], 1
    for file in files:
        position = 1
        metadata = (
            sum(split.rows for split in splits[file]),
            file.name,
            file.modified,
            file.taken_lines,
        )
        for split in splits[file]:
            offsets.append(
                (
                    split.uri,
                    split.split,
                    seq - split.first,
                    position - split.first,
                    *metadata,
                )
            )
            seq = seq + split.rows
            position = position + split.rows
    joined_df = materialized_df.join(
        create_local_df(df.sparkSession, offsets, _SPLIT_SCHEMA), ["uri", "split"]
    )
    row_numbers = {name: col(name) + col("_read") for name in ("seq", "place")}
    return joined_df.withColumns(row_numbers).drop("_read", "split")


def explode_in_order(
    df: DataFrame, array_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Explode `array_col` into one row per `record`, with a 1-based `seq`.

    `df` must be materialized, and `order_by` must uniquely identify its rows.
    """
    sizes = df.select(*order_by, array_size(array_col).alias("size"))
    offsets = sizes.select(
        *order_by,
        (F.sum("size").over(Window.orderBy(*order_by)) - col("size")).alias("_before"),
    )
    exploded = df.join(offsets, list(order_by)).select(
        "*", posexplode(array_col).alias("_position", "record")
    )
    return exploded.withColumn("seq", col("_before") + col("_position") + 1).drop(
        "_before", "_position"
    )
