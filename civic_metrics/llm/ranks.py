"""Distributed row numbering for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from civic_metrics.llm.frames import SaveFn


def index_within_group(
    df: DataFrame, key_col: str, order_cols: Sequence[str], save: SaveFn
) -> DataFrame:
    """Add `index` (zero-based row number by `order_cols`) and `width` (row count) per non-null `key_col` group.

    Rows are range-partitioned, sorted and materialized, so a large group can span partitions. The running total only
    processes one count per partition and key. Sampling the range bounds rereads `df`, so it should be cheap to compute.
    """
    sorted_df = df.repartitionByRange(key_col, *order_cols).sortWithinPartitions(
        key_col, *order_cols
    )
    materialized_df = save(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_read": monotonically_increasing_id()}
        )
    )
    partition_counts = materialized_df.groupBy(key_col, "_range").agg(
        F.min("_read").alias("_first"), count("*").alias("_rows")
    )
    group_window = Window.partitionBy(key_col)
    offset = (
        F.sum("_rows").over(group_window.orderBy("_range"))
        - col("_rows")
        - col("_first")
    )
    partition_offsets = partition_counts.select(
        key_col,
        "_range",
        offset.alias("_shift"),
        F.sum("_rows").over(group_window).alias("width"),
    )
    index = (col("_read") + col("_shift")).alias("index")
    return materialized_df.join(save(partition_offsets), [key_col, "_range"]).select(
        *df.columns, index, "width"
    )
