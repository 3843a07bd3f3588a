"""Approximate distinct counts and frequent items using bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# 2^14 HyperLogLog buckets: at most 16 KiB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14

# For a frequent-items sketch tracking n items, the error as a fraction of rows is below this constant divided by n.
FREQUENCY_ERROR_CONSTANT = 3.5

# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def build_daily_sketches(events_df: DataFrame, entity_col: str) -> DataFrame:
    """Return the exact `events` count and a mergeable HyperLogLog `sketch` of non-null entities per `day`."""
    # Hash the values first because the sketch ignores empty strings, which are valid here.
    entity_hash = when(col(entity_col).isNotNull(), xxhash64(entity_col))
    return events_df.groupBy("day").agg(
        count("*").alias("events"),
        hll_sketch_agg(entity_hash, SKETCH_PRECISION).alias("sketch"),
    )


def estimate_distinct(where: Column | None = None) -> Column:
    """Return an aggregate that estimates distinct entities across `build_daily_sketches` rows matching `where`."""
    sketch = col("sketch") if where is None else when(where, col("sketch"))
    return hll_sketch_estimate(hll_union_agg(sketch))


def estimate_rolling_distinct(
    sketches_df: DataFrame, window_days: Mapping[str, int]
) -> DataFrame:
    """Return `events` and estimated distinct counts over trailing windows for each day from `build_daily_sketches`.

    `window_days` maps output columns to window lengths in calendar days, including the current day.
    """
    day_offset = col("_age")
    exploded_df = sketches_df.withColumn(
        "_age", explode(sequence(lit(0), lit(max(window_days.values()) - 1)))
    )
    estimates = [
        estimate_distinct(where=day_offset < days).alias(name)
        for name, days in window_days.items()
    ]
    return (
        exploded_df.groupBy(date_add("day", day_offset).alias("day"))
        .agg(F.max(when(day_offset == 0, col("events"))).alias("events"), *estimates)
        .where(col("events").isNotNull())
    )


def find_frequent_items(df: DataFrame, min_share: float, tolerance: float) -> DataFrame:
    """Find the non-null values that make up at least `min_share` of each column, in a single scan.

    Returns `dimension` (the column name), `item`, `estimate` and the exact `row_count`. The estimation error is at
    most `tolerance` times the row count. All columns must have the same type.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("The tolerance must be above 0 and below the share.")
    max_items_tracked = lit(math.ceil(FREQUENCY_ERROR_CONSTANT / tolerance))
    # Upper bound on the number of values that can reach `min_share`, plus one for null.
    top_k = lit(math.ceil(1 / (min_share - tolerance)) + 1)

    sketches = [
        call_function("approx_top_k_accumulate", name, max_items_tracked).alias(name)
        for name in df.columns
    ]
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    return (
        df.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("_group")
        .agg(count("*").alias("rows"), *sketches)
        .unpivot("rows", df.columns, "dimension", "sketch")
        .groupBy("dimension")
        .agg(
            F.sum("rows").alias("row_count"),
            call_function("approx_top_k_estimate", merged_sketch, top_k).alias("items"),
        )
        .select("dimension", inline("items").alias("item", "estimate"), "row_count")
        .where(
            col("item").isNotNull() & (col("estimate") >= col("row_count") * min_share)
        )
    )
