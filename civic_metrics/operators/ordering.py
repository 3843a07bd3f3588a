"""Deduplication, ranking and change history based on row order within a key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from civic_metrics.functions import ColumnOrName
from civic_metrics.storage import materialize

# Each key's rows are compared within buckets of this many positions.
POSITIONS_PER_BUCKET = 2**20


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName, **aggregates: Column
) -> DataFrame:
    """Return the full row with the lowest `order` per key, with optional `aggregates` over all rows for that key.

    Uses an aggregation instead of a window, so each task shuffles one row per key regardless of skew.
    """
    return _deduplicate_by_key(rows, keys, min_by, order, aggregates)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName, **aggregates: Column
) -> DataFrame:
    """Return the full row with the highest `order` per key. See `keep_first`."""
    return _deduplicate_by_key(rows, keys, max_by, order, aggregates)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order: ColumnOrName,
    aggregates: dict[str, Column],
) -> DataFrame:
    payload = struct(*[name for name in rows.columns if name not in keys])
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_func(payload, order).alias("_row"), *agg_exprs
    )
    return deduplicated_df.select(
        *[name if name in keys else f"_row.{name}" for name in rows.columns],
        *aggregates,
    )


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column], size: int
) -> DataFrame:
    """Return the top `size` rows per group, with a 1-based row number in `place`.

    Spark applies the limit in each task before the shuffle, so no single task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= size)


def build_value_history(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and run of equal values, ordered by the unique integer `position_col`.

    Each run has a 1-based `version`, `from_<position_col>` and `to_<position_col>` (the next run's start, or null for
    the last run). Runs are detected within position buckets and then merged, so no task receives all rows of a hot key.
    """
    value = col("_value")
    from_col = f"from_{position_col}"
    to_col = f"to_{position_col}"
    bucket_keys = [*keys, "_span"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(from_col)
    key_window = Window.partitionBy(*keys).orderBy("_span")
    bucket = floor(col(position_col) / POSITIONS_PER_BUCKET)
    bucketed_df = rows.select(
        *keys,
        bucket.alias("_span"),
        struct(*value_cols).alias("_value"),
        col(position_col).alias(from_col),
    )
    run_starts_df = (
        bucketed_df.withColumn(
            "_opens", ~value.eqNullSafe(lag(value).over(bucket_window))
        )
        .where("_opens")
        .drop("_opens")
    )
    numbered_df = run_starts_df.withColumns(
        {
            "_run": F.row_number().over(bucket_window),
            to_col: lead(from_col).over(bucket_window),
        }
    )
    runs_df = materialize(numbered_df, "runs")

    bucket_stats_df = runs_df.groupBy(*bucket_keys).agg(
        min_by(struct(value, from_col, to_col), from_col).alias("first"),
        max_by(value, from_col).alias("last"),
        count("*").alias("runs"),
    )
    # A bucket's first run is not a new version if it continues the previous bucket's last run.
    is_continuation = col("first._value").eqNullSafe(lag("last").over(key_window))
    flagged_df = bucket_stats_df.withColumn("_continued", is_continuation.cast("int"))
    first_version_start = when(
        col("_continued") == 0, col("first")[from_col]
    ).otherwise(col("first")[to_col])
    later_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_span"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets_df = flagged_df.select(
        *bucket_keys,
        "_continued",
        (F.sum(col("runs") - col("_continued")).over(key_window) - col("runs")).alias(
            "_shift"
        ),
        F.min(first_version_start).over(later_buckets_window).alias("_next"),
    )
    versions_df = runs_df.join(bucket_offsets_df, bucket_keys).where(
        col("_run") > col("_continued")
    )
    version = (col("_run") + col("_shift")).cast("int")
    return versions_df.select(
        *keys,
        version.alias("version"),
        "_value.*",
        from_col,
        coalesce(to_col, "_next").alias(to_col),
    )
