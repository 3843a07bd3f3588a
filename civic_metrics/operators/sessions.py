"""Sessionisation of web hits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, pmod

from civic_metrics.functions.dates import epoch_micros


def aggregate_activity_buckets(
    hits_df: DataFrame,
    user_col: str,
    timestamp_col: str,
    session_gap: timedelta,
    **measures: Column,
) -> DataFrame:
    """Aggregate `measures` by user, `day` and time bucket of length `session_gap`.

    `starts_session` flags a user's first bucket and any that follows more than `session_gap` of inactivity;
    `is_debut` flags only the first. Hits in a bucket always share a session, so only buckets need sorting.
    This limits skew: even a high-volume crawler contributes only one row per day and bucket to the window.
    """
    gap_micros = session_gap // timedelta(microseconds=1)
    timestamped_df = hits_df.withColumn("_micros", epoch_micros(timestamp_col))
    micros = col("_micros")
    bucket_start = (micros - pmod(micros, lit(gap_micros))).alias("_slot")
    buckets_df = timestamped_df.groupBy(
        user_col, col(timestamp_col).cast("date").alias("day"), bucket_start
    ).agg(
        F.min(micros).alias("_first"),
        F.max(micros).alias("_last"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    idle_micros = col("_first") - lag("_last").over(
        Window.partitionBy(user_col).orderBy("_first")
    )
    return buckets_df.select(
        user_col,
        "day",
        idle_micros.isNull().alias("is_debut"),
        coalesce(idle_micros > gap_micros, lit(True)).alias("starts_session"),
        *measures,
    )
