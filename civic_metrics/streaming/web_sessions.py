"""Sessionize a stream of site hits by visitor."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from civic_metrics.functions.dates import format_interval
from civic_metrics.plans.campaign.traffic import SESSION_GAP, hits, page_view_count
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.streaming.runs import WindowedStream, append_closed_windows

# Any positive watermark delay keeps a session open for a hit in the next batch that is exactly one session gap later.
ALLOWED_LATENESS = timedelta(minutes=1)


def stream_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    complete_until: datetime | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Group incoming hits into sessions, and write each session after 30 minutes of inactivity.

    Files within a run may be in any order. Open sessions stay in state for the next run, unless
    `complete_until` shows that they have ended. Returns all closed sessions.
    """
    stream = WindowedStream(
        "web_sessions", "events", "ts", hits, _aggregate_sessions, ALLOWED_LATENESS
    )
    return append_closed_windows(
        stream,
        input_dir,
        OutputFolder(spark, output_dir),
        complete_until,
        files_per_batch,
    )


def _aggregate_sessions(events: DataFrame) -> DataFrame:
    session_window = F.session_window("event_time", format_interval(SESSION_GAP))
    return (
        events.groupBy("user_id", session_window)
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("ts").alias("hits"),
            page_view_count().alias("page_views"),
        )
        .where(col("hits") > 0)
        .drop("session_window")
    )
