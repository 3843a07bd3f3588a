"""Daily code-hosting metrics, each written once when its day's window closes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    posexplode,
    unix_seconds,
    when,
    window,
)

from civic_metrics.functions.dates import format_interval, iso_day
from civic_metrics.operators.columns import compute_once
from civic_metrics.plans.code_hosting.activity import (
    COUNTED_KINDS,
    DAY_CLOSE_OFFSET,
    filter_counted_records,
    is_commit,
    kind_counts,
)
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.streaming.runs import (
    EVENT_TIME_LEAD,
    WindowedStream,
    append_closed_windows,
)

DAY_SECONDS = 24 * 60 * 60


def stream_activity_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    complete_until: datetime | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count incoming repositories, forks, commits and pull requests, and write each day when its window closes.

    Files within a run may be in any order. At the end of the run, a day closes if a later record or
    `complete_until` has advanced the watermark past its window. Returns all closed days.
    """
    stream = WindowedStream(
        "daily_activity",
        "code_activity",
        "fetched_at",
        _select_dated_records,
        _count_kinds,
    )
    return append_closed_windows(
        stream,
        input_dir,
        OutputFolder(spark, output_dir),
        complete_until,
        files_per_batch,
    )


def stream_contributor_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    complete_until: datetime | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write exact distinct counts of contributors and active repositories for each day when its window closes.

    Days close as in `stream_activity_counts`. Returns all closed days.
    """
    stream = WindowedStream(
        "daily_contributors",
        "code_activity",
        "fetched_at",
        _select_dated_commits,
        _count_distinct_names,
    )
    return append_closed_windows(
        stream,
        input_dir,
        OutputFolder(spark, output_dir),
        complete_until,
        files_per_batch,
    )


def _with_created_on(records: DataFrame) -> DataFrame:
    return compute_once(records, created_on=iso_day("created_at")).dropna(
        subset="created_on"
    )


def _select_dated_records(activity: DataFrame) -> DataFrame:
    return _with_created_on(filter_counted_records(activity))


def _select_dated_commits(activity: DataFrame) -> DataFrame:
    return _with_created_on(activity.where(is_commit()))


def _window_day() -> Column:
    return date_from_unix_date(
        (unix_seconds("window.start") / DAY_SECONDS).cast("int") - EVENT_TIME_LEAD.days
    )


def _window_on_time_records(arrivals: DataFrame) -> DataFrame:
    """Assign each record to its creation day's `window`, dropping those that arrived outside it. Heartbeats are kept.

    The watermark tracks the ingestion time set by the fetcher rather than the record's own timestamp:
    a single future-dated commit would otherwise close every window.
    """
    windowed = arrivals.withColumn(
        "window", window("event_time", format_interval(DAY_CLOSE_OFFSET), "1 day")
    )
    return windowed.where(
        col("created_on").isNull() | (col("created_on") == _window_day())
    )


def _count_kinds(arrivals: DataFrame) -> DataFrame:
    counts = (
        _window_on_time_records(arrivals)
        .groupBy("window")
        .agg(*kind_counts(), count("created_on").alias("records"))
    )
    return counts.where(col("records") > 0).select(
        _window_day().alias("day"), *COUNTED_KINDS
    )


def _count_distinct_names(arrivals: DataFrame) -> DataFrame:
    # Unlike dropDuplicates, an aggregation deduplicates a bot's repeated rows map-side, before the shuffle.
    names = _window_on_time_records(arrivals).select(
        "*", posexplode(array("author_name", "repo")).alias("column", "name")
    )
    distinct_names = names.groupBy("window", "column", "name").agg(
        count("created_on").alias("commits")
    )
    counts = distinct_names.groupBy("window").agg(
        count(when(col("column") == 0, col("name"))).alias("num_contribs"),
        count(when(col("column") == 1, col("name"))).alias("active_repos"),
        F.sum("commits").alias("commits"),
    )
    return counts.where(col("commits") > 0).select(
        _window_day().alias("day"), "num_contribs", "active_repos"
    )
