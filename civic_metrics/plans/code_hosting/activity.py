"""Time series of repository, fork, commit, pull request and member counts."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    struct,
    trunc,
    when,
)

from civic_metrics.functions.dates import as_utc, is_on_date, iso_day, timestamp_ntz_lit
from civic_metrics.functions.numbers import median_of_counts
from civic_metrics.operators.columns import compute_once
from civic_metrics.operators.ordering import top_n_per_group
from civic_metrics.operators.timeline import add_snapshot_to_latest_day

# Maps each metric to the record kind it counts. Issues are counted only if they are pull requests.
COUNTED_KINDS = {
    "num_repos": "repo",
    "num_forks": "fork",
    "num_commits": "commit",
    "num_pr": "issue",
}

# Late-arrival cutoff, measured from the start of a day. The nightly fetch ends at 03:30 the next day.
DAY_CLOSE_OFFSET = timedelta(days=1, hours=3, minutes=30)

DAILY_METRICS = (
    "num_members",
    "num_repos",
    "num_forks",
    "num_contribs",
    "num_commits",
    "num_pr",
)
DAILY_SCHEMA = ", ".join(["day DATE", *[f"{name} BIGINT" for name in DAILY_METRICS]])
COMMIT_HISTORY_SCHEMA = "day DATE, num_commits BIGINT, num_contribs BIGINT"


def is_commit() -> Column:
    """Return whether a record is a commit."""
    return col("kind") == "commit"


def filter_counted_records(activity: DataFrame) -> DataFrame:
    """Keep only repository, fork, commit and pull request records."""
    is_counted_kind = col("kind").isin(*COUNTED_KINDS.values())
    return activity.where(
        is_counted_kind & ((col("kind") != "issue") | col("pull_request").isNotNull())
    )


def kind_counts() -> list[Column]:
    """Return one count expression per record kind, for aggregating the output of `filter_counted_records`."""
    return [
        count_if(col("kind") == kind).alias(name)
        for name, kind in COUNTED_KINDS.items()
    ]


def filter_completed_days(records: DataFrame, run_day: date) -> DataFrame:
    """Keep records with a parseable creation date before `run_day`, adding that date as `day`."""
    # ISO strings sort chronologically, so this predicate can be pushed down to the scan to skip row groups.
    before_run_day = records.where(col("created_at") < run_day.isoformat())
    return compute_once(before_run_day, day=iso_day("created_at")).dropna(subset="day")


def created_after_day(day: date) -> Column:
    """Return whether a record's creation date is after `day`."""
    return col("created_at") >= (day + timedelta(days=1)).isoformat()


def created_since(since: datetime) -> Column:
    """Return whether a record was created at or after `since`. Commits match only from the next UTC day onward."""
    since = as_utc(since)
    is_in_range = col("created_at") >= since.isoformat(timespec="seconds")
    return is_in_range & (~is_commit() | created_after_day(since.date()))


def compute_daily_counts(activity: DataFrame, run_day: date) -> DataFrame:
    """Count records by kind and distinct commit authors per completed day. Redeliveries are not deduplicated."""
    author_count = count_distinct(when(is_commit(), col("author_name"))).alias(
        "num_contribs"
    )
    return (
        filter_completed_days(filter_counted_records(activity), run_day)
        .groupBy("day")
        .agg(*kind_counts(), author_count)
    )


def compute_daily_metrics(
    activity: DataFrame, run_day: date, created_filter: Column | None = None
) -> DataFrame:
    """Compute daily counts of records matching `created_filter`, with the run day's member count on the latest day."""
    member_count = activity.where(
        (col("kind") == "member") & is_on_date("fetched_at", run_day)
    ).agg(count("*"))
    daily_counts = compute_daily_counts(
        activity if created_filter is None else activity.where(created_filter), run_day
    )
    return add_snapshot_to_latest_day(
        daily_counts, "num_members", member_count.scalar()
    ).select("day", *DAILY_METRICS)


def commit_history(
    activity: DataFrame, run_day: date, last_run_day: date | None = None
) -> DataFrame:
    """Count distinct commits and authors per completed day.

    With `last_run_day`, return only days that have completed or received a commit since that run. Distinct
    counts are not additive, so each affected day is recomputed from all of its commits.
    """
    commits = filter_completed_days(activity.where(is_commit()), run_day)
    if last_run_day:
        is_new = (col("fetched_at") >= timestamp_ntz_lit(last_run_day)) | (
            col("created_at") >= str(last_run_day)
        )
        # Safe to broadcast: at most one row per day.
        commits = commits.join(
            broadcast(commits.where(is_new).select("day").distinct()),
            "day",
            "left_semi",
        )
    return commits.groupBy("day").agg(
        count_distinct("record_id").alias("num_commits"),
        count_distinct("author_name").alias("num_contribs"),
    )


def compare_histories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `after` with each day's previous commit count and its `outcome`: inserted, updated or unchanged."""
    counts = struct("num_commits", "num_contribs")
    outcome = (
        when(col("previous").isNull(), "inserted")
        .when(col("previous") != counts, "updated")
        .otherwise("unchanged")
    )
    return after.join(
        before.select("day", counts.alias("previous")), "day", "left"
    ).select(
        *after.columns,
        col("previous.num_commits").alias("previous_commits"),
        outcome.alias("outcome"),
    )


def count_commits_by_repository(activity: DataFrame) -> DataFrame:
    """Count commit records per repository."""
    return (
        activity.where(is_commit())
        .dropna(subset="repo")
        .groupBy("repo")
        .agg(count("*").alias("commits"))
    )


def build_leaderboard(activity: DataFrame, run_day: date, size: int = 10) -> DataFrame:
    """Return the top `size` repositories by commit count per completed month. Redeliveries are deduplicated."""

    def count_distinct_for_kind(column: str, kind: str) -> Column:
        # With FILTER, distinct counts on the same column share a single copy of the rows in the shuffle.
        return expr(f"count(DISTINCT {column}) FILTER (WHERE kind = '{kind}')")

    dated_records = filter_completed_days(
        filter_counted_records(activity).where(col("repo").isNotNull()),
        run_day.replace(day=1),
    )
    records = dated_records.withColumn("month", trunc("day", "month"))
    commits = (
        records.where(is_commit())
        .groupBy("month", "repo")
        .agg(count_distinct("record_id").alias("commits"))
    )
    top_repos = top_n_per_group(
        commits, ["month"], [desc("commits"), asc("repo")], size
    )
    # Only the top repositories need the other counts. Safe to broadcast: at most `size` rows per month.
    return (
        records.join(broadcast(top_repos), ["month", "repo"])
        .groupBy("month", "place", "repo", "commits")
        .agg(
            count_distinct_for_kind("author_name", "commit").alias("contributors"),
            count_distinct_for_kind("record_id", "fork").alias("forks"),
            count_distinct_for_kind("record_id", "issue").alias("pull_requests"),
        )
    )


def compute_arrival_lateness(activity: DataFrame, run_day: date) -> DataFrame:
    """Count postdated, on-time and late records per month and kind, based on first arrival time.

    Postdated records arrive before their creation day starts; late records arrive at or after its cutoff.
    Incremental runs and the daily stream never count late records, so their delay in days indicates the
    lookback window a backfill needs.
    """
    by_record = filter_completed_days(
        filter_counted_records(activity), run_day
    ).groupBy("kind", "record_id", "day")
    arrived_at = col("arrived")
    day_start = col("day").cast("timestamp_ntz")
    is_late = arrived_at >= day_start + lit(DAY_CLOSE_OFFSET)
    days_late = when(is_late, datediff(arrived_at.cast("date"), "day")).alias(
        "days_late"
    )
    counts_by_delay = (
        by_record.agg(F.min("fetched_at").alias("arrived"))
        .groupBy(trunc("day", "month").alias("month"), "kind", days_late)
        .agg(
            count_if(arrived_at < day_start).alias("postdated"),
            count_if((arrived_at >= day_start) & ~is_late).alias("on_time"),
            count_if(is_late).alias("late"),
        )
    )
    return counts_by_delay.groupBy("month", "kind").agg(
        *[F.sum(name).alias(name) for name in ("postdated", "on_time", "late")],
        median_of_counts("days_late", "late").alias("median_days_late"),
        F.max("days_late").alias("max_days_late"),
    )
