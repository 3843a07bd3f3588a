"""Code-hosting queries over a directory of raw tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from civic_metrics.defaults import RUN_DAY, new_output_dir
from civic_metrics.functions.dates import is_in_time_range
from civic_metrics.operators.joins import union_all
from civic_metrics.operators.timeline import build_retention_cohorts
from civic_metrics.plans.code_hosting import activity, contributors, jobs
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.tables import read_table

SINCE = datetime(2021, 1, 11, 12)
MONTHLY_RUN_DAYS = (date(2022, 5, 1), date(2022, 6, 1), RUN_DAY)
FIRST_QUARTER = date(2022, 1, 1)
SECOND_QUARTER = date(2022, 4, 1)


def code_hosting_daily_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return the full daily history."""
    return jobs.publish_code_hosting_daily(
        spark, input_dir, new_output_dir(spark), RUN_DAY
    )


def code_hosting_since_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write and return the daily metrics from the `SINCE` timestamp onward."""
    return jobs.publish_code_hosting_daily(
        spark, input_dir, new_output_dir(spark), RUN_DAY, since=SINCE
    )


def code_hosting_incremental_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and return the daily history through consecutive monthly incremental runs.

    The output directory is new, so an empty history only means that no days have been written yet.
    """
    history = OutputFolder(spark, new_output_dir(spark)).table(
        jobs.DAILY_TABLE, activity.DAILY_SCHEMA
    )
    records = read_table(spark, input_dir, "code_activity")
    for run_day in MONTHLY_RUN_DAYS:
        jobs.append_completed_days(records, history, run_day, may_start=True)
    return history.read()


def code_hosting_backfill_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the commit history as of `FIRST_QUARTER`, backfill it and return it with each day's merge outcome."""
    output_dir = new_output_dir(spark)
    initial = jobs.merge_commit_history(
        spark, input_dir, output_dir, FIRST_QUARTER, fetched_before=FIRST_QUARTER
    )
    merged = jobs.merge_commit_history(
        spark, input_dir, output_dir, RUN_DAY, last_run_day=FIRST_QUARTER
    )
    return activity.compare_histories(initial, merged)


def snapshot_publish_recovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the commit counts per repository visible to readers after each of three quarterly runs.

    To exercise failure recovery, the second run stages its rows without replacing the table.
    """
    records = read_table(spark, input_dir, "code_activity")
    first_counts, second_counts, third_counts = (
        activity.count_commits_by_repository(
            records.where(is_in_time_range("fetched_at", None, cutoff))
        )
        for cutoff in (FIRST_QUARTER, SECOND_QUARTER, None)
    )
    table = OutputFolder(spark, new_output_dir(spark)).table(
        "repository_commits", first_counts.schema
    )
    snapshots = []
    for write, counts in (
        (table.replace, first_counts),
        (table.stage, second_counts),
        (table.replace, third_counts),
    ):
        write(counts)
        snapshots.append(
            table.read().select(lit(len(snapshots) + 1).alias("attempt"), "*")
        )
    return union_all(snapshots)


def repository_leaderboard(
    spark: SparkSession, input_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the top ten repositories by commit count per completed month."""
    return activity.build_leaderboard(
        read_table(spark, input_dir, "code_activity"), run_day
    )


def contributor_first_last_seen(
    spark: SparkSession, input_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Count first-seen and last-seen contributors per day, with a running total of contributors."""
    commits = contributors.get_authored_commits(
        read_table(spark, input_dir, "code_activity"), run_day
    )
    return contributors.compute_contributor_turnover(commits)


def contributor_retention_cohorts(
    spark: SparkSession, input_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Count how many of each month's new contributors commit again in later months."""
    commits = contributors.get_authored_commits(
        read_table(spark, input_dir, "code_activity"), run_day
    )
    return build_retention_cohorts(commits, "author_name")


def contributor_alias_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve author aliases to people using shared email addresses."""
    return contributors.resolve_author_aliases(
        read_table(spark, input_dir, "code_activity")
    )


def approx_contributors_by_period(
    spark: SparkSession, input_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Estimate distinct contributors per day, month, year and overall from stored daily sketches."""
    sketches = jobs.publish_contributor_sketches(
        spark, input_dir, new_output_dir(spark), run_day
    )
    return contributors.estimate_contributors_by_period(sketches)


def approx_dominant_committers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the authors and repositories that dominate the commit counts, using bounded memory."""
    return contributors.find_dominant_committers(
        read_table(spark, input_dir, "code_activity")
    )


def contributor_people_by_month(
    spark: SparkSession, input_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Count monthly contributors by author name and, after alias resolution, by person."""
    records = read_table(spark, input_dir, "code_activity")
    commits = contributors.get_authored_commits(records, run_day)
    return contributors.count_people_by_month(
        commits, contributors.resolve_author_aliases(records)
    )


def repository_bus_factor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the bus factor of each repository."""
    return contributors.compute_bus_factors(
        read_table(spark, input_dir, "code_activity")
    )


def code_hosting_arrival_lateness(
    spark: SparkSession, input_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Report how many records miss their day's nightly cutoff and how late they arrive."""
    return activity.compute_arrival_lateness(
        read_table(spark, input_dir, "code_activity"), run_day
    )
