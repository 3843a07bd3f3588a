"""Forum, chat and cross-platform queries over a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from civic_metrics.defaults import RUN_DAY, new_output_dir
from civic_metrics.operators.timeline import build_retention_cohorts
from civic_metrics.plans.community import chat, forum, jobs, overview, refresh
from civic_metrics.sources.tables import read_table

NEW_YEAR = date(RUN_DAY.year, 1, 1)


def forum_daily_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return the daily forum metrics."""
    return jobs.publish_forum_daily(spark, input_dir, new_output_dir(spark))


def chat_daily_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return the daily chat metrics."""
    return jobs.publish_chat_daily(spark, input_dir, new_output_dir(spark), RUN_DAY)


def forum_posts_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge posts fetched in prior years, then those fetched this year, and return the resulting table."""
    output_dir = new_output_dir(spark)
    jobs.merge_forum_posts(spark, input_dir, output_dir, fetched_before=NEW_YEAR)
    return jobs.merge_forum_posts(spark, input_dir, output_dir, fetched_from=NEW_YEAR)


def forum_author_cohorts(
    spark: SparkSession, input_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Compute monthly retention of forum authors, grouped into cohorts by the month of their first post."""
    posts = forum.posts(read_table(spark, input_dir, "api_pages"))
    return build_retention_cohorts(
        posts.where(col("user_id").isNotNull() & (col("day") < run_day)), "user_id"
    )


def chat_channel_activity(
    spark: SparkSession, input_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Summarise activity per open chat channel and flag inactive channels."""
    return chat.summarise_channel_activity(
        read_table(spark, input_dir, "api_pages"), run_day
    )


def membership_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store and return the member count per snapshot, with the numbers who joined and left."""
    return jobs.record_membership(spark, input_dir, new_output_dir(spark))


def community_refresh_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refresh all eight community datasets and return a summary of the output."""
    return refresh.refresh_community(spark, input_dir, new_output_dir(spark), RUN_DAY)


def community_monthly_overview(
    spark: SparkSession, input_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return monthly code, forum, chat, onboarding and catalogue activity, with running totals and YoY change."""
    table_names = (
        "code_activity",
        "api_pages",
        "onboarding_files",
        "software_catalogue",
    )
    daily_tables = overview.daily_activity(
        *[read_table(spark, input_dir, name) for name in table_names], run_day
    )
    return overview.build_monthly_overview(daily_tables, run_day)
