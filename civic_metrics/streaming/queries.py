"""Queries that run each streaming job from scratch to completion over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from civic_metrics.defaults import RUN_DAY, RUN_TIME, new_output_dir
from civic_metrics.streaming import (
    code_hosting,
    forum,
    migration,
    newsletter,
    onboarding,
    web_sessions,
)
from civic_metrics.streaming.runs import END_OF_STREAM


def stream_daily_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count repositories, forks, commits and pull requests per closed day, excluding late records."""
    closed_days = code_hosting.stream_activity_counts(
        spark, input_dir, new_output_dir(spark), RUN_TIME
    )
    return closed_days.where(col("day") < RUN_DAY)


def stream_daily_contributors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count distinct contributors and active repositories per closed day, excluding late commits."""
    closed_days = code_hosting.stream_contributor_counts(
        spark, input_dir, new_output_dir(spark), RUN_TIME
    )
    return closed_days.where(col("day") < RUN_DAY)


def stream_web_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all visitor sessions, including those that were still open at the last hit."""
    return web_sessions.stream_sessions(
        spark, input_dir, new_output_dir(spark), END_OF_STREAM
    )


def stream_newsletter_signups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count daily sign-ups by audience, deduplicated by address."""
    return newsletter.stream_signups(spark, input_dir, new_output_dir(spark))


def stream_forum_engagement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily post, like and read totals, using the latest version of each post."""
    return forum.stream_engagement(spark, input_dir, new_output_dir(spark))


def stream_migration_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each municipality's most advanced migration stage."""
    return migration.stream_stages(spark, input_dir, new_output_dir(spark))


def stream_onboarding_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count registrations per day and region."""
    return onboarding.stream_registrations(spark, input_dir, new_output_dir(spark))
