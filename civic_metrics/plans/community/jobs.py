"""Forum, chat and membership jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, struct

from civic_metrics.execution import cached
from civic_metrics.functions.dates import is_in_time_range
from civic_metrics.plans.community import chat, forum, overview
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.tables import read_table


def publish_forum_daily(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish the forum's daily users, page views, topics, posts, likes and reads. Failed pages are quarantined."""
    output = OutputFolder(spark, output_dir)
    with output.sifting(
        "forum_pages",
        forum.compute_daily_counts(read_table(spark, input_dir, "api_pages")),
    ) as daily:
        return output.publish_metrics("forum_daily", daily)


def publish_chat_daily(
    spark: SparkSession, input_dir: str, output_dir: str, run_day: date
) -> DataFrame:
    """Publish the chat's member count and daily channels, messages and replies. Failed pages are quarantined."""
    output = OutputFolder(spark, output_dir)
    pages = read_table(spark, input_dir, "api_pages")
    with output.sifting(
        "chat_pages", chat.count_channel_records(pages, run_day)
    ) as channel_counts:
        return output.publish_metrics(
            "chat_daily", chat.daily_metrics(channel_counts, run_day)
        )


def merge_forum_posts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    fetched_from: date | None = None,
    fetched_before: date | None = None,
) -> DataFrame:
    """Upsert posts fetched in a date range into the stored posts table and return the table.

    Only new posts and newer versions are written, so ranges may overlap, repeat or run out of order.
    """
    table = OutputFolder(spark, output_dir).keyed_table(
        "forum_posts", forum.POSTS_SCHEMA, ["post_id"]
    )
    pages = read_table(spark, input_dir, "api_pages").where(
        is_in_time_range("fetched_at", fetched_from, fetched_before)
    )
    with cached(forum.get_latest_posts(forum.posts(pages))) as incoming_posts:
        table.upsert(
            table.changes(incoming_posts, forum.is_newer_version()).drop("stored")
        )
    return table.read()


def record_membership(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    fetched_from: date | None = None,
) -> DataFrame:
    """Upsert membership snapshot metrics into the stored history and return the history.

    Days no longer present in the input are preserved. To avoid rereading every snapshot, pass the date of the
    latest recorded snapshot as `fetched_from`.
    """
    output = OutputFolder(spark, output_dir)
    is_recent = is_in_time_range("fetched_at", fetched_from, None)
    history = output.keyed_table(
        "membership_history", overview.MEMBERSHIP_SCHEMA, ["platform", "day"]
    )
    activity, pages = (
        read_table(spark, input_dir, name).where(is_recent)
        for name in ("code_activity", "api_pages")
    )
    membership = overview.compute_membership_changes(activity, pages)

    # The earliest snapshot read has no predecessor to diff against, so keep its stored joined/departed counts.
    stored_changes = history.read().select(
        *history.keys, struct("joined", "departed").alias("recorded")
    )
    change_cols = {
        name: coalesce(name, f"recorded.{name}") for name in ("joined", "departed")
    }
    history.upsert(
        membership.join(stored_changes, history.keys, "left")
        .withColumns(change_cols)
        .drop("recorded")
    )
    return history.read()
