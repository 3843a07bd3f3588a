"""Forum user, report and post metrics from raw API response pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from civic_metrics.functions.dates import iso_day
from civic_metrics.functions.numbers import or_zero, total
from civic_metrics.operators.ordering import keep_last
from civic_metrics.operators.rejects import REJECTED
from civic_metrics.sources.endpoints import FORUM_ENDPOINTS, FORUM_POSTS
from civic_metrics.sources.json_pages import explode_all_records, explode_page_records

# ID of the "like" action in the forum API.
LIKE_ACTION = 2

POSTS_SCHEMA = "post_id BIGINT, page_id BIGINT, user_id BIGINT, day DATE, reads BIGINT, likes BIGINT"


def _count_likes(actions: Column) -> Column:
    """Sum the likes in a post's actions. A missing count defaults to 1."""

    def add_likes(acc: Column, action: Column) -> Column:
        return acc + when(
            action["id"] == LIKE_ACTION, coalesce(action["count"], lit(1))
        ).otherwise(0)

    return or_zero(aggregate(actions, lit(0).cast("long"), add_likes))


def posts(pages: DataFrame) -> DataFrame:
    """Return one row per post record. Pages overlap, so the result may contain duplicate posts."""
    return explode_page_records(pages, FORUM_POSTS).select(
        col("record.id").alias("post_id"),
        "page_id",
        "position",
        "record.user_id",
        iso_day("record.created_at").alias("day"),
        or_zero("record.reads").alias("reads"),
        _count_likes(col("record.actions_summary")).alias("likes"),
    )


def get_latest_posts(records: DataFrame) -> DataFrame:
    """Deduplicate the output of `posts` by `post_id`, keeping the last record by page and position."""
    valid_records = records.where(col("post_id").isNotNull())
    return keep_last(valid_records, ["post_id"], struct("page_id", "position")).drop(
        "position"
    )


def is_newer_version() -> Column:
    """Return whether a post comes from a later page than its `stored` version."""
    return col("page_id") > col("stored.page_id")


def compute_daily_counts(pages: DataFrame) -> DataFrame:
    """Count users, page views, topics, posts, likes and reads per day, retaining `rejected` pages.

    Likes and reads are attributed to the post's creation day. `num_active_users` counts each user on the day
    they were last seen; it is not daily active users.
    """
    user, post, views, topics = (col(endpoint.name) for endpoint in FORUM_ENDPOINTS)
    event_time = coalesce(
        user["created_at"], post["created_at"], views["x"], topics["x"]
    )
    exploded_times = posexplode(array(event_time, user["last_seen_at"])).alias(
        "place", "time"
    )
    is_last_visit = col("place") == 1
    metrics = {
        "num_registered_users": count_if(user.isNotNull() & ~is_last_visit),
        "num_active_users": count_if(is_last_visit),
        "num_pageviews": total(views["y"]),
        "num_topics": total(topics["y"]),
        "num_posts": count(post),
        "num_likes": total("likes"),
        "num_reads": total(post["reads"]),
    }
    return (
        explode_all_records(pages, *FORUM_ENDPOINTS)
        .withColumn("likes", _count_likes(post["actions_summary"]))
        .select("*", exploded_times)
        .groupBy(iso_day("time").alias("day"), REJECTED)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .dropna(how="all", subset=["day", REJECTED])
    )
