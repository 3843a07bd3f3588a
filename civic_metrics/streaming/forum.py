"""Daily forum engagement, updated incrementally as API response pages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from civic_metrics.plans.community import forum
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.tables import stream_table
from civic_metrics.streaming.winners import maintain_top_version_totals

TOTALS_SCHEMA = "day DATE, num_posts BIGINT, num_likes BIGINT, num_reads BIGINT"


def stream_engagement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily post, like and read totals. A refetched post replaces its earlier version.

    Pages may arrive in any order, and malformed ones are skipped. Returns the daily totals.
    """
    posts = forum.posts(
        stream_table(spark, input_dir, "api_pages", files_per_batch)
    ).dropna(subset="post_id")
    versions = posts.withColumns(
        {"num_posts": lit(1), "num_likes": col("likes"), "num_reads": col("reads")}
    )
    output = OutputFolder(spark, output_dir)
    recency = struct("page_id", "position")
    return maintain_top_version_totals(
        output, "live_engagement", TOTALS_SCHEMA, ["day"], versions, "post_id", recency
    )
