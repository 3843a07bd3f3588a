"""Daily newsletter sign-ups, updated incrementally as subscriber records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, lit, when

from civic_metrics.plans.campaign.newsletter import AUDIENCES, signup_day, signups
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.tables import stream_table
from civic_metrics.streaming.winners import maintain_top_version_totals

TOTALS_SCHEMA = "day DATE, audience STRING, signups BIGINT"


def stream_signups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return daily sign-up counts by audience, deduplicated by address across all runs.

    Records may arrive in any order; an address's earliest record replaces a later one that was already counted.
    """
    answer = col("vars_representative")
    audience = when(answer.isin(*AUDIENCES.values()), answer).otherwise("unlisted")
    records = signups(stream_table(spark, input_dir, "subscribers", files_per_batch))
    versions = records.withColumns(
        {"day": signup_day(), "audience": audience, "signups": lit(1)}
    )
    output = OutputFolder(spark, output_dir)
    inverted_seq = bitwise_not("seq")
    return maintain_top_version_totals(
        output,
        "live_signups",
        TOTALS_SCHEMA,
        ["day", "audience"],
        versions,
        "address",
        inverted_seq,
    )
