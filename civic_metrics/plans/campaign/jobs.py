"""The newsletter and web-traffic jobs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civic_metrics.plans.campaign import newsletter, traffic
from civic_metrics.sinks.files import write_metrics_csv
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.metric_datasets import read_metrics_csv
from civic_metrics.sources.tables import read_table


def publish_newsletter_daily(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish daily newsletter sign-ups by role and audience, deduplicated by email address.

    The table is loaded from the exported CSV so that the dashboard matches the export exactly.
    """
    output = OutputFolder(spark, output_dir)
    table_name = "newsletter_daily"
    daily_df = newsletter.count_daily_signups(
        read_table(spark, input_dir, "subscribers")
    )
    write_metrics_csv(daily_df, output.csv_path(table_name), ["day"])
    return output.publish(
        table_name,
        read_metrics_csv(spark, output.csv_path(table_name), daily_df.schema),
    )


def publish_web_traffic(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_day: date,
    site_starts: Mapping[str, date] | None = None,
) -> DataFrame:
    """Publish each site's daily visits, sessions, page views, and domestic and foreign traffic shares.

    `site_starts` maps site name prefixes to reporting start dates.
    """
    pages_df = read_table(spark, input_dir, "api_pages")
    daily_df = traffic.compute_reported_traffic(
        pages_df, run_day, {**traffic.SITE_START_DATES, **(site_starts or {})}
    )
    return OutputFolder(spark, output_dir).publish_metrics(
        "web_traffic", daily_df, ["site", "day"]
    )
