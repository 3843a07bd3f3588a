"""Newsletter and web-traffic queries over a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from civic_metrics.defaults import RUN_DAY, new_output_dir
from civic_metrics.plans.campaign import jobs, newsletter, traffic
from civic_metrics.sources.tables import read_table


def newsletter_daily_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return daily sign-ups by role and audience."""
    return jobs.publish_newsletter_daily(spark, input_dir, new_output_dir(spark))


def newsletter_subscribers_clean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the flattened subscriber list, deduplicated to the first sign-up per email address."""
    return newsletter.deduplicate_subscribers(
        read_table(spark, input_dir, "subscribers")
    )


def newsletter_traffic_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the daily visitor-to-sign-up conversion rate for the campaign's sites."""
    pages_df = read_table(spark, input_dir, "api_pages").where(
        col("parent").startswith(traffic.CAMPAIGN_SITE_PREFIX)
    )
    signups_df = newsletter.count_daily_signups(
        read_table(spark, input_dir, "subscribers")
    )
    return traffic.compute_signup_conversion(
        signups_df, traffic.compute_reported_traffic(pages_df, RUN_DAY)
    )


def web_traffic_report_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return each site's daily traffic from the ingested reports."""
    return jobs.publish_web_traffic(spark, input_dir, new_output_dir(spark), RUN_DAY)


def web_traffic_report_gaps(
    spark: SparkSession, input_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the date ranges whose traffic reports are missing and need backfilling."""
    return traffic.find_report_gaps(read_table(spark, input_dir, "api_pages"), run_day)


def web_traffic_from_hits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily visitors, new visitors, sessions and page views from raw hits."""
    return traffic.compute_traffic_from_hits(read_table(spark, input_dir, "events"))


def approx_rolling_visitors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct visitors over rolling 1-, 7- and 28-day windows for each day."""
    return traffic.estimate_rolling_visitors(read_table(spark, input_dir, "events"))
