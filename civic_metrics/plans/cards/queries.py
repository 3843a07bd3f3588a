"""Identity-card queries over a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civic_metrics.defaults import RUN_DAY
from civic_metrics.plans.cards import coverage, rollout, segments
from civic_metrics.sources.tables import read_table


def card_municipalities_clean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the dashboard's municipality table, with dates parsed and missing values filled."""
    return rollout.clean_municipalities(read_table(spark, input_dir, "card_rollout"))


def card_regional_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return population coverage and card penetration per region, without publishing them."""
    return coverage.compute_regional_coverage(
        read_table(spark, input_dir, "card_rollout")
    )


def card_national_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return national coverage and card penetration, aggregated from the regional table."""
    return coverage.compute_national_coverage(card_regional_coverage(spark, input_dir))


def card_coverage_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return coverage by province, region and nation, including areas without any station."""
    return coverage.build_coverage_rollup(read_table(spark, input_dir, "card_rollout"))


def card_installation_delays(
    spark: SparkSession, input_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return installation delays and the time from installation to first card, per region."""
    return rollout.compute_installation_delays(
        read_table(spark, input_dir, "card_rollout"), run_day
    )


def municipality_adoption_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster issuing municipalities into four segments by card uptake, recent issuance and processing time."""
    return segments.assign_adoption_segments(
        read_table(spark, input_dir, "card_rollout")
    )
