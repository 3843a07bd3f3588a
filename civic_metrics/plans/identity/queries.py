"""Digital identity queries over a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civic_metrics.defaults import RUN_DAY
from civic_metrics.plans.identity import forecast, sample, weekly
from civic_metrics.sources.tables import read_table


def _read_details_and_weekly(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, input_dir, "issuance_details"), read_table(
        spark, input_dir, "issuance_weekly"
    )


def identity_weekly_by_provider(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the weekly deliveries to one row per input row and provider, with the week start date."""
    return weekly.unpivot_providers(read_table(spark, input_dir, "issuance_weekly"))


def identity_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the headline growth in total identities issued relative to the base year."""
    return weekly.growth(read_table(spark, input_dir, "issuance_weekly"))


def identity_provider_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each provider's weekly issuance, running total and share of the weekly total."""
    return weekly.compute_provider_trend(
        read_table(spark, input_dir, "issuance_weekly")
    )


def identity_issuance_forecast(
    spark: SparkSession, input_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Forecast the current year's weekly issuance from prior years and return it with the actuals."""
    return forecast.forecast_issuance(
        read_table(spark, input_dir, "issuance_weekly"), run_day.year
    )


def identity_details_decoded(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every detail record with its week start date and decoded labels."""
    return sample.decode_details(read_table(spark, input_dir, "issuance_details"))


def approx_issuing_time_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return approximate issuing time quantiles per provider and channel."""
    return sample.estimate_issuing_time_quantiles(
        read_table(spark, input_dir, "issuance_details")
    )


def identity_breakdown_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build an issuance cube over provider, age, sex and channel, scaled to the official total."""
    return sample.build_breakdown_cube(*_read_details_and_weekly(spark, input_dir))


def identity_sample_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the sample against the official counts per week and provider."""
    return sample.reconcile_sample(*_read_details_and_weekly(spark, input_dir))


def identity_sample_raking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rake the sample to match both the weekly and the provider totals."""
    return sample.compute_raked_weights(*_read_details_and_weekly(spark, input_dir))
