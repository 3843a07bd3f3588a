"""Catalogue, onboarding and reuse queries over a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civic_metrics.defaults import RUN_DAY, new_output_dir
from civic_metrics.operators.rejects import filter_accepted
from civic_metrics.plans.catalogue import jobs, onboarding, reuse, reuse_model, software
from civic_metrics.sources.tables import read_table


def _read_catalogue_and_registry(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, input_dir, "software_catalogue"), read_table(
        spark, input_dir, "admin_registry"
    )


def catalogue_daily_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return the catalogue's metrics per release day."""
    return jobs.publish_catalogue_daily(spark, input_dir, new_output_dir(spark))


def catalogue_regions_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return counts of publishing administrations and their software per region."""
    return jobs.publish_catalogue_regions(spark, input_dir, new_output_dir(spark))


def catalogue_categories_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return one numbered row per software and category."""
    return jobs.publish_catalogue_categories(spark, input_dir, new_output_dir(spark))


def catalogue_audiences_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return one numbered row per software and intended audience."""
    return jobs.publish_catalogue_audiences(spark, input_dir, new_output_dir(spark))


def admin_registry_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return the registry's latest entry per code."""
    return jobs.publish_administrations(spark, input_dir, new_output_dir(spark))


def onboarding_daily_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return daily registration counts, in total and for administrations with catalogued software."""
    return jobs.publish_onboarding_daily(spark, input_dir, new_output_dir(spark))


def catalogue_reuse_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the overall shares of software released for reuse and of software actually reused."""
    daily_metrics = software.release_metrics(
        read_table(spark, input_dir, "software_catalogue")
    ).by("day")
    return software.compute_reuse_shares(daily_metrics)


def catalogue_adoption_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return cumulative software, publisher and reuser counts in chronological order."""
    return software.compute_adoption_curve(
        read_table(spark, input_dir, "software_catalogue")
    )


def catalogue_category_audience_matrix(
    spark: SparkSession, input_dir: str
) -> DataFrame:
    """Return software counts, reuse and vitality by category and audience."""
    return software.build_category_audience_matrix(
        read_table(spark, input_dir, "software_catalogue")
    )


def software_reuse_model(
    spark: SparkSession, input_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the predicted reuse probability for each software entry."""
    return reuse_model.score_reuse(
        read_table(spark, input_dir, "software_catalogue"), run_day
    )


def onboarding_funnel_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count administrations per region at each funnel stage, from registry listing to software reuse."""
    catalogue, registry = _read_catalogue_and_registry(spark, input_dir)
    entries = filter_accepted(
        onboarding.registrations(read_table(spark, input_dir, "onboarding_files"))
    )
    return onboarding.build_funnel_by_region(registry, entries, catalogue)


def reuse_flows_between_regions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count software reuse by publisher region and reuser region."""
    return reuse.count_reuse_between_regions(
        reuse.reuses(*_read_catalogue_and_registry(spark, input_dir))
    )


def reuse_influence_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank administrations with PageRank, giving more weight to reuse by influential publishers."""
    return reuse.influence(
        reuse.reuses(*_read_catalogue_and_registry(spark, input_dir))
    )


def reuser_name_matching(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match free-text names of reusing administrations to registry codes."""
    return reuse.match_reuser_names(*_read_catalogue_and_registry(spark, input_dir))
