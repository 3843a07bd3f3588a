"""Cross-service queries over a directory of raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civic_metrics.plans.catalogue.software import aggregate_by_region
from civic_metrics.plans.migration.jobs import read_state
from civic_metrics.plans.territory import scorecards
from civic_metrics.sources.tables import read_table


def municipality_metric_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return identity, card and planning metrics per municipality, filling missing values with zero."""
    read = partial(read_table, spark, input_dir)
    return scorecards.compute_municipality_metrics(
        read("issuance_details"), read("card_rollout"), read("migration_plan")
    )


def regional_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return card, identity, registry migration and software release metrics per region."""
    read = partial(read_table, spark, input_dir)
    software = aggregate_by_region(read("software_catalogue"), read("admin_registry"))
    state = read_state(spark, input_dir)
    return scorecards.build_region_scorecard(
        read("card_rollout"), read("issuance_details"), state, software
    )


def province_digital_uptake(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return digital identities and identity cards per 100 residents for each province."""
    read = partial(read_table, spark, input_dir)
    return scorecards.compute_uptake_by_province(
        read("card_rollout"), read("issuance_details"), read("issuance_weekly")
    )
