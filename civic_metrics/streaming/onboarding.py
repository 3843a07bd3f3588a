"""Registrations per day and region, updated incrementally as YAML files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civic_metrics.execution import cached
from civic_metrics.plans.catalogue import onboarding
from civic_metrics.plans.catalogue.registry import get_regions_by_code
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.tables import read_table, stream_table
from civic_metrics.streaming.runs import add_to_totals, for_each_batch

TOTALS_SCHEMA = "day DATE, regione STRING, registrations BIGINT"


def stream_registrations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count registrations per day and region as files arrive, and return the counts.

    Codes are looked up in a snapshot of the registry from the start of the run. Unreadable files are quarantined.
    """
    output = OutputFolder(spark, output_dir)
    totals = output.table("live_registrations", TOTALS_SCHEMA)
    files = stream_table(spark, input_dir, "onboarding_files", files_per_batch)

    with cached(
        get_regions_by_code(read_table(spark, input_dir, "admin_registry"))
    ) as regions:

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with output.sifting(
                "live_onboarding_files",
                onboarding.count_registrations(batch_df),
                batch_id,
            ) as counts:
                add_to_totals(
                    totals,
                    onboarding.count_registrations_by_region(counts, regions),
                    ["day", "regione"],
                    batch_id,
                )

        for_each_batch(
            output, "live_registrations", onboarding.registrations(files), process_batch
        )
    return totals.read()
