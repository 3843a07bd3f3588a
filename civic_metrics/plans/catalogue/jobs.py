"""The catalogue, registry and onboarding jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import DataType

from civic_metrics.operators.columns import flatten_struct
from civic_metrics.plans.catalogue import onboarding, software
from civic_metrics.plans.catalogue.registry import (
    administration_history,
    administrations,
    get_latest_administrations,
    read_registry_files,
)
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.tables import SCHEMAS, read_table
from civic_metrics.sources.yaml_documents import read_yaml_records
from civic_metrics.storage import releasing_scratch


def publish_catalogue_daily(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish new publishers, software, reuse, vitality and new reusers per release day."""
    daily_metrics = software.compute_daily_metrics(
        read_table(spark, input_dir, "software_catalogue")
    )
    return OutputFolder(spark, output_dir).publish_metrics(
        "catalogue_daily", daily_metrics
    )


def publish_catalogue_regions(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish counts of publishing administrations and their software per region."""
    catalogue = read_table(spark, input_dir, "software_catalogue")
    regions = software.aggregate_by_region(
        catalogue, read_table(spark, input_dir, "admin_registry")
    )
    return OutputFolder(spark, output_dir).publish_metrics(
        "catalogue_regions", regions, ["regione"]
    )


def publish_catalogue_categories(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish one numbered row per software and category."""
    labels = software.explode_labels(
        read_table(spark, input_dir, "software_catalogue"), "categories"
    )
    return OutputFolder(spark, output_dir).publish_metrics(
        "catalogue_categories", labels, ["slug"]
    )


def publish_catalogue_audiences(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish one numbered row per software and intended audience."""
    labels = software.explode_labels(
        read_table(spark, input_dir, "software_catalogue"), "audiences"
    )
    return OutputFolder(spark, output_dir).publish_metrics(
        "catalogue_audiences", labels, ["slug"]
    )


@releasing_scratch
def publish_catalogue_delivery(
    spark: SparkSession, input_dir: str, output_dir: str, registry_dir: str
) -> DataFrame:
    """Overwrite the stored catalogue with a full snapshot of YAML lists and republish its four tables.

    `registry_dir` holds the raw registry. Withdrawn entries are removed and nothing is double-counted. An unreadable
    file fails the run and leaves the output unchanged. Returns the daily table.
    """
    raw_df = read_yaml_records(spark, input_dir, software.RAW_ENTRY_SCHEMA, order="seq")
    # The cast renames the upstream fields to match the table schema.
    entries = raw_df.select(
        struct("*").cast(DataType.fromDDL(SCHEMAS["software_catalogue"])).alias("entry")
    )
    with OutputFolder(spark, output_dir).release() as release:
        catalogue = release.add("software_catalogue", entries.select("entry.*"))
        tables = software.build_dashboard_tables(
            catalogue, read_table(spark, registry_dir, "admin_registry")
        )
        return release.add_all(tables)["catalogue_daily"]


@releasing_scratch
def publish_flat_catalogue(
    spark: SparkSession, input_dir: str, output_dir: str, delimiter: str = "_"
) -> DataFrame:
    """Read a directory of YAML lists in the catalogue schema and publish them with nested fields flattened."""
    entries = read_yaml_records(spark, input_dir, SCHEMAS["software_catalogue"])
    return OutputFolder(spark, output_dir).publish(
        "catalogue_flat", flatten_struct(entries, delimiter)
    )


def publish_administrations(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish the registry as a lookup table with the latest entry per code."""
    registry = administrations(read_table(spark, input_dir, "admin_registry"))
    return OutputFolder(spark, output_dir).publish("administrations", registry)


@releasing_scratch
def publish_registry_delivery(
    spark: SparkSession, input_dir: str, output_dir: str, catalogue_dir: str
) -> DataFrame:
    """Publish the registry and the regional catalogue table from the current registry files.

    The input is one TSV file or a directory of them read in name order, keeping the last line per code. Every run is a
    full reload, so changes are picked up even if file names, sizes and timestamps are unchanged. `catalogue_dir` holds
    the raw catalogue. Both tables are replaced atomically. Returns the regional table.
    """
    catalogue = read_table(spark, catalogue_dir, "software_catalogue")
    with OutputFolder(spark, output_dir).release() as release:
        registry = release.add(
            "administrations",
            get_latest_administrations(read_registry_files(spark, input_dir)),
        )
        return release.add(
            "catalogue_regions", software.compute_regional_counts(catalogue, registry)
        )


@releasing_scratch
def publish_administration_history(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish each administration's history of names, locations and types from a directory of registry files."""
    history = administration_history(read_registry_files(spark, input_dir))
    return OutputFolder(spark, output_dir).publish("administration_history", history)


def publish_onboarding_daily(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish daily registration counts, in total and for software publishers. Unparseable files are quarantined."""
    output = OutputFolder(spark, output_dir)
    catalogue = read_table(spark, input_dir, "software_catalogue")
    entries = onboarding.registrations(read_table(spark, input_dir, "onboarding_files"))
    with output.sifting(
        "onboarding_files", onboarding.count_registrations(entries)
    ) as counts:
        return output.publish_metrics(
            "onboarding_daily", onboarding.count_daily_registrations(counts, catalogue)
        )
