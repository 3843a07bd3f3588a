"""Registry-migration jobs."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from civic_metrics.execution import cached, run_concurrently
from civic_metrics.operators.joins import union_all
from civic_metrics.plans.migration import locations
from civic_metrics.plans.migration.records import (
    MIGRATED,
    TRIAL,
    union_rejects,
    union_reports,
    parse_stage_records,
)
from civic_metrics.plans.migration.state import (
    audit,
    build_forecast_points,
    build_municipality_state,
)
from civic_metrics.plans.migration.vendors import compute_vendor_progress
from civic_metrics.sinks.files import write_delimited, write_json_documents
from civic_metrics.sinks.output import OutputFolder, Release
from civic_metrics.sources.delimited import read_delimited
from civic_metrics.sources.tables import read_table
from civic_metrics.storage import materialize

log = logging.getLogger(__name__)

CACHE_TABLE = "coordinate_cache"


def read_reports(
    spark: SparkSession, input_dir: str, stages: tuple[str, ...] = (MIGRATED, TRIAL)
) -> DataFrame:
    """Read municipality records from the plan and the feeds of the given stages."""
    records_df = parse_stage_records(
        read_table(spark, input_dir, "migration_feeds"), stages
    )
    return union_reports(records_df, read_table(spark, input_dir, "migration_plan"))


def read_state(
    spark: SparkSession, input_dir: str, stages: tuple[str, ...] = (MIGRATED, TRIAL)
) -> DataFrame:
    """Read the merged state of every municipality. Pass a single stage to avoid parsing the other feed."""
    return build_municipality_state(read_reports(spark, input_dir, stages))


def publish_migration_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    dry_run: bool = False,
) -> DataFrame:
    """Publish the municipality state, vendor progress, forecast, both maps and the audit findings.

    Reads the feeds, the plan and the known coordinates, quarantines invalid records and saves the
    coordinate cache for the next run. Returns the state.

    A `dry_run` skips address lookups and publishing. It exports the five tables as JSON documents instead,
    reads them back and returns each `document` with its `dataset`.
    """
    output = OutputFolder(spark, output_dir)
    if dry_run:
        return _export_dry_run(
            output,
            read_state(spark, input_dir),
            read_table(spark, input_dir, "geo_lookup"),
            run_time,
        )
    feeds_df = read_table(spark, input_dir, "migration_feeds")
    plan_df = read_table(spark, input_dir, "migration_plan")
    with cached(
        parse_stage_records(feeds_df)
    ) as records_df, output.release() as release:
        state_df = release.add(
            "migration_state",
            build_municipality_state(union_reports(records_df, plan_df)),
        )
        steps = {
            "maps": lambda: _add_maps(
                release, state_df, read_table(spark, input_dir, "geo_lookup")
            ),
            "vendors": lambda: release.add(
                "migration_vendors", compute_vendor_progress(state_df)
            ),
            "forecast": lambda: release.add(
                "migration_forecast", build_forecast_points(state_df)
            ),
            "audit": lambda: _add_audit(release, state_df, run_time),
            "rejects": lambda: output.set_aside(
                "migration_records", union_rejects(records_df, plan_df)
            ),
        }
        run_concurrently(spark, steps)
    return state_df


def _export_dry_run(
    output: OutputFolder,
    state_df: DataFrame,
    geo_lookup_df: DataFrame,
    run_time: datetime,
) -> DataFrame:
    def export_dataset(name: str, df: DataFrame) -> DataFrame:
        path = output.export_path(f"migration_{name}.json")
        write_json_documents(df, path)
        return output.spark.read.text(path).select(
            lit(name).alias("dataset"), col("value").alias("document")
        )

    cache_df = _load_coordinate_cache(output, geo_lookup_df)
    geocoded_df = locations.locate_migrated(
        state_df, cache_df, geo_lookup_df.limit(0), locations.DRY_RUN_POINT
    )
    with cached(state_df), cached(
        locations.build_map_layers(geocoded_df).drop("located_by")
    ) as layers_df:
        datasets = {
            "state": state_df,
            "vendors": compute_vendor_progress(state_df),
            "forecast": build_forecast_points(state_df),
        }
        datasets |= {
            name: layers_df.where(col("layer") == name).drop("layer")
            for name in locations.LAYERS
        }
        datasets["audit"] = audit(state_df, run_time)
        exports = run_concurrently(
            output.spark,
            {name: partial(export_dataset, name, df) for name, df in datasets.items()},
        )
    if finding_count := exports.pop("audit").count():
        log.warning(
            "The migration audit has %d findings; see %s",
            finding_count,
            output.export_path("migration_audit.json"),
        )
    return union_all(exports.values())


def _add_maps(release: Release, state_df: DataFrame, geo_lookup_df: DataFrame) -> None:
    cache_df = _load_coordinate_cache(release.output, geo_lookup_df)
    with cached(
        locations.locate_migrated(state_df, cache_df, geo_lookup_df)
    ) as geocoded_df:
        # Drop `located_by` to keep reruns idempotent: a point's source changes once it is cached.
        layers_df = locations.build_map_layers(geocoded_df).drop("located_by")
        map_tables = {
            f"migration_map_{name}": layers_df.where(col("layer") == name)
            for name in locations.LAYERS
        }
        release.add_all(
            {
                **map_tables,
                CACHE_TABLE: locations.upsert_cache(cache_df, geocoded_df).drop(
                    "outcome"
                ),
            }
        )
        log.info(
            "Municipalities by the source of their point: %s",
            geocoded_df.groupBy("located_by").count().collect(),
        )


def _add_audit(release: Release, state_df: DataFrame, run_time: datetime) -> None:
    if finding_count := release.add(
        "migration_audit", audit(state_df, run_time)
    ).count():
        log.warning(
            "The migration audit has %d findings; see the table migration_audit",
            finding_count,
        )


def _load_coordinate_cache(output: OutputFolder, geo_lookup_df: DataFrame) -> DataFrame:
    """Merge the input's cache entries with any saved by earlier runs. Saved entries take precedence."""
    saved_cache_df = output.table(CACHE_TABLE, locations.CACHE_SCHEMA).read()
    input_cache_df = locations.get_known_coordinates(geo_lookup_df, locations.CACHE)
    return saved_cache_df.unionByName(
        input_cache_df.join(saved_cache_df, "lookup_key", "left_anti")
    )


def refresh_coordinate_cache(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Geocode the migrated municipalities missing from the coordinate cache and upsert them into it.

    Returns the saved cache with each entry's upsert `outcome`.
    """
    output = OutputFolder(spark, output_dir)
    geo_lookup_df = read_table(spark, input_dir, "geo_lookup")
    cache_df = _load_coordinate_cache(output, geo_lookup_df)
    geocoded_df = locations.locate_migrated(
        read_state(spark, input_dir, (MIGRATED,)), cache_df, geo_lookup_df
    )
    merged_df = materialize(
        locations.upsert_cache(cache_df, geocoded_df), "coordinate-cache"
    )
    output.publish(CACHE_TABLE, merged_df.drop("outcome"))
    return merged_df


def export_migration_state(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Export the municipality state as JSON documents, as a dry run that publishes nothing.

    Returns the exported lines in a `document` column.
    """
    path = OutputFolder(spark, output_dir).export_path("migration_state.json")
    write_json_documents(read_state(spark, input_dir), path)
    return spark.read.text(path).toDF("document")


def deliver_migration_plan(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Export the migration plan unchanged as CSV to a data-lake folder.

    Returns the export as read back; CSV does not distinguish nulls from empty strings.
    """
    plan_df = read_table(spark, input_dir, "migration_plan")
    path = OutputFolder(spark, output_dir).export_path("migration_plan.csv")
    write_delimited(plan_df, path)
    return read_delimited(spark, path, plan_df.schema).fillna("")
