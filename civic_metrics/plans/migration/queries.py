"""Registry-migration queries over a directory of raw tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit

from civic_metrics.defaults import RUN_DAY, RUN_TIME, new_output_dir
from civic_metrics.operators.joins import union_all
from civic_metrics.plans.migration import (
    anomalies,
    conflicts,
    delays,
    geocoding,
    jobs,
    locations,
    state,
    vendors,
)
from civic_metrics.plans.migration.place_search import search_places
from civic_metrics.plans.migration.records import MIGRATED, parse_plan_records
from civic_metrics.plans.migration.typed_places import locate_typed_places
from civic_metrics.sources.tables import read_table
from civic_metrics.storage import materialize

# Holdout period: the latest migrations are excluded from training and used to evaluate the delay model.
DELAY_TEST_SPAN = timedelta(days=365)

# Fields parsed from each exported document and returned alongside the raw JSON.
DOCUMENT_SUMMARY_SCHEMA = """
    codice_istat STRING, nome STRING, fornitore STRING,
    in_subentro BOOLEAN, data_subentro STRING, abitanti_subentro BIGINT
"""
DRY_RUN_SUMMARY_SCHEMA = """
    codice_istat STRING, nome STRING, lat DOUBLE, lon DOUBLE,
    data_subentro STRING, abitanti_subentro BIGINT, totale_popolazione BIGINT
"""


def migration_status_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the migration job and return the published state of every municipality."""
    return jobs.publish_migration_status(
        spark, input_dir, new_output_dir(spark), RUN_TIME
    )


def migration_dry_run_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run the migration job and return the documents exported for its five tables, with summary fields."""
    documents_df = jobs.publish_migration_status(
        spark, input_dir, new_output_dir(spark), RUN_TIME, dry_run=True
    )
    return documents_df.withColumn(
        "fields", from_json("document", DRY_RUN_SUMMARY_SCHEMA)
    ).select(
        "dataset",
        coalesce("fields.codice_istat", "fields.nome").alias("row_key"),
        "fields.lat",
        "fields.lon",
        "fields.data_subentro",
        coalesce("fields.abitanti_subentro", "fields.totale_popolazione").alias(
            "popolazione"
        ),
        "document",
    )


def migration_vendor_progress(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vendor's migration progress by municipality count and population."""
    return vendors.compute_vendor_progress(jobs.read_state(spark, input_dir))


def migration_vendor_punctuality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each vendor's completed migrations with their planned windows."""
    return vendors.compute_vendor_punctuality(
        jobs.read_state(spark, input_dir, (MIGRATED,))
    )


def migration_plan_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the frequency and size of planned-date changes per vendor."""
    return vendors.summarise_plan_revisions(
        parse_plan_records(read_table(spark, input_dir, "migration_plan"))
    )


def migration_source_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return municipalities whose name, province or region differs between records."""
    return conflicts.find_place_conflicts(jobs.read_reports(spark, input_dir))


def migration_forecast_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each municipality's actual or planned migration date and population."""
    return state.build_forecast_points(jobs.read_state(spark, input_dir))


def migration_progress_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily and running totals of migrated or planned municipalities and population."""
    return state.compute_progress_curve(jobs.read_state(spark, input_dir))


def migration_audit(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return municipalities that have no vendor or have missed a planned date."""
    return state.audit(jobs.read_state(spark, input_dir), run_time)


def migration_delay_model(
    spark: SparkSession, input_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Predict the delay from the preferred date for migrated and pending municipalities."""
    return delays.predict_delays(
        jobs.read_state(spark, input_dir, (MIGRATED,)), run_day - DELAY_TEST_SPAN
    )


def migration_completion_outlook(
    spark: SparkSession, input_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Forecast when 50%, 90% and 100% of each region's population will have migrated, including predicted delays."""
    state_df = materialize(jobs.read_state(spark, input_dir), "migration-state")
    return delays.forecast_completion(
        state_df, delays.predict_delays(state_df, run_day), run_day
    )


def migration_geolocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the points of both map layers, each with the source of its coordinates."""
    geo_lookup_df = read_table(spark, input_dir, "geo_lookup")
    cache_df = locations.get_known_coordinates(geo_lookup_df, locations.CACHE)
    return locations.build_map_layers(
        locations.locate_migrated(
            jobs.read_state(spark, input_dir), cache_df, geo_lookup_df
        )
    )


def coordinate_cache_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert this run's lookups into the coordinate cache, then save and return it."""
    return jobs.refresh_coordinate_cache(spark, input_dir, new_output_dir(spark))


def geocode_free_text_places(spark: SparkSession, input_dir: str) -> DataFrame:
    """Geocode every free-text place and every municipality using the closest name in the place register."""
    dfs_by_source = {
        "typed": read_table(spark, input_dir, "typed_places").withColumnRenamed(
            "place_id", "row_key"
        ),
        "municipality": jobs.read_state(spark, input_dir).withColumnRenamed(
            "codice_istat", "row_key"
        ),
    }
    columns = [col("row_key").cast("string"), "nome", "provincia"]
    places_df = union_all(
        df.select(lit(source).alias("source"), *columns)
        for source, df in dfs_by_source.items()
    )
    return search_places(places_df, read_table(spark, input_dir, "place_register"))


def geocode_gazetteer_places(spark: SparkSession, input_dir: str) -> DataFrame:
    """Geocode every municipality against the address gazetteer, matching any of its names or spelling variants."""
    mentions_df = geocoding.extract_place_mentions(jobs.read_reports(spark, input_dir))
    return geocoding.geocode(mentions_df, read_table(spark, input_dir, "geo_lookup"))


def geocode_typed_places(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each free-text place to a municipality and coordinates, tolerating typos, initials and former names."""
    typed_places_df, register_df = (
        read_table(spark, input_dir, name)
        for name in ("typed_places", "place_register")
    )
    return locate_typed_places(typed_places_df, register_df)


def migration_anomaly_feeds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the records of the two anomaly feeds, with their counts parsed as numbers."""
    return anomalies.parse_anomaly_records(
        read_table(spark, input_dir, "migration_feeds")
    )


def migration_anomaly_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten municipalities with the highest fault rate per feed and region."""
    return anomalies.find_highest_fault_rates(migration_anomaly_feeds(spark, input_dir))


def migration_json_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the state as JSON, read it back and return each document with its summary fields."""
    documents_df = jobs.export_migration_state(spark, input_dir, new_output_dir(spark))
    return documents_df.withColumn(
        "fields", from_json("document", DOCUMENT_SUMMARY_SCHEMA)
    ).select("fields.*", "document")


def migration_plan_delivery_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the plan as CSV and return it as read back."""
    return jobs.deliver_migration_plan(spark, input_dir, new_output_dir(spark))
