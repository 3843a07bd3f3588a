"""Data quality and profiling queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from civic_metrics.defaults import new_output_dir
from civic_metrics.operators.column_types import profile_text_columns
from civic_metrics.operators.joins import union_all
from civic_metrics.plans.quality import jobs
from civic_metrics.sources.tables import read_table
from civic_metrics.sources.xml_rows import with_cells

# Raw tables that store numbers and timestamps as strings.
UNTYPED_TABLES = ("migration_plan", "code_activity")


def input_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the checked and failed row counts for each rule."""
    return jobs.report_input_quality(spark, input_dir, new_output_dir(spark))


def api_page_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the status and record count of every landed API response page."""
    return jobs.audit_api_pages(spark, input_dir, new_output_dir(spark))


def xml_feed_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode well-formed feed records into one row per cell, for exploring feeds with an unknown schema."""
    feeds = with_cells(read_table(spark, input_dir, "migration_feeds"))
    return feeds.select("seq", "feed", explode("cells").alias("cell_name", "cell_text"))


def column_type_inference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the values of each untyped string column by type, and infer a safe data type for the column."""
    return union_all(
        profile_text_columns(read_table(spark, input_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in UNTYPED_TABLES
    )
