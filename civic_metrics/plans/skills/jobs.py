"""The digital-skills job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civic_metrics.plans.skills.sheet import extract_quantities
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.tables import read_table


def publish_skills_sheet(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish the digital-skills spreadsheet rows that have a valid quantity."""
    pages = read_table(spark, input_dir, "api_pages")
    return OutputFolder(spark, output_dir).publish(
        "digital_skills", extract_quantities(pages)
    )
