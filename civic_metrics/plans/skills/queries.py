"""Digital-skills queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civic_metrics.defaults import new_output_dir
from civic_metrics.plans.skills import jobs


def skills_sheet_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return the spreadsheet rows that have a valid quantity."""
    return jobs.publish_skills_sheet(spark, input_dir, new_output_dir(spark))
