"""Defaults for the predefined queries, which take only a SparkSession and an input directory.

The underlying jobs take the run time and output directory as arguments.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from civic_metrics.storage import new_scratch_path

RUN_TIME = datetime(2022, 7, 1, 3, 30)
RUN_DAY = RUN_TIME.date()


def new_output_dir(spark: SparkSession) -> str:
    """Return a new output directory path in the cluster's shared scratch storage."""
    return new_scratch_path(spark, "output")
