"""Detect conflicts between a municipality's records that are not visible in the merged state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from civic_metrics.functions.text import plain_words
from civic_metrics.operators.columns import compute_once
from civic_metrics.plans.migration.state import PLACE


def find_place_conflicts(reports_df: DataFrame) -> DataFrame:
    """Return one row per municipality and `field` (name, province or region) with conflicts in `union_reports` output.

    Blank values and differences in case, accents or punctuation are ignored. `variants` is the number of distinct
    normalised values; `first_value` and `last_value` are the first and last in alphabetical order.
    """
    long_df = reports_df.unpivot("codice_istat", list(PLACE), "field", "written")
    normalised_df = compute_once(long_df, value=plain_words("written")).where(
        col("value") != ""
    )
    distinct_df = normalised_df.select("codice_istat", "field", "value").distinct()
    return (
        distinct_df.groupBy("codice_istat", "field")
        .agg(
            count("*").alias("variants"),
            F.min("value").alias("first_value"),
            F.max("value").alias("last_value"),
        )
        .where(col("variants") > 1)
    )
