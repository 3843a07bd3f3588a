"""Helpers for keeping rejected records in the same DataFrame as valid rows.

Parsers store invalid input in the `rejected` struct column, which is null for valid rows. By adding this column
to its grouping keys, a job computes metrics and rejects in a single pass over the input. It then only needs to
persist the aggregate, not the parsed records, while writing both outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode_outer, when

REJECTED = "rejected"


def explode_or_reject(
    documents_df: DataFrame, records: Column, reject_details: Column
) -> DataFrame:
    """Explode `records` into one row per `record`, emitting one rejected row for each document whose array is null."""
    flagged_df = documents_df.withColumn(
        REJECTED, when(records.isNull(), reject_details)
    )
    exploded_df = flagged_df.select(
        "*", posexplode_outer(records).alias("_position", "record")
    )
    return exploded_df.dropna(how="all", subset=["_position", REJECTED]).drop(
        "_position"
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the valid rows without the `rejected` column."""
    return df.where(col(REJECTED).isNull()).drop(REJECTED)


def rejects(df: DataFrame) -> DataFrame:
    """Return the details the parser recorded for each rejected row."""
    return df.where(col(REJECTED).isNotNull()).select(f"{REJECTED}.*")
