"""Discover and read CSV metric datasets, each a single file or a directory of part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, max_by, min_by
from pyspark.sql.types import StructType

from civic_metrics.functions import exact_column
from civic_metrics.operators.joins import create_local_df
from civic_metrics.sinks.files import DAY_HEADER
from civic_metrics.sources.delimited import read_delimited, read_string_columns
from civic_metrics.storage import scratch_space
from civic_metrics.swaps import list_dataset_names

SUFFIX = ".csv"
DESCRIPTION_SCHEMA = (
    "header STRING, data_rows BIGINT, first_key STRING, last_key STRING"
)


def find_datasets(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map the lowercase name of each dataset in `folder` to its path. Other files are ignored."""
    names = [
        name
        for name in list_dataset_names(spark, folder)
        if name.endswith(SUFFIX) and name[0] not in "._"
    ]
    datasets = {name.removesuffix(SUFFIX).lower(): f"{folder}/{name}" for name in names}
    if len(datasets) < len(names):
        raise ValueError(
            f"Some datasets in {folder} differ only in the case of their names: {names}"
        )
    return datasets


def read_metrics_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a metrics dataset, restoring its original column types and `day` column."""
    return read_delimited(spark, path, schema, headers={"day": DAY_HEADER})


def describe_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset and return a one-row summary with `header`, `data_rows`, `first_key` and `last_key`."""
    with scratch_space(spark):
        df = read_string_columns(spark, path, order="_position")
        key = exact_column(df.columns[0])
        column_names = df.columns[:-1]
        summary = df.agg(
            count("*"), min_by(key, "_position"), max_by(key, "_position")
        ).first()
    return create_local_df(
        spark, [(",".join(column_names), *summary)], DESCRIPTION_SCHEMA
    )
