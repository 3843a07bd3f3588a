"""CSV and JSON exports for consumers outside Spark. Each dataset is a directory of part files."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from civic_metrics.functions.dates import format_midnight
from civic_metrics.storage import list_entry_names
from civic_metrics.swaps import complete_swap, new_version_path, swap_in

# The dashboards' CSV format names the day column `timestamp` and formats it as midnight.
DAY_HEADER = "timestamp"


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write UTF-8 text with a header and RFC 4180 quoting, replacing the previous export. Values are preserved."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    with _stage_and_swap(df.sparkSession, path, "csv") as staging_path:
        df.write.csv(
            staging_path, sep=separator, header=True, escape='"', **whitespace_options
        )


def write_metrics_csv(metrics: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write a metric table as CSV, globally sorted by `keys` when the part files are read in filename order."""
    sorted_df = metrics.orderBy(*keys)
    if "day" in keys:
        sorted_df = sorted_df.withColumn(
            "day", format_midnight("day")
        ).withColumnRenamed("day", DAY_HEADER)
    write_delimited(sorted_df, path)


def write_json_documents(df: DataFrame, path: str) -> None:
    """Write JSON Lines, keeping null fields and formatting dates as ISO 8601 timestamps at midnight."""
    dates = {
        name: format_midnight(name, zone="")
        for name, data_type in df.dtypes
        if data_type == "date"
    }
    with _stage_and_swap(df.sparkSession, path, "json") as staging_path:
        df.withColumns(dates).write.json(staging_path, ignoreNullFields=False)


@contextmanager
def _stage_and_swap(spark: SparkSession, path: str, extension: str) -> Iterator[str]:
    """Yield a staging directory and swap it with `path` on success, so a failed write leaves `path` unchanged.

    The previous export is retained. Raise `FileExistsError` if `path` contains anything other than a previous export.
    """
    complete_swap(spark, path)
    existing_files = list_entry_names(spark, path)
    export_pattern = (
        rf"part-\d+-[0-9a-f-]{{36}}[.-]c\d+\.{extension}|_SUCCESS|\..*\.crc"
    )
    if unexpected_files := [
        name for name in existing_files if not re.fullmatch(export_pattern, name)
    ]:
        raise FileExistsError(
            f"{path} holds files that are not an earlier delivery, such as {unexpected_files[0]}."
        )
    staging_path = new_version_path(path)
    yield staging_path
    swap_in(spark, staging_path, path)
