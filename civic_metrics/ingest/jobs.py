"""Jobs that ingest landed files into raw tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, from_json, inline, lit
from pyspark.sql.types import DataType

from civic_metrics.execution import run_concurrently
from civic_metrics.ingest import readers
from civic_metrics.ingest.deliveries import RawTable
from civic_metrics.operators.joins import join_dimension, union_all
from civic_metrics.operators.rejects import REJECTED, filter_accepted, rejects
from civic_metrics.plans.cards.jobs import ROLLOUT_FILE
from civic_metrics.plans.identity.jobs import (
    get_delivery_filename,
    read_weekly_deliveries,
)
from civic_metrics.plans.identity.weekly import SERIES
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.delimited import read_delimited
from civic_metrics.sources.tables import SCHEMAS, read_active_versions, table_path
from civic_metrics.sources.text_files import Files, read_new_lines
from civic_metrics.sources.xml_rows import with_cells
from civic_metrics.storage import releasing_scratch
from civic_metrics.swaps import list_dataset_names

log = logging.getLogger(__name__)

# Source file names for tables whose files do not land in a directory named after the table.
LANDED_NAMES = {
    "card_rollout": [ROLLOUT_FILE],
    "events": ["events.csv"],
    "issuance_details": [get_delivery_filename("details")],
    "issuance_weekly": [get_delivery_filename(series) for series in SERIES],
    "migration_plan": ["migration_plan.csv"],
    "place_register": ["place_register.csv"],
    "typed_places": ["typed_places.csv"],
}

# These sources send full snapshots. Each delivery replaces the previous one so downstream jobs do not double-count.
SNAPSHOTS = (
    "admin_registry",
    "card_rollout",
    "issuance_details",
    "issuance_weekly",
    "place_register",
    "software_catalogue",
)

# Snapshots that consist of a single sequence of lines, so appended lines can be ingested incrementally.
LINE_SNAPSHOTS = (
    "admin_registry",
    "card_rollout",
    "issuance_details",
    "place_register",
)

# Nearly every job filters on these columns and benefits from partition pruning.
PARTITION_COLUMNS = {
    "api_pages": "endpoint",
    "code_activity": "kind",
    "geo_lookup": "origin",
    "migration_feeds": "feed",
}

POSITION_COLUMNS = ("seq", "page_id", "file_id")

FOLDER_READERS: dict[str, Callable[[SparkSession, str, Files], DataFrame]] = {
    "admin_registry": readers.registry_lines,
    "api_pages": readers.api_pages,
    "code_activity": readers.code_activity,
    "geo_lookup": readers.geo_lookup,
    "migration_feeds": readers.migration_feeds,
    "onboarding_files": readers.onboarding_files,
    "software_catalogue": readers.software_catalogue,
    "subscribers": readers.subscribers,
}


@releasing_scratch
def ingest_landed_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    only: str | None = None,
    headers: Mapping[str, str] | None = None,
    replace: bool = False,
) -> DataFrame:
    """Ingest new files from a landing directory into the raw Parquet tables used by downstream jobs.

    Each file is ingested once, even if it is renamed later, and its records are ordered after all existing records.
    For line-based files that were appended to, only the new lines are loaded; any other changed file is treated as
    new. Tables in `SNAPSHOTS`, or all tables if `replace` is set, instead mirror the directory's current contents.
    Malformed documents are quarantined, but they abort a full load because their records would be lost.
    Returns the row count of each table.
    """
    dataset_names = list_dataset_names(spark, input_dir)
    table_names = [
        name
        for name in SCHEMAS
        if LANDED_NAMES.get(name, [name])[0] in dataset_names and only in (None, name)
    ]
    if not table_names:
        raise FileNotFoundError(
            f"No files for {only or 'any raw table'} have landed in {input_dir}."
        )

    def ingest_table(name: str) -> DataFrame:
        table = RawTable(
            spark, table_path(output_dir, name), PARTITION_COLUMNS.get(name)
        )
        landing_paths = [
            f"{input_dir}/{source_name}"
            for source_name in LANDED_NAMES.get(name, [name])
        ]
        if pending := table.due_files(
            landing_paths, replace or name in SNAPSHOTS, name in LINE_SNAPSHOTS
        ):
            files, is_full_load, _ = pending
            df = _read_landed(spark, input_dir, name, headers, files)
            staging_dir = table.stage(
                _to_raw_schema(
                    df if is_full_load else _offset_positions(df, table, name), name
                ),
                files,
            )
            if REJECTED in df.columns:
                _report_rejected(
                    rejects(df),
                    OutputFolder(spark, output_dir),
                    name,
                    is_fatal=is_full_load,
                )
            table.commit(staging_dir, is_full_load)
        stored_df = (
            read_active_versions(spark, table.path, SCHEMAS[name])
            if table.exists()
            else spark.range(0)
        )
        return stored_df.agg(lit(name).alias("table"), count("*").alias("rows"))

    return union_all(
        run_concurrently(
            spark, {name: partial(ingest_table, name) for name in table_names}
        ).values()
    )


def load_landed_pages(
    spark: SparkSession, input_dir: str, output_dir: str, load_run: int
) -> DataFrame:
    """Incrementally load API response pages from a landing directory into the raw table `api_pages`.

    Each line must be a JSON object matching the table schema; a malformed line fails the run. Each page is ingested
    exactly once regardless of file name or mtime, even after an interrupted or repeated run, or if its file is
    appended to, rewritten or renamed. New pages are tagged with `load_run`. Returns the full table.
    """
    table = _page_table(spark, output_dir)
    schema = f"{SCHEMAS['api_pages']}, load_run INT"
    if staging_dir := stage_landed_pages(spark, input_dir, output_dir, load_run):
        table.commit(staging_dir)
    stored_df = (
        read_active_versions(spark, table.path, schema)
        if table.exists()
        else spark.createDataFrame([], schema)
    )
    return stored_df.select(DataType.fromDDL(schema).names)


@releasing_scratch
def stage_landed_pages(
    spark: SparkSession, input_dir: str, output_dir: str, load_run: int
) -> str | None:
    """Stage new pages for `load_landed_pages` and return the hidden staging directory, or None if nothing is new."""
    table = _page_table(spark, output_dir)
    schema = SCHEMAS["api_pages"]
    if not (pending := table.due_files([input_dir])):
        return None
    lines_df = read_new_lines(spark, pending.files).where(~col("text").isin("", "\r"))
    pages_df = lines_df.select(
        inline(array(from_json("text", schema, {"mode": "FAILFAST"})))
    )
    if pending.rewritten:
        # Deduplicate against the table, since a rewritten file may repeat already ingested pages in any order.
        pages_df = pages_df.join(
            read_active_versions(spark, table.path, schema).select("page_id"),
            "page_id",
            "left_anti",
        )
    return table.stage(pages_df.withColumn("load_run", lit(load_run)), pending.files)


@releasing_scratch
def load_xml_documents(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Parse the XML documents under `<feed>/`, with any row tag or encoding, and publish their rows as `xml_rows`.

    Each row has its `feed`, its `row_no` within the feed (ordered by file name, then document order), its `row_tag`
    and all its `cells`. Malformed documents are quarantined.
    """
    output = OutputFolder(spark, output_dir)
    parsed_df = readers.migration_feeds(spark, input_dir)
    output.set_aside("xml_documents", rejects(parsed_df))
    valid_df = filter_accepted(parsed_df).fillna({"feed": ""})
    # A feed's files are adjacent in sort order, so its sequence numbers are contiguous.
    with_min_seq_df = join_dimension(
        valid_df, valid_df.groupBy("feed").agg(F.min("seq").alias("first")), ["feed"]
    )
    row_no = (col("seq") - col("first") + 1).alias("row_no")
    return output.publish(
        "xml_rows",
        with_cells(with_min_seq_df).select("feed", row_no, "row_tag", "cells"),
    )


def _page_table(spark: SparkSession, output_dir: str) -> RawTable:
    return RawTable(
        spark, table_path(output_dir, "api_pages"), PARTITION_COLUMNS["api_pages"]
    )


def _read_landed(
    spark: SparkSession,
    input_dir: str,
    name: str,
    headers: Mapping[str, str] | None,
    files: Files,
) -> DataFrame:
    if name in FOLDER_READERS:
        return FOLDER_READERS[name](spark, f"{input_dir}/{name}", files)
    if name == "issuance_weekly":
        return read_weekly_deliveries(spark, input_dir, headers)
    path = f"{input_dir}/{LANDED_NAMES[name][0]}"
    return read_delimited(
        spark,
        path,
        SCHEMAS[name],
        "\t" if path.endswith(".tsv") else ",",
        headers,
        only=files,
    )


def _offset_positions(df: DataFrame, table: RawTable, name: str) -> DataFrame:
    """Offset the position column of `df`, if the table has one, by the maximum value already stored."""
    position_column = DataType.fromDDL(SCHEMAS[name]).names[0]
    if position_column not in POSITION_COLUMNS or not table.exists():
        return df
    max_position = (
        read_active_versions(table.spark, table.path, SCHEMAS[name])
        .agg(F.max(position_column))
        .first()[0]
    )
    return df.withColumn(position_column, col(position_column) + (max_position or 0))


def _to_raw_schema(df: DataFrame, name: str) -> DataFrame:
    """Drop rejected rows and cast to the raw table schema. The cast also replaces upstream nested field names."""
    valid_df = filter_accepted(df) if REJECTED in df.columns else df
    return valid_df.select(
        *[
            col(field.name).cast(field.dataType)
            for field in DataType.fromDDL(SCHEMAS[name])
        ]
    )


def _report_rejected(
    rejected_df: DataFrame, output: OutputFolder, name: str, is_fatal: bool
) -> None:
    """Append rejected documents to the quarantine, preserving earlier rejects since their files are not read again."""
    if rejected_df.isEmpty():
        return
    quarantine = output.quarantine(f"landed_{name}")
    quarantine.append(rejected_df)
    if is_fatal:
        raise ValueError(
            f"The table {name} was not replaced, since files are unreadable; see {quarantine.path}."
        )
    log.warning("Set unreadable documents aside in %s", quarantine.path)
