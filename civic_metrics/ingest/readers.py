"""Readers for landing folders, one per folder. Newer files must sort after older ones.

Readers that parse documents emit one `rejected` row per unparseable document. `only` restricts a reader to a subset
of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    get,
    lit,
    struct,
    when,
    xxhash64,
)

from civic_metrics.operators.joins import union_all
from civic_metrics.operators.rejects import REJECTED, explode_or_reject
from civic_metrics.plans.catalogue.registry import read_registry_files
from civic_metrics.plans.catalogue.software import RAW_ENTRY_SCHEMA
from civic_metrics.plans.migration.locations import CACHE, CACHE_SCHEMA, GAZETTEER
from civic_metrics.sources.delimited import read_delimited
from civic_metrics.sources.json_pages import Endpoint, parse_pages
from civic_metrics.sources.text_files import Files, resolve_files, read_documents
from civic_metrics.sources.xml_rows import read_xml_rows
from civic_metrics.sources.yaml_documents import read_yaml_lists
from civic_metrics.storage import list_entry_names

# A page of records from the code host's REST API. Commits are identified by SHA, other record types by id.
CODE_PAGE = Endpoint(
    "code_page",
    """ARRAY<STRUCT<
        id: BIGINT, sha: STRING, name: STRING, created_at: STRING, pull_request: STRUCT<state: STRING>,
        commit: STRUCT<author: STRUCT<name: STRING, email: STRING, date: STRING>>
    >>""",
)

# A page of mailing list subscribers.
SUBSCRIBER_PAGE = Endpoint(
    "subscriber_page",
    """STRUCT<items: ARRAY<STRUCT<
        address: STRING, subscribed: BOOLEAN,
        vars: STRUCT<timestamp: STRING, enteSelect: STRING, representative: STRING, message: STRING>
    >>>""",
    ("items",),
)


def registry_lines(
    spark: SparkSession, folder: str, only: Files | None = None
) -> DataFrame:
    """Read tab-separated registry files with any column layout as lines in the raw table's layout."""
    entries = read_registry_files(spark, folder, only).fillna("")
    return entries.select(
        "seq", concat_ws("\t", *entries.columns[1:]).alias("raw_line")
    )


def onboarding_files(
    spark: SparkSession, folder: str, only: Files | None = None
) -> DataFrame:
    """Read YAML registration files as raw text, one row per file."""
    return read_documents(spark, folder, only=only).withColumnsRenamed(
        {"seq": "file_id", "text": "body"}
    )


def api_pages(spark: SparkSession, folder: str, only: Files | None = None) -> DataFrame:
    """Read raw API responses under `<endpoint>/` or `<endpoint>/<parent>/`."""
    pages = read_documents(spark, folder, only=only).withColumnsRenamed(
        {"seq": "page_id", "text": "body"}
    )
    return pages.withColumns(
        {"endpoint": get("subfolders", 0), "parent": get("subfolders", 1)}
    )


def migration_feeds(
    spark: SparkSession, folder: str, only: Files | None = None
) -> DataFrame:
    """Read rows from the XML documents under `<feed>/`."""
    return read_xml_rows(spark, folder, only).withColumn("feed", get("subfolders", 0))


def code_activity(
    spark: SparkSession, folder: str, only: Files | None = None
) -> DataFrame:
    """Read records from the code host's API responses under `<kind>/` or `<kind>/<repository>/`."""
    kind = get("subfolders", 0)
    record = col("record")
    author = col("record.commit.author")
    return _read_json_records(spark, folder, CODE_PAGE, only).select(
        coalesce(record["id"], xxhash64(record["sha"])).alias("record_id"),
        kind.alias("kind"),
        when(kind == "repo", record["name"])
        .otherwise(get("subfolders", 1))
        .alias("repo"),
        coalesce(author["date"], record["created_at"]).alias("created_at"),
        author["name"].alias("author_name"),
        author["email"].alias("author_email"),
        "record.pull_request",
        "fetched_at",
        REJECTED,
    )


def subscribers(
    spark: SparkSession, folder: str, only: Files | None = None
) -> DataFrame:
    """Read subscribers from the mailing list's API responses."""
    return _read_json_records(spark, folder, SUBSCRIBER_PAGE, only).select(
        "seq", "record.*", REJECTED
    )


def software_catalogue(
    spark: SparkSession, folder: str, only: Files | None = None
) -> DataFrame:
    """Read software catalogue entries from YAML lists."""
    entries = read_yaml_lists(spark, folder, RAW_ENTRY_SCHEMA, only).select(
        "seq", "record.*", REJECTED
    )
    return entries.withColumnRenamed("vitalityDataChart", "vitality_data_chart")


def geo_lookup(
    spark: SparkSession, folder: str, only: Files | None = None
) -> DataFrame:
    """Read and union the geocoding cache and the gazetteer.

    `cache/` holds JSON objects mapping keys to `[lat, lon]`. `gazetteer/` holds CSV files with the best match first.
    """

    def parse_cache(documents: DataFrame) -> DataFrame:
        points_by_key = from_json("text", "MAP<STRING, ARRAY<DOUBLE>>")
        points = documents.select(
            "*", explode(points_by_key).alias("lookup_key", "point")
        )
        return points.withColumns(
            {"lat": get("point", 0), "lon": get("point", 1)}
        ).drop("text")

    def list_files(origin: str) -> Files:
        return [
            file
            for file in resolve_files(spark, folder, only)
            if file.name.startswith(f"{origin}/")
        ]

    readers = {
        CACHE: lambda path: read_documents(spark, path, parse_cache, list_files(CACHE)),
        GAZETTEER: lambda path: read_delimited(
            spark, path, f"seq BIGINT, {CACHE_SCHEMA}", only=list_files(GAZETTEER)
        ),
    }
    origins = [
        origin for origin in list_entry_names(spark, folder) if origin in readers
    ]
    if not origins:
        raise FileNotFoundError(f"{folder} holds neither {CACHE}/ nor {GAZETTEER}/.")
    return union_all(
        readers[origin](f"{folder}/{origin}").withColumn("origin", lit(origin))
        for origin in origins
    )


def _read_json_records(
    spark: SparkSession, folder: str, endpoint: Endpoint, only: Files | None
) -> DataFrame:
    def parse_records(documents: DataFrame) -> DataFrame:
        pages = documents.withColumnRenamed("text", "body").withColumn(
            "endpoint", lit(endpoint.name)
        )
        exploded = explode_or_reject(
            parse_pages(pages, endpoint), endpoint.records, struct("body")
        )
        return exploded.select(*documents.drop("text").columns, "record", REJECTED)

    reject_details = when(
        col(REJECTED).isNotNull(), struct("file", col(REJECTED)["body"].alias("body"))
    )
    return read_documents(spark, folder, parse_records, only).withColumn(
        REJECTED, reject_details
    )
