"""Raw input tables, stored in one folder as `<name>.parquet` files or optionally partitioned directories.

Timestamps are timezone-naive and represent UTC. `seq` is a record's unique position within its delivery.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from civic_metrics.storage import iter_file_sizes, is_folder, glob_names

SCHEMAS = {
    "admin_registry": "seq BIGINT, raw_line STRING",
    "api_pages": "page_id BIGINT, endpoint STRING, parent STRING, fetched_at TIMESTAMP_NTZ, body STRING",
    "card_rollout": """
        codice_istat STRING, regione STRING, provincia STRING, popolazione BIGINT, stato_comune STRING,
        installazione_prevista_dal STRING, installazione_prevista_al STRING,
        data_prima_installazione STRING, data_ultima_installazione STRING,
        data_prima_attivazione STRING, data_prima_emissione STRING,
        minuti_per_emissione DOUBLE, carte_in_spedizione BIGINT, carte_emesse_3_mesi BIGINT,
        carte_emesse BIGINT, smart_card_attivate BIGINT, cittadini_registrati BIGINT,
        percentuale_emesse_3_mesi DOUBLE
    """,
    "code_activity": """
        record_id BIGINT, kind STRING, repo STRING, created_at STRING, author_name STRING,
        author_email STRING, pull_request STRUCT<state: STRING>, fetched_at TIMESTAMP_NTZ
    """,
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING",
    "geo_lookup": "seq BIGINT, origin STRING, lookup_key STRING, lat DOUBLE, lon DOUBLE",
    "issuance_details": """
        uid INT, num_settimana STRING, comune STRING, fascia_eta INT, sesso INT, modalita_rilascio INT,
        id_richieste BIGINT, id_rilasciate BIGINT, id_lavorazione BIGINT, richieste_cancellate BIGINT,
        id_cancellate BIGINT, tempi_medi DOUBLE, note STRING
    """,
    "issuance_weekly": """
        seq BIGINT, series STRING, year INT, week INT,
        idp_1 BIGINT, idp_2 BIGINT, idp_3 BIGINT, idp_4 BIGINT, idp_5 BIGINT,
        idp_6 BIGINT, idp_7 BIGINT, idp_8 BIGINT, idp_9 BIGINT, idp_10 BIGINT, total BIGINT
    """,
    "migration_feeds": "seq BIGINT, feed STRING, row_xml STRING",
    "migration_plan": """
        seq BIGINT, codice_istat STRING, nome_comune STRING, provincia STRING, regione STRING,
        lat STRING, lon STRING, fornitore STRING, prima_data_subentro STRING,
        ultima_data_subentro STRING, data_subentro_preferita STRING, popolazione STRING
    """,
    "onboarding_files": "file_id BIGINT, body STRING",
    "place_register": """
        entry_id BIGINT, codice_istat STRING, nome STRING, provincia STRING, kind STRING, lat DOUBLE, lon DOUBLE
    """,
    "software_catalogue": """
        seq BIGINT, slug STRING, vitality_data_chart ARRAY<DOUBLE>,
        publiccode STRUCT<
            release_date: STRING, used_by: ARRAY<STRING>, categories: ARRAY<STRING>,
            intended_audience: STRUCT<scope: ARRAY<STRING>>, it: STRUCT<riuso: STRUCT<codice_ipa: STRING>>
        >
    """,
    "subscribers": """
        seq BIGINT, address STRING, subscribed BOOLEAN,
        vars STRUCT<timestamp: STRING, ente_select: STRING, representative: STRING, message: STRING>
    """,
    "typed_places": "place_id BIGINT, nome STRING, provincia STRING",
}

# Optional partition column identifying each delivery. It is not part of the table schema.
VERSION_COLUMN = "delivery"

# A delivery with this suffix is a full load and supersedes all deliveries whose names sort before it.
FULL_LOAD_SUFFIX = "-whole"

# Unique key of each table of unparsed documents. These tables are expensive to parse relative to their size.
DOCUMENT_ID_COLUMNS = {
    "api_pages": "page_id",
    "migration_feeds": "seq",
    "onboarding_files": "file_id",
}

# Below the minimum, parsing in a single task is faster than repartitioning. Above the per-core maximum, a file
# has enough row groups for Spark to split it.
SPREAD_MIN_BYTES = 2**19
REPARTITION_MAX_BYTES_PER_CORE = 2**27

# By default, a restarted stream silently skips files more than a week older than the latest file it has read.
MAX_FILE_AGE = "1000000d"


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in `folder`."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table as a batch DataFrame."""
    path = table_path(folder, name)
    return _repartition_documents(
        read_active_versions(spark, path, SCHEMAS[name]), name, path
    )


def read_active_versions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table at `path`, excluding deliveries superseded by a full load."""
    rows = spark.read.schema(schema).parquet(path)
    full_loads = glob_names(spark, f"{path}/{VERSION_COLUMN}=*{FULL_LOAD_SUFFIX}")
    if full_loads and VERSION_COLUMN in rows.columns:
        rows = rows.where(rows[VERSION_COLUMN] >= full_loads[-1].partition("=")[2])
    return rows.drop(VERSION_COLUMN)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream all files of a raw table oldest first, including backdated ones, with an optional micro-batch limit."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    path = table_path(folder, name)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming source rejects a single-file path, so use a brace glob that matches only that file.
    rows = reader.parquet(
        path if is_folder(spark, path) else table_path(folder, "{" + name + "}")
    )
    return _repartition_documents(rows.drop(VERSION_COLUMN), name, path)


def _repartition_documents(rows: DataFrame, name: str, path: str) -> DataFrame:
    return (
        spread(rows, path, DOCUMENT_ID_COLUMNS[name])
        if name in DOCUMENT_ID_COLUMNS
        else rows
    )


def spread(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition by `key` if there are too few files to parse on every core. Tiny and large tables are unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    sizes = list(islice(iter_file_sizes(rows.sparkSession, path), cores))
    needs_repartition = (
        len(sizes) < cores
        and SPREAD_MIN_BYTES < sum(sizes) < cores * REPARTITION_MAX_BYTES_PER_CORE
    )
    return rows.repartition(cores, key) if needs_repartition else rows
