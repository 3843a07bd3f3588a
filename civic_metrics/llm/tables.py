"""Access to the corpus tables, stored as `<name>.parquet` in a single directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from civic_metrics.session import set_defaults
from civic_metrics.sources.tables import spread, table_path

# Limit Arrow batches by bytes, since Spark's 10,000-row limit does not bound memory usage for long texts.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**21)}

ID_COLUMNS = {
    "conversations": "conv_id",
    "documents": "doc_id",
    "embeddings": "vec_id",
    "labels": "doc_id",
}


def read_corpus_table(
    spark: SparkSession, directory: str, table_name: str
) -> DataFrame:
    """Read a corpus table, applying `TEXT_SETTINGS` to the session unless the caller has overridden them."""
    set_defaults(spark, TEXT_SETTINGS)
    path = table_path(directory, table_name)
    return spread(spark.read.parquet(path), path, ID_COLUMNS[table_name])


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise LookupError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(directory, filename)
