"""Read folders of landed text files in order, with metadata derived from file paths and modification times.

Pass `only` to restrict a reader to a subset of the files returned by `list_files`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    spark_partition_id,
    timestamp_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from civic_metrics.execution import run_concurrently
from civic_metrics.functions.dates import to_utc_ntz
from civic_metrics.sources.file_order import with_file_order
from civic_metrics.sources.landed_files import (
    WHOLE_FILE,
    LandedFile,
    Separator,
    list_files,
    scan_text,
)
from civic_metrics.storage import read_head

Expand = Callable[[DataFrame], DataFrame]
Files = Sequence[LandedFile]

BUNDLE_SUFFIX = ".jsonl"

# Approximate size of the blocks in which a document is parsed.
BLOCK_BYTES = 2**20

# Bytes read from the start of a large file to determine how to split it.
HEAD_BYTES = 2**16

# Spark does not split files up to this size.
ONE_TASK_BYTES = 2**22


def resolve_files(spark: SparkSession, path: str, only: Files | None) -> Files:
    """Return `only` if provided, otherwise list all files at or below `path`."""
    return list_files(spark, path) if only is None else only


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def number_chunks(chunks: DataFrame, files: Files) -> DataFrame:
    """Apply `with_file_order` and add each source file's `subfolders` and modification time (`fetched_at`)."""
    metadata_columns = {
        "subfolders": regexp_extract_all(
            "file", lit(rf"([^/]++)(?<!{re.escape(BUNDLE_SUFFIX)})/")
        ),
        "fetched_at": to_utc_ntz(timestamp_micros("modified")),
    }
    return with_file_order(chunks, files).withColumns(metadata_columns).drop("modified")


def read_new_lines(spark: SparkSession, files: Files) -> DataFrame:
    """Read lines with `scan_text`, skipping those already ingested. Only files with lines to skip are numbered."""
    appended_files = [file for file in files if file.taken_lines]
    lines = scan_text(spark, [file for file in files if not file.taken_lines])
    if not appended_files:
        return lines
    appended_lines = with_file_order(
        scan_text(spark, appended_files), appended_files
    ).where(col("place") > col("taken_lines"))
    sorted_lines = (
        appended_lines.repartitionByRange("seq")
        .sortWithinPartitions("seq")
        .withColumn("split", spark_partition_id())
    )
    return lines.unionByName(sorted_lines.select(lines.columns))


def read_documents(
    spark: SparkSession,
    folder: str,
    expand: Expand | None = None,
    only: Files | None = None,
) -> DataFrame:
    """Read numbered documents into `text`: one per file, or one per line for a `.jsonl` file or folder.

    `expand` converts documents to records before numbering, and must preserve their order and other columns.
    """
    files = resolve_files(spark, folder, only)
    jsonl_files = {
        file: None
        for file in files
        if BUNDLE_SUFFIX in "/".join(file.uri.split("/")[-2:])
    }
    lines = read_new_lines(spark, list(jsonl_files)).withColumn(
        "text", strip_carriage_return(col("text"))
    )
    documents = lines.unionByName(
        scan_text(
            spark, [file for file in files if file not in jsonl_files], WHOLE_FILE
        )
    )
    return number_chunks(expand(documents) if expand else documents, files)


def read_large_file_heads(
    spark: SparkSession, files: Files, blocks: int = 1
) -> dict[LandedFile, bytes]:
    """Read the first `HEAD_BYTES` of each file larger than `blocks * BLOCK_BYTES`."""
    large_files = [file for file in files if file.size > blocks * BLOCK_BYTES]
    return run_concurrently(
        spark,
        {file: partial(read_head, spark, file.uri, HEAD_BYTES) for file in large_files},
    )


def scan_blocks(spark: SparkSession, files: Files, separator: Separator) -> DataFrame:
    """Read blocks of about `BLOCK_BYTES`, split only before a `separator`, as `uri`, `split` and binary `data`.

    `is_last` flags a file's final block, but is not set if the file's last input split contains no separator.
    """
    if separator is WHOLE_FILE or not files:
        chunks = scan_text(spark, files, separator)
        return chunks.selectExpr(
            "uri", "split", "binary(text) AS data", "ends_file AS is_last"
        )
    return map_blocks(
        spark,
        files,
        separator,
        lambda data, is_last: {"data": data},
        DataType.fromDDL("data BINARY"),
    )


def map_blocks(
    spark: SparkSession,
    files: Files,
    separator: Separator,
    convert: Callable[..., dict],
    fields: StructType,
) -> DataFrame:
    """Read blocks like `scan_blocks`, replacing `data` with the `fields` returned by `convert(data, is_last=...)`.

    Each block is built and converted in the same Python worker. Applying a UDF after `scan_blocks` would need a second
    worker per task, roughly doubling memory usage.
    """
    chunks = scan_text(spark, files, separator).withColumn(
        "text", col("text").cast("binary")
    )
    schema = StructType([*DataType.fromDDL("uri STRING, split BIGINT"), *fields]).add(
        "is_last", "boolean"
    )
    block_size = BLOCK_BYTES
    separator_bytes = (separator or "").encode()
    arrow_schema = to_arrow_schema(schema)

    # Nested functions are pickled by value, so executors do not need the package installed.
    def concat_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[dict | None, bytes]]:
        for batch in batches:
            block_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
                // block_size
            )
            keys = np.stack(
                [batch["uri"].dictionary_encode().indices, batch["split"], block_ids]
            )
            starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
            chunk_groups = pa.ListArray.from_arrays(
                pa.array([*starts, len(batch)], pa.int32()), batch["text"]
            )
            blocks = pc.binary_join(
                chunk_groups, pa.scalar(separator_bytes, batch["text"].type)
            )
            yield from zip(
                batch.drop_columns("text").take(starts).to_pylist(), blocks.to_pylist()
            )
        yield None, b""

    def convert_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, data = None, b""
        for next_split, next_data in concat_chunks(batches):
            if split:
                is_last = split["ends_file"] and split != next_split
                block = {
                    "uri": split["uri"],
                    "split": split["split"],
                    "is_last": is_last,
                }
                yield pa.RecordBatch.from_pylist(
                    [block | convert(data, is_last=is_last)], arrow_schema
                )
            is_file_start = (
                next_split and next_split != split and not next_split["split"]
            )
            split = next_split
            data = next_data if is_file_start else separator_bytes + next_data

    return chunks.mapInArrow(convert_blocks, schema)


def has_too_few_splits(spark: SparkSession, files: Files) -> bool:
    """Return whether `files` exceed one block but have too few input splits to parse on every core."""
    return (
        BLOCK_BYTES
        < sum(file.size for file in files)
        < spark.sparkContext.defaultParallelism * ONE_TASK_BYTES
    )


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition blocks across all cores, giving each block its own `split` ID."""
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    index_in_partition = monotonically_increasing_id() % ONE_TASK_BYTES
    return blocks.withColumn(
        "split", col("split") * ONE_TASK_BYTES + index_in_partition
    ).repartition(cores)
