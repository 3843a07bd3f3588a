"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    max_by,
    struct,
    xxhash64,
)

from civic_metrics.llm.arrays import SLICE_BYTES, text_slices
from civic_metrics.session import temporary_settings
from civic_metrics.storage import intermediate_tables

# Broadcast one side of a join only if its measured size is within this threshold.
BROADCAST_BYTES = 2**25

# Per-row overhead in a join's hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 32

SaveFn = Callable[[DataFrame], DataFrame]


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and, for each key, keep the row whose `content` sorts last.

    The duplicate check reads only the key column; full rows are shuffled only if duplicates exist.
    """
    rows = rows.where(col(key).isNotNull())
    if rows.select(key).groupBy(key).count().where(col("count") > 1).isEmpty():
        return rows
    packed = rows.select(key, struct("*").alias("row"))
    sort_key = struct(col("row")[content], xxhash64(col("row").cast("string")))
    return packed.groupBy(key).agg(max_by("row", sort_key).alias("row")).select("row.*")


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int = 8) -> DataFrame:
    """Add a broadcast hint to materialised `rows` if their measured size allows it, to avoid shuffling the texts."""
    total_bytes = rows.agg(F.sum(lit(ROW_OVERHEAD_BYTES) + row_bytes)).first()[0]
    return broadcast(rows) if (total_bytes or 0) <= BROADCAST_BYTES else rows


def annotate(
    docs: DataFrame, doc_annotations: DataFrame, **columns: Column
) -> DataFrame:
    """Add or replace `columns` in `docs` using a left join to `doc_annotations` (at most one row per `doc_id`).

    Column expressions can reference the columns of `doc_annotations` and the document, which is nested in the struct
    `doc` to avoid name collisions.
    """
    packed = docs.select("doc_id", struct("*").alias("doc"))
    return extend_struct(
        packed.join(doc_annotations, "doc_id", "left"), "doc", **columns
    )


def extend_struct(rows: DataFrame, struct_col: str, **columns: Column) -> DataFrame:
    """Expand `struct_col` into top-level columns. Each of `columns` replaces the same-named field or is appended."""
    fields = {
        name.lower(): col(struct_col)[name].alias(name)
        for name in rows.schema[struct_col].dataType.names
    }
    return rows.select(
        *(
            fields | {name: column.alias(name) for name, column in columns.items()}
        ).values()
    )


def text_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that processes each batch in slices of about `size` bytes of its first argument."""

    def apply_in_slices(*columns):
        pa.default_memory_pool().release_unused()
        row_slices = text_slices(columns[0], size)
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    return arrow_udf(apply_in_slices, return_type)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func`, which returns the output columns, to batch slices holding about `size` bytes of `text` each."""

    def apply_in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], size):
                yield pa.record_batch(func(batch[row_slice]))

    return rows.mapInArrow(apply_in_slices, schema)


@contextmanager
def steps(spark: SparkSession, purpose: str) -> Iterator[SaveFn]:
    """Yield a function that materialises intermediate results in shared storage until the context exits.

    A materialised step no longer needs its shuffle files, so they are cleaned up immediately and only one step's
    shuffle data is on disk at a time.
    """
    with (
        temporary_settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ),
        intermediate_tables(spark, purpose) as save,
    ):
        yield save
