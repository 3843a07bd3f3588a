"""Read YAML lists of records. Spark has no YAML reader, so documents are parsed with libyaml in Arrow batches.

Large lists are split into parts and parsed in parallel: block-style lists before dashes at the list's indentation, and
flow-style lists before top-level commas. The parser validates each boundary, parts around an invalid one are merged,
and anchors are propagated to the parts that reference them, so the result is the same as parsing the whole file.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_and,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    last,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from civic_metrics.operators.columns import compute_once
from civic_metrics.operators.joins import union_all
from civic_metrics.operators.rejects import REJECTED
from civic_metrics.session import temporary_settings
from civic_metrics.sources import yaml_markup
from civic_metrics.sources.file_order import explode_in_order, with_file_order
from civic_metrics.sources.landed_files import WHOLE_FILE, LandedFile, Separator
from civic_metrics.sources.stretches import split_at_item_boundaries
from civic_metrics.sources.text_files import (
    Files,
    resolve_files,
    has_too_few_splits,
    read_large_file_heads,
    map_blocks,
    scan_blocks,
    repartition_blocks,
)
from civic_metrics.sources.yaml_markup import (
    FLOW_SEPARATOR,
    PARSED,
    UNFINISHED,
    WAITING,
)
from civic_metrics.storage import materialize, scratch_space

Separators = Mapping[LandedFile, Separator]

# Approximate bytes of YAML a task parses at a time. The resulting Python objects use many times more memory.
BATCH_BYTES = 2**21

_PART_KEY_COLUMNS = ["file", "place"]
_TEXT_COLUMNS = ["data", "separator", "is_last"]
_ANCHORS_SCHEMA = "MAP<STRING, BINARY>"


def with_records(
    documents: DataFrame,
    schema: str,
    root: str | None = None,
    text_column: str = "body",
) -> DataFrame:
    """Add `records`: each document's top-level list, or the list under the key `root`, with items cast to `schema`.

    The column is null if the document is missing, malformed or has no such list. Scalars are read as raw
    strings and cast by Spark, so `007`, `no` and `2020-01-01` are preserved in string fields.
    """
    list_type = ArrayType(DataType.fromDDL(schema))
    parse = _make_parser_udf(
        partial(yaml_markup.parse_list, list_type=list_type, root=root),
        _with_string_leaves(list_type),
    )
    return compute_once(
        documents, records=parse(try_validate_utf8(text_column)).try_cast(list_type)
    )


def read_yaml_lists(
    spark: SparkSession, folder: str, schema: str, only: Files | None = None
) -> DataFrame:
    """Read each `record` of the YAML lists under `folder`, with `seq` ordered by file name and list position.

    A file without a parseable list produces only a single `rejected` row.
    """
    parts = parse_in_parts(spark, resolve_files(spark, folder, only), schema)
    failed_files = parts.where(col("records").isNull()).select("file").distinct()
    valid_parts = (
        parts
        if failed_files.isEmpty()
        else parts.join(failed_files, "file", "left_anti")
    )
    rows = explode_in_order(valid_parts, "records", _PART_KEY_COLUMNS).select(
        "seq", "record"
    )
    return union_all([rows, failed_files.select(struct("file").alias(REJECTED))])


def read_yaml_records(
    spark: SparkSession, path: str, schema: str, order: str | None = None
) -> DataFrame:
    """Read YAML records, with a leading position column named `order` if given. Raise if any file is unparseable."""
    parts = parse_in_parts(spark, resolve_files(spark, path, None), schema)
    if failed_part := parts.where(col("records").isNull()).select("file").first():
        raise ValueError(f"No readable list of records in {path}: {failed_part.file}")
    if order:
        return explode_in_order(parts, "records", _PART_KEY_COLUMNS).select(
            col("seq").alias(order), "record.*"
        )
    return parts.select(inline("records"))


def parse_in_parts(spark: SparkSession, files: Files, schema: str) -> DataFrame:
    """Return the materialized `records` of each part, keyed by `file` and `place`; null if the part is unparseable.

    Blocks are parsed as they are read. A file is reread only if some of its blocks cannot be parsed independently.
    """
    # Each row is a whole block, so a default-sized Arrow batch would hold most of an input split.
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    ):
        return _parse_file_parts(spark, files, ArrayType(DataType.fromDDL(schema)))


def _parse_file_parts(
    spark: SparkSession, files: Files, list_type: ArrayType
) -> DataFrame:
    heads = read_large_file_heads(spark, files)
    separators = {
        file: (
            yaml_markup.detect_item_separator(heads[file])
            if file in heads
            else WHOLE_FILE
        )
        for file in files
    }
    non_flow_separators = {
        file: separator
        for file, separator in separators.items()
        if separator != FLOW_SEPARATOR
    }
    parts = with_file_order(_parse_blocks(spark, non_flow_separators, list_type), files)

    is_self_contained = (col("status") == PARSED) & (
        col("is_last") == (col("place") == col("places"))
    )
    files_to_reparse = (
        parts.where(col("separator").isNotNull() & ~is_self_contained)
        .select("file")
        .distinct()
    )
    names_to_reparse = (
        {row.file for row in files_to_reparse.collect()} if heads else set()
    )
    fallback_separators = {
        file: separator
        for file, separator in separators.items()
        if file.name in names_to_reparse or file not in non_flow_separators
    }
    if not fallback_separators:
        return parts.select(*_PART_KEY_COLUMNS, "records")
    with scratch_space(spark) as materialize_result:
        resolved_parts = _resolve_anchors(
            _merge_incomplete_parts(
                _materialize_parts(spark, fallback_separators), list_type
            ),
            list_type,
        )
        resolved_parts = materialize_result(
            resolved_parts.select(*_PART_KEY_COLUMNS, "records"), "yaml-parts"
        )
    return resolved_parts.unionByName(
        parts.join(files_to_reparse, "file", "left_anti").select(resolved_parts.columns)
    )


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    return StringType()


def _require_yaml() -> None:
    if yaml_markup.yaml is None:
        raise ImportError("Reading YAML needs the PyYAML package.")


def _make_parser_udf(
    parse_fn: Callable, result_type: DataType
) -> Callable[..., Column]:
    _require_yaml()
    arrow_type = to_arrow_type(result_type)

    def parse_slice(columns: Sequence[pa.Array], start: int, end: int) -> pa.Array:
        # The many short-lived YAML nodes would trigger garbage collections that double the runtime and free nothing.
        gc.disable()
        try:
            return pa.array(
                list(
                    map(
                        parse_fn, *(column[start:end].to_pylist() for column in columns)
                    )
                ),
                arrow_type,
            )
        finally:
            gc.enable()

    @arrow_udf(result_type)
    def parse_yaml_records(*columns: pa.Array) -> pa.Array:
        slice_ids = (
            np.cumsum(
                pc.binary_length(columns[0]).fill_null(0).to_numpy(), dtype=np.int64
            )
            // BATCH_BYTES
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(),
            len(slice_ids),
        ]
        return pa.concat_arrays(
            [parse_slice(columns, start, end) for start, end in pairwise(boundaries)]
        )

    return parse_yaml_records


def _build_part_schema(list_type: ArrayType) -> StructType:
    result_schema = DataType.fromDDL(
        f"status STRING, needs ARRAY<STRING>, defined {_ANCHORS_SCHEMA}"
    )
    return result_schema.add("records", _with_string_leaves(list_type))


def _parse_parts(
    parts: DataFrame, list_type: ArrayType, shares: bool = True
) -> DataFrame:
    """Add the `parse_part` result columns to each part, using the anchors in the `known` column if present."""
    parse = _make_parser_udf(
        partial(yaml_markup.parse_part, list_type=list_type, shares=shares),
        _build_part_schema(list_type),
    )
    known_anchors = (
        col("known") if "known" in parts.columns else lit(None).cast(_ANCHORS_SCHEMA)
    )
    parsed = compute_once(parts, parsed=parse(*_TEXT_COLUMNS, known_anchors)).select(
        *parts.drop("known").columns, "parsed.*"
    )
    return parsed.withColumn("records", col("records").try_cast(list_type))


def _read_blocks(
    separators: Separators, read_fn: Callable[[Files, Separator], DataFrame]
) -> DataFrame:
    def scan(separator: Separator) -> DataFrame:
        blocks = read_fn(
            [
                file
                for file, file_separator in separators.items()
                if file_separator == separator
            ],
            separator,
        )
        return blocks.withColumn("separator", lit(separator).cast("string"))

    return union_all(map(scan, dict.fromkeys(separators.values()) or [WHOLE_FILE]))


def _parse_blocks(
    spark: SparkSession, separators: Separators, list_type: ArrayType
) -> DataFrame:
    """Parse each block independently with `parse_part`, using one Python worker per task regardless of file size."""
    _require_yaml()
    if has_too_few_splits(spark, list(separators)):
        blocks = repartition_blocks(
            _read_blocks(separators, partial(scan_blocks, spark))
        )
        return _parse_parts(blocks, list_type, shares=False).drop("data")

    def read_and_parse(files: Files, separator: Separator) -> DataFrame:
        parse = partial(
            yaml_markup.parse_part,
            separator=separator,
            known=None,
            list_type=list_type,
            shares=False,
        )
        return map_blocks(spark, files, separator, parse, _build_part_schema(list_type))

    return _read_blocks(separators, read_and_parse).withColumn(
        "records", col("records").try_cast(list_type)
    )


def _materialize_parts(spark: SparkSession, separators: Separators) -> DataFrame:
    """Read the raw text of each part, re-splitting blocks of flow-style lists at item boundaries."""
    blocks = with_file_order(
        _read_blocks(separators, partial(scan_blocks, spark)), list(separators)
    )
    is_flow = col("separator") == FLOW_SEPARATOR
    parts = (
        blocks.where(~is_flow)
        .withColumn("is_last", col("place") == col("places"))
        .select(*_PART_KEY_COLUMNS, *_TEXT_COLUMNS)
    )
    if FLOW_SEPARATOR not in separators.values():
        return parts
    segments = split_at_item_boundaries(
        blocks.where(is_flow), yaml_markup.scan_flow_block, ["file", "separator"]
    )
    return parts.unionByName(segments.withColumnRenamed("stretch", "place"))


def _merge_incomplete_parts(parts: DataFrame, list_type: ArrayType) -> DataFrame:
    """Parse the parts, merging any that end mid-item with the following parts and doubling the lookahead each pass."""
    parsed = materialize(
        _parse_parts(parts.repartition(*_PART_KEY_COLUMNS), list_type), "yaml-parts"
    )
    lookahead = 1
    is_unfinished = col("status") == UNFINISHED
    file_window = Window.partitionBy("file").orderBy("place")
    while not parsed.where(is_unfinished).isEmpty():
        is_continuation = (
            count_if(is_unfinished).over(file_window.rowsBetween(-lookahead, -1)) > 0
        )
        flagged = parsed.select(
            *_PART_KEY_COLUMNS, "status", is_continuation.alias("follows")
        )
        flagged = flagged.withColumn(
            "first", F.max(when(~col("follows"), col("place"))).over(file_window)
        )
        merge_groups = flagged.where(is_unfinished | col("follows")).select(
            *_PART_KEY_COLUMNS, "first"
        )
        ordered_texts = sort_array(
            collect_list(struct("place", col("data").cast("string").alias("text")))
        )["text"]
        merged = (
            parsed.join(merge_groups, _PART_KEY_COLUMNS)
            .groupBy("file", "separator", "first")
            .agg(
                array_join(ordered_texts, "").cast("binary").alias("data"),
                bool_or("is_last").alias("is_last"),
            )
        )
        reparsed = _parse_parts(merged.withColumnRenamed("first", "place"), list_type)
        parsed = materialize(
            parsed.join(merge_groups, _PART_KEY_COLUMNS, "left_anti").unionByName(
                reparsed
            ),
            "yaml-parts",
        )
        lookahead *= 2
    return parsed


def _resolve_anchors(parsed: DataFrame, list_type: ArrayType) -> DataFrame:
    """Reparse each `WAITING` part once the anchors it references are resolved.

    This takes one pass, plus one for each level of anchors whose values reference an anchor in an earlier part.
    """
    resolved_dfs = []
    is_waiting = col("status") == WAITING
    while not (waiting_parts := parsed.where(is_waiting)).isEmpty():
        definitions = union_all([*resolved_dfs, parsed]).select(
            *_PART_KEY_COLUMNS, explode("defined").alias("name", "value")
        )
        references = waiting_parts.select(
            *_PART_KEY_COLUMNS, explode("needs").alias("name")
        )
        occurrences = union_all(
            [references, definitions.withColumn("definition", struct("name", "value"))]
        )
        # An alias resolves to the most recent preceding anchor with the same name.
        preceding_window = (
            Window.partitionBy("file", "name")
            .orderBy("place")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        with_latest_definition = occurrences.withColumn(
            "latest", last("definition", ignorenulls=True).over(preceding_window)
        )
        anchors_by_part = (
            with_latest_definition.where(col("definition").isNull())
            .groupBy(*_PART_KEY_COLUMNS)
            .agg(
                map_from_entries(collect_list("latest")).alias("known"),
                bool_and(
                    col("latest").isNull() | col("latest.value").isNotNull()
                ).alias("ready"),
            )
        )
        anchors_by_part = materialize(
            anchors_by_part.where("ready").drop("ready"), "yaml-anchors"
        )
        reparsed = _parse_parts(
            waiting_parts.select(*_PART_KEY_COLUMNS, *_TEXT_COLUMNS).join(
                anchors_by_part, _PART_KEY_COLUMNS
            ),
            list_type,
        )
        resolved_dfs.append(parsed.where(~is_waiting))
        parsed = materialize(
            waiting_parts.join(
                anchors_by_part, _PART_KEY_COLUMNS, "left_anti"
            ).unionByName(reparsed),
            "yaml-parts",
        )
    return union_all([*resolved_dfs, parsed])
