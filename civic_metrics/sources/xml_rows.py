"""Read XML feeds whose records are rows of named cells."""

from __future__ import annotations

from collections.abc import Mapping
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    min_by,
    struct,
    try_element_at,
    try_validate_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, MapType, StringType

from civic_metrics.functions.text import or_empty
from civic_metrics.operators.columns import compute_once
from civic_metrics.operators.joins import create_local_df, union_all
from civic_metrics.operators.rejects import REJECTED
from civic_metrics.sources.file_order import explode_in_order
from civic_metrics.sources.landed_files import WHOLE_FILE, LandedFile
from civic_metrics.sources.stretches import split_at_item_boundaries
from civic_metrics.sources.text_files import (
    Files,
    resolve_files,
    read_large_file_heads,
    number_chunks,
    scan_blocks,
)
from civic_metrics.sources.xml_markup import (
    detect_encoding,
    parse_rows,
    scan_block,
    tag_opener,
)
from civic_metrics.storage import materialize, scratch_space

# For documents up to this many blocks, splitting takes longer than parsing the whole document.
MAX_UNSPLIT_BLOCKS = 4

_PARSED_SCHEMA = (
    "STRUCT<rows: ARRAY<STRUCT<row_tag: STRING, row_xml: STRING>>, error: STRING>"
)
_FILE_METADATA_COLUMNS = ["file", "subfolders", "fetched_at"]


def read_xml_rows(
    spark: SparkSession, folder: str, only: Files | None = None
) -> DataFrame:
    """Read one row per child of each XML document's root, regardless of tag or declared encoding.

    Each row has `row_tag` and `row_xml`, plus `file`, `subfolders`, `fetched_at` and a gapless `seq` as in
    `number_chunks`. A malformed document produces only a single `rejected` row containing the error.
    """
    parsed = parse_in_segments(spark, resolve_files(spark, folder, only))
    first_error = min_by("parsed.error", "stretch").alias("error")
    failed_files = (
        parsed.where(col("parsed.error").isNotNull()).groupBy("file").agg(first_error)
    )
    rows = explode_in_order(
        parsed.join(failed_files, "file", "left_anti"),
        "parsed.rows",
        ["file", "stretch"],
    )
    return union_all(
        [
            rows.select(*_FILE_METADATA_COLUMNS, "seq", "record.*"),
            failed_files.select(struct("*").alias(REJECTED)),
        ]
    )


def parse_in_segments(spark: SparkSession, files: Files) -> DataFrame:
    """Return the materialized `parsed` result for each `file` and segment index (`stretch`).

    Large documents are split at row boundaries and parsed in parallel. Each segment is prefixed with the document's
    declarations and root tag, so the result is the same as parsing the whole document.
    """
    heads = read_large_file_heads(spark, files, MAX_UNSPLIT_BLOCKS)
    small_files = [file for file in files if file not in heads]
    parsed_small_files = scan_blocks(spark, small_files, WHOLE_FILE).select(
        "uri", "split", _parse_segment(lit(b""))
    )
    parsed = number_chunks(parsed_small_files, small_files).select(
        *_FILE_METADATA_COLUMNS, col("place").alias("stretch"), "parsed"
    )
    encodings = {file: detect_encoding(head) for file, head in heads.items()}
    return (
        parsed.unionByName(_parse_large_files(spark, encodings))
        if encodings
        else parsed
    )


def _parse_segment(head: Column) -> Column:
    parsed_type = to_arrow_type(DataType.fromDDL(_PARSED_SCHEMA))

    @arrow_udf(_PARSED_SCHEMA)
    def parse_xml_rows(
        heads: pa.Array, segments: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(
                map(
                    parse_rows,
                    heads.to_pylist(),
                    segments.to_pylist(),
                    is_last.to_pylist(),
                )
            ),
            parsed_type,
        )

    return parse_xml_rows(head, "data", "is_last").alias("parsed")


def _parse_large_files(
    spark: SparkSession, encodings: Mapping[LandedFile, str]
) -> DataFrame:
    def scan(opener: str) -> DataFrame:
        return scan_blocks(
            spark,
            [
                file
                for file, encoding in encodings.items()
                if tag_opener(encoding) == opener
            ],
            opener,
        )

    encodings_df = create_local_df(
        spark,
        [(file.name, encoding) for file, encoding in encodings.items()],
        "file STRING, encoding STRING",
    )
    with scratch_space(spark) as materialize_result:
        blocks = number_chunks(
            union_all(map(scan, set(map(tag_opener, encodings.values())))),
            list(encodings),
        )
        segments = split_at_item_boundaries(
            blocks.join(encodings_df, "file"),
            scan_block,
            _FILE_METADATA_COLUMNS,
            "encoding",
        )
        segments, is_head = materialize(segments, "xml-stretches"), col("stretch") == 0
        heads = segments.where(is_head & ~col("is_last")).select(
            "file", col("data").alias("head")
        )
        bodies = segments.where(~is_head | col("is_last")).join(heads, "file", "left")
        return materialize_result(
            bodies.select(
                *_FILE_METADATA_COLUMNS,
                "stretch",
                _parse_segment(coalesce("head", lit(b""))),
            ),
            "xml-rows",
        )


def with_cells(rows: DataFrame, xml_column: str = "row_xml") -> DataFrame:
    """Add `cells`, a map from cell name to trimmed text, or null where `xml_column` is malformed.

    A cell is a child of the row element, keyed by its NAME attribute or, failing that, its tag. Duplicate names
    keep the last value. Spark's XML functions either need the tags in advance or fail the task on a truncated record,
    so records are parsed with expat in Arrow batches.
    """

    # Nested functions are pickled by value, so executors do not need the package installed.
    def extract_cells(text: str | None) -> dict[str, str] | None:
        try:
            row = ElementTree.fromstring(text or "")
        except ElementTree.ParseError:
            return None
        return {
            child.get("NAME") or child.tag: (child.text or "").strip() for child in row
        }

    @arrow_udf(MapType(StringType(), StringType()))
    def parse_xml_cells(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_cells(text) for text in texts.to_pylist()],
            pa.map_(pa.string(), pa.string()),
        )

    return compute_once(rows, cells=parse_xml_cells(try_validate_utf8(xml_column)))


def cell(name: str) -> Column:
    """Return the text for `name` in `cells`, or '' if it is empty or missing."""
    return or_empty(try_element_at("cells", lit(name)))
