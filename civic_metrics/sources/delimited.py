"""Readers for CSV and TSV files with a header row.

A lightweight pre-scan finds each file's header and detects multiline quoted cells. Rows are then parsed directly from
the files, with one task per split. Lines are materialized and numbered only when their order is requested or needed to
reassemble multiline records; a file small enough for one task has its quotes resolved in that task. The result never
depends on the read strategy or on split boundaries.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    bool_or,
    col,
    count_if,
    explode,
    get,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from civic_metrics.operators.columns import compute_once
from civic_metrics.operators.joins import create_local_df, join_dimension, union_all
from civic_metrics.sources.file_order import with_file_order
from civic_metrics.sources.landed_files import (
    WHOLE_FILE,
    LandedFile,
    make_file_resolver,
    scan_text,
)
from civic_metrics.sources.quoting import (
    ends_in_quotes,
    join_quoted_lines,
    split_cells,
    split_records,
)
from civic_metrics.sources.text_files import ONE_TASK_BYTES, Files, resolve_files
from civic_metrics.storage import read_first_line

# Distinct headers are collected on the driver. Above this limit, the files are assumed to have no header row.
MAX_HEADERS = 1000


class _FileMetadata(NamedTuple):
    """Pre-scan results for one file. `uri` is the file's path as reported by Spark scans."""

    uri: str
    header: bytes
    spans_lines: bool
    repeats_header: bool


class DelimitedFileSet:
    """The UTF-8 files at `path`, or the subset given by `only`. `headers` holds the column names of each layout.

    If `quoted` is false, quotes are treated as literal characters.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        separator: str = ",",
        quoted: bool = True,
        only: Files | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.separator = separator
        self.quoted = quoted
        self._surveys = self._survey(resolve_files(spark, path, only))
        if not self._surveys and only is None:
            raise ValueError(f"The files at {path} must start with a header line.")
        self._header_texts = list(
            dict.fromkeys(metadata.header for metadata in self._surveys.values())
        )
        parsed_headers = self._evaluate(self._header_texts, self._cells())
        self.headers = [
            [name or f"_c{index}" for index, name in enumerate(names)]
            for names in parsed_headers
        ]

    def places(self, *names: str, exact: bool = False) -> list[int]:
        """Return, for each header, the column index of the first of `names` it contains, or -1 if it has none.

        Unless `exact` is set, each name falls back to a case-insensitive match. An ambiguous match raises an error.
        """

        def find_index(header: list[str]) -> int:
            for name in names:
                for normalize in (str,) if exact else (str, str.lower):
                    matches = [
                        index
                        for index, column in enumerate(header)
                        if normalize(column) == normalize(name)
                    ]
                    if len(matches) > 1:
                        raise ValueError(
                            f"{self.path} has several columns that could be {name!r} among {header}."
                        )
                    if matches:
                        return matches[0]
            return -1

        return list(map(find_index, self.headers))

    def require(self, name: str, places: Sequence[int]) -> None:
        """Raise if the indices in `places` show that column `name` is missing from any header."""
        if -1 in places:
            raise ValueError(
                f"{self.path} has no column {name!r} among its headers {self.headers[places.index(-1)]}."
            )

    def other_places(
        self, declared: Mapping[str, Sequence[int]]
    ) -> dict[str, list[int]]:
        """Return the indices of all columns not in `declared`. Case-insensitive name clashes get a numeric suffix."""
        extra_columns = {}
        for layout, header in enumerate(self.headers):
            used_names, used_indices = {name.lower() for name in declared}, {
                idx[layout] for idx in declared.values()
            }
            for index in sorted(set(range(len(header))) - used_indices):
                candidates = chain(
                    [header[index]],
                    (f"{header[index]}_{suffix}" for suffix in count(2)),
                )
                name = next(
                    candidate
                    for candidate in candidates
                    if candidate.lower() not in used_names
                )
                used_names.add(name.lower())
                extra_columns.setdefault(
                    name.lower(), (name, [-1] * len(self.headers))
                )[1][layout] = index
        return dict(extra_columns.values())

    @staticmethod
    def by_layout(places: Sequence[int]) -> Column:
        """Select the index in `places` that matches each row's layout in the output of `rows`."""
        return (
            lit(list(places))[col("layout")]
            if len(set(places)) > 1
            else lit(max(places, default=-1))
        )

    def cell(self, places: Sequence[int]) -> Column:
        """Extract a column's string value from the output of `rows`; null if missing, or empty and unquoted."""
        return get("cells", self.by_layout(places))

    def rows(self, numbered: bool = False) -> DataFrame:
        """Return each record's `cells` and `layout`, plus its `seq` if `numbered`. Empty lines are skipped."""
        direct_files = []
        whole_files = []
        numbered_files = []
        for file, metadata in self._surveys.items():
            if numbered or file.taken_lines:
                numbered_files.append(file)
            elif metadata.spans_lines or metadata.repeats_header:
                (whole_files if file.size <= ONE_TASK_BYTES else numbered_files).append(
                    file
                )
            else:
                direct_files.append(file)
        text = col("text")
        position = col("place")
        dfs = []
        if whole_files:
            dfs.append(self._whole_file_records(whole_files).where(position > 1))
        if numbered_files or numbered:
            multiline = {
                file for file in numbered_files if self._surveys[file].spans_lines
            }
            dfs.append(
                self._numbered_records(numbered_files, multiline).where(
                    position > greatest("taken_lines", lit(1))
                )
            )
        if direct_files or not dfs:
            dfs.append(
                scan_text(self.spark, direct_files).where(
                    ~_matches_any_line(self._header_texts)
                )
            )
        records = union_all(dfs).where(~text.isin("", "\r"))
        return compute_once(self._with_layout(records), cells=self._cells())

    def _cells(self) -> Column:
        return split_cells(col("text"), self.separator, self.quoted)

    def _is_unfinished(self) -> Column:
        return (
            ends_in_quotes(col("text"), self.separator) if self.quoted else lit(False)
        )

    def _evaluate(self, texts: Sequence[bytes], expression: Column) -> list:
        texts_df = create_local_df(self.spark, zip(texts), "text BINARY").select(
            col("text").cast("string")
        )
        return [row[0] for row in texts_df.select(expression).collect()]

    def _with_layout(self, records: DataFrame) -> DataFrame:
        if len(self.headers) < 2:
            return records.withColumn("layout", lit(0))
        layouts = [
            (metadata.uri, self._header_texts.index(metadata.header))
            for metadata in self._surveys.values()
        ]
        return join_dimension(
            records,
            create_local_df(self.spark, layouts, "uri STRING, layout INT"),
            ["uri"],
        )

    def _numbered_records(
        self, files: Files, multiline: Collection[LandedFile]
    ) -> DataFrame:
        """Return records with the `seq` of their last line and the `place` of their first.

        `multiline` lists the files that contain multiline records.
        """
        if any(file.size > ONE_TASK_BYTES for file in multiline):
            return join_quoted_lines(
                with_file_order(scan_text(self.spark, files), files), self.separator
            )
        lines = scan_text(self.spark, [file for file in files if file not in multiline])
        if not multiline:
            return with_file_order(lines, files)
        # Pad each record with one empty row per embedded newline, so its numbering matches the line-joining path.
        newline_count = regexp_count("text", lit("\n"))
        padded = explode(
            array_append(array_repeat(lit(""), newline_count), col("text"))
        )
        records = self._whole_file_records(list(multiline)).select(
            "uri", "split", padded.alias("text")
        )
        return with_file_order(union_all([lines, records]), files).withColumn(
            "place", col("place") - newline_count
        )

    def _whole_file_records(self, files: Files) -> DataFrame:
        return split_records(scan_text(self.spark, files, WHOLE_FILE), self.separator)

    def _survey(self, files: Files) -> dict[LandedFile, _FileMetadata]:
        """Collect file metadata by scanning with the first file's header, and rescan if other headers are found."""
        if not files:
            return {}
        resolve_file, lines = make_file_resolver(files), scan_text(self.spark, files)
        lines = lines.withColumn(
            "read", when(col("split") == 0, monotonically_increasing_id())
        )

        def collect_stats(headers: Collection[bytes]) -> dict:
            stats_df = lines.groupBy("uri").agg(
                min_by(xxhash64("text"), "read").alias("kind"),
                bool_or(self._is_unfinished()).alias("spans_lines"),
                (count_if(_matches_any_line(headers)) > 1).alias("repeats_header"),
            )
            return {resolve_file(row.uri): row for row in stats_df.collect()}

        stats = collect_stats([read_first_line(self.spark, files[0].uri)])
        sample_files = {row.kind: file for file, row in stats.items()}
        if len(sample_files) > MAX_HEADERS:
            raise ValueError(f"The files at {self.path} must start with a header line.")
        first_lines = {
            line_hash: read_first_line(self.spark, file.uri)
            for line_hash, file in sample_files.items()
        }
        if len(first_lines) > 1:
            stats = collect_stats(first_lines.values())

        headers = {
            file: first_lines[stats[file].kind] for file in files if file in stats
        }
        unclosed = dict(
            zip(
                first_lines.values(),
                self._evaluate(list(first_lines.values()), self._is_unfinished()),
            )
        )
        if multiline_files := [
            file for file, header in headers.items() if unclosed[header]
        ]:
            headers_df = self._numbered_records(
                multiline_files, set(multiline_files)
            ).where(col("place") == 1)
            headers |= {
                resolve_file(row.uri): row.text.encode() for row in headers_df.collect()
            }
        return {
            file: _FileMetadata(stats[file].uri, header, *stats[file][2:])
            for file, header in headers.items()
        }


def read_string_columns(
    spark: SparkSession, path: str, separator: str = ",", order: str | None = None
) -> DataFrame:
    """Read all columns of UTF-8 files as strings. If `order` is given, append a row position column with that name."""
    file_set = DelimitedFileSet(spark, path, separator)
    columns = [
        file_set.cell(indices).alias(name)
        for name, indices in file_set.other_places({}).items()
    ]
    return file_set.rows(numbered=bool(order)).select(
        *columns, *([col("seq").alias(order)] if order else [])
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    separator: str = ",",
    headers: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
    keep_others: bool = False,
    exact: Collection[str] = (),
    only: Files | None = None,
) -> DataFrame:
    """Read the columns of `schema`, matching them by name to each file's header. Values that fail to cast are null.

    Exact name matches take precedence, with a case-insensitive fallback for columns not listed in `exact`. `headers`
    maps column names to alternative names in the source files. A missing column raises an error unless it is
    `optional` or is `seq`, which is then derived from line order. Undeclared columns are dropped or, with
    `keep_others`, appended as strings.
    """
    fields = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    file_set, headers = (
        DelimitedFileSet(spark, path, separator, only=only),
        headers or {},
    )
    indices = {
        name: file_set.places(headers.get(name, name), name, exact=name in exact)
        for name in fields.names
    }
    numbered = set(indices.get("seq", ())) == {-1}

    def resolve_column(name: str) -> Column:
        if name == "seq" and numbered:
            return col("seq")
        if name not in optional:
            file_set.require(name, indices[name])
        return file_set.cell(indices[name])

    declared = [
        resolve_column(field.name).try_cast(field.dataType).alias(field.name)
        for field in fields
    ]
    extras = file_set.other_places(indices) if keep_others else {}
    return file_set.rows(numbered).select(
        *declared, *[file_set.cell(idx).alias(name) for name, idx in extras.items()]
    )


def _matches_any_line(lines: Collection[bytes]) -> Column:
    return col("text").isin([lit(line).cast("string") for line in lines])
