"""List landed files, including those Spark treats as hidden, and read exactly the listed files."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from civic_metrics.operators.joins import union_all
from civic_metrics.storage import walk_files
from civic_metrics.swaps import VERSIONS_FOLDER, resolve_readable_path

# Artifacts that writers leave next to their data: markers, checksums, temporary files and previous versions.
IGNORED_FILES_PATTERN = re.compile(
    rf"_SUCCESS|_temporary|_spark_metadata|{VERSIONS_FOLDER}|\.spark-staging-.*|\..+\.crc|.*\._COPYING_",
    re.DOTALL,
)

# Sentinel separator: read each file as a single row.
WHOLE_FILE = None

Separator = str | None

_CHUNK_SCHEMA = "uri STRING, split BIGINT, ends_file BOOLEAN, text STRING"
_CHUNK_COLUMNS = (
    "_metadata.file_path AS uri",
    "_metadata.file_block_start AS split",
    "_metadata.file_block_start + _metadata.file_block_length >= _metadata.file_size AS ends_file",
    "value AS text",
)


class LandedFile(NamedTuple):
    """A file with its `name` relative to the listed directory and its modification time in microseconds.

    Line-based readers skip the first `taken_lines` lines, which an earlier run has already ingested.
    """

    uri: str
    name: str
    size: int
    modified: int
    taken_lines: int = 0

    @property
    def address(self) -> str:
        """The URI that Spark reads. Spark skips names starting with `_` or `.`, so those files get a ViewFs alias."""
        basename = self.name.rpartition("/")[2]
        if basename[0] not in "_.":
            return self.uri
        # Keep the extension, which Spark uses to detect compression.
        extension = re.search(r"(\.[a-z0-9]+)?\Z", basename)[0]
        return f"viewfs://landed/{sha256(self.uri.encode()).hexdigest()}{extension}"


def list_files(spark: SparkSession, *paths: str) -> list[LandedFile]:
    """Recursively list the non-empty files at each of `paths`, sorted by name, without opening them.

    Entries matching `IGNORED_FILES_PATTERN` are excluded.
    """
    listings = (
        sorted(
            walk_files(
                spark,
                resolve_readable_path(spark, path),
                IGNORED_FILES_PATTERN.fullmatch,
            )
        )
        for path in paths
    )
    return [
        LandedFile(uri, name, size, modified)
        for files in listings
        for name, uri, size, modified in files
        if size
    ]


def scan_text(
    spark: SparkSession,
    files: Sequence[LandedFile],
    separator: Separator | Callable[[LandedFile], Separator] = "\n",
) -> DataFrame:
    """Read `files` as text chunks split on `separator`, which may vary by file. No other files are opened.

    Each row has the chunk's `text`, its file's `uri`, its input `split` offset, and `ends_file` for the last split.
    """
    files_by_separator = defaultdict(list)
    for file in files:
        files_by_separator[
            separator(file) if callable(separator) else separator
        ].append(file)
    if not files_by_separator:
        return spark.createDataFrame([], _CHUNK_SCHEMA).limit(0)
    return union_all(
        _scan(spark, group, sep) for sep, group in files_by_separator.items()
    )


def make_file_resolver(files: Sequence[LandedFile]) -> Callable[[str], LandedFile]:
    """Return a function that maps a `uri` from `scan_text` back to its `LandedFile`."""

    def normalize_uri(uri: str) -> tuple[str, str]:
        parts = urlsplit(uri)
        return parts.netloc, unquote(parts.path)

    files_by_uri = {normalize_uri(file.address): file for file in files}
    return lambda uri: files_by_uri[normalize_uri(uri)]


def _scan(
    spark: SparkSession, files: Sequence[LandedFile], separator: Separator
) -> DataFrame:
    # Escape special characters because Spark treats paths as glob patterns.
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file.address)) for file in files
    ]
    reader = spark.read.options(**_file_system_options(files))
    df = reader.text(
        paths,
        wholetext=separator is WHOLE_FILE,
        lineSep=separator,
        recursiveFileLookup=True,
    )
    return df.selectExpr(*_CHUNK_COLUMNS)


def _file_system_options(files: Sequence[LandedFile]) -> dict[str, str]:
    """Build per-read Hadoop options with a ViewFs mount table that maps each alias to its file without copying it."""
    options = {
        "fs.viewfs.impl.disable.cache": "true",
        "fs.viewfs.enable.inner.cache": "false",
    }
    for file in files:
        if file.address != file.uri:
            options[
                f"fs.viewfs.mounttable.landed.link.{urlsplit(file.address).path}"
            ] = file.uri
    if any(":" in file.name for file in files):
        # The default LocalFileSystem cannot build a checksum path for a file name that contains a colon.
        options |= {
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
    return options
