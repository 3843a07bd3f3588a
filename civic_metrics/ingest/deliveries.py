"""Raw tables that ingest landed files in batches (deliveries) and track ingestion progress per file.

Each delivery is written to a hidden staging directory with its file manifest, then committed by renaming it into the
table. Commits are therefore atomic for readers, and an interrupted run needs no cleanup. Each table supports only one
writer at a time.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    count,
    explode,
    when,
    xxhash64,
)

from civic_metrics.execution import run_concurrently
from civic_metrics.operators.joins import create_local_df
from civic_metrics.operators.ordering import keep_last
from civic_metrics.sources.file_order import with_file_order
from civic_metrics.sources.landed_files import (
    LandedFile,
    make_file_resolver,
    list_files,
    scan_text,
)
from civic_metrics.sources.tables import VERSION_COLUMN, FULL_LOAD_SUFFIX
from civic_metrics.sources.text_files import Files
from civic_metrics.storage import (
    exists,
    glob_names,
    rename,
    scratch_space,
    get_size_and_mtime,
)

ADDED_SUFFIX = "-added"
FILE_LIST = "_landed/files"
FILE_SCHEMA = (
    "uri STRING, size BIGINT, modified BIGINT, lines BIGINT, fingerprint BIGINT"
)


class Fingerprint(NamedTuple):
    """A file's line count, with order-sensitive checksums of all its lines and of the already ingested prefix."""

    lines: int = 0
    of_all_lines: int | None = None
    of_taken_lines: int | None = None


class IngestedFile(NamedTuple):
    """The state of a file at ingestion time. All fields are None if the file has since moved to another path."""

    size: int | None = None
    modified: int | None = None
    lines: int | None = None
    fingerprint: int | None = None


class PendingFiles(NamedTuple):
    """The `files` for the next delivery, whether it is a full load (`whole`), and the subset that was `rewritten`."""

    files: Files
    whole: bool
    rewritten: Files


def fingerprints(spark: SparkSession, files: Files) -> dict[LandedFile, Fingerprint]:
    """Read `files` in splits and hash each line with its line number, so both edits and reordering are detected."""
    if not files:
        return {}
    resolve_file = make_file_resolver(files)
    line_hash = xxhash64("place", "line")
    ingested_line_hash = when(col("place") <= col("taken_lines"), line_hash)
    with scratch_space(spark):
        lines_df = with_file_order(
            scan_text(spark, files).select(
                "uri", "split", xxhash64("text").alias("line")
            ),
            files,
        )
        file_stats = (
            lines_df.groupBy("uri")
            .agg(count("*"), bit_xor(line_hash), bit_xor(ingested_line_hash))
            .collect()
        )
    return dict.fromkeys(files, Fingerprint()) | {
        resolve_file(uri): Fingerprint(*stats) for uri, *stats in file_stats
    }


def detect_moved_files(
    spark: SparkSession, current_files: Files, manifest: Mapping[str, IngestedFile]
) -> dict[str, IngestedFile]:
    """Detect renamed files and return the `manifest` updates for their old and new paths.

    A file counts as moved if it is no longer at its old path and a new or changed path matches its size, mtime and
    content. A copy whose original still exists is treated as a separate file.
    """
    metadata_by_uri = {file.uri: _size_and_mtime(file) for file in current_files}
    changed_files = [
        file
        for file in current_files
        if _size_and_mtime(file)
        != _size_and_mtime(manifest.get(file.uri, IngestedFile()))
    ]
    new_metadata = set(map(_size_and_mtime, changed_files))
    old_uris_by_state = defaultdict(list)

    def is_missing_or_changed(uri: str) -> bool:
        return (
            metadata_by_uri[uri] != _size_and_mtime(manifest[uri])
            if uri in metadata_by_uri
            else not exists(spark, unquote(uri))
        )

    for uri, state in sorted(manifest.items()):
        if _size_and_mtime(state) in new_metadata and is_missing_or_changed(uri):
            old_uris_by_state[state].append(uri)
    old_metadata = set(map(_size_and_mtime, old_uris_by_state))
    tombstones = {}
    moved_entries = {}
    for file, fingerprint in fingerprints(
        spark, [file for file in changed_files if _size_and_mtime(file) in old_metadata]
    ).items():
        if old_uris := old_uris_by_state[state := _to_ingested_file(file, fingerprint)]:
            tombstones[old_uris.pop()], moved_entries[file.uri] = IngestedFile(), state
    return tombstones | moved_entries


def _size_and_mtime(file: LandedFile | IngestedFile) -> tuple:
    return file.size, file.modified


def _to_ingested_file(file: LandedFile, fingerprint: Fingerprint) -> IngestedFile:
    return IngestedFile(
        *_size_and_mtime(file), fingerprint.lines, fingerprint.of_all_lines
    )


@dataclass(frozen=True)
class RawTable:
    """A Parquet table at `path`, partitioned by delivery and then optionally by `partition_column`."""

    spark: SparkSession
    path: str
    partition_column: str | None = None

    def due_files(
        self,
        landing_paths: Sequence[str],
        snapshot: bool = False,
        line_based: bool = False,
    ) -> PendingFiles | None:
        """Return the files to ingest under `landing_paths`, regardless of name or mtime, or None if nothing is new.

        A file whose ingested prefix is unchanged resumes after that prefix. Any other content change, including
        reordered lines or a revert to older content, counts as a rewrite and the file is ingested again in full.
        Only files whose size or mtime has changed are read for comparison. Files that were only renamed or touched
        are skipped, and their manifest entries are committed immediately so the next run does not need to read them.

        A `snapshot` table must mirror the current files, so all of them are compared and any change triggers a full
        load. If it is `line_based`, lines added after all previously ingested lines are appended instead.
        """
        current_files = list_files(self.spark, *landing_paths)
        manifest = self._taken_files(None if snapshot else current_files)
        manifest_updates = (
            {} if snapshot else detect_moved_files(self.spark, current_files, manifest)
        )
        ingested = {
            uri: state
            for uri, state in (manifest | manifest_updates).items()
            if state.size
        }

        def can_skip(file: LandedFile) -> bool:
            return not snapshot and _size_and_mtime(file) == _size_and_mtime(
                ingested[file.uri]
            )

        candidates = [
            file
            for file in current_files
            if file.uri not in ingested or not can_skip(file)
        ]
        resumed_files = {
            file: file._replace(taken_lines=ingested[file.uri].lines or 0)
            for file in candidates
            if file.uri in ingested
        }
        file_fingerprints = fingerprints(
            self.spark,
            [
                file
                for file in resumed_files.values()
                if file.size >= ingested[file.uri].size
            ],
        )
        pending, rewritten = [], []
        for file in candidates:
            resumed = resumed_files.get(file)
            if not (
                resumed in file_fingerprints
                and resumed.taken_lines
                and file_fingerprints[resumed].of_taken_lines
                == ingested[file.uri].fingerprint
            ):
                pending.append(file)
                rewritten += [file] if file.uri in manifest else []
            elif file_fingerprints[resumed].lines > resumed.taken_lines:
                pending.append(resumed)
            else:
                manifest_updates[file.uri] = _to_ingested_file(
                    file, file_fingerprints[resumed]
                )

        if snapshot:
            prefix_uris = [file.uri for file in current_files[: len(ingested)]]
            is_prefix_unchanged = not rewritten and set(prefix_uris) == set(ingested)
            can_append = line_based and set(prefix_uris[:-1]).isdisjoint(
                file.uri for file in pending
            )
            if not is_prefix_unchanged or (pending and not can_append):
                return PendingFiles(current_files, True, rewritten)
        elif manifest_updates:
            self.commit(self._record(manifest_updates, self._staging_folder()))
        return PendingFiles(pending, False, rewritten) if pending else None

    def stage(self, df: DataFrame, files: Files) -> str:
        """Write `df` and a manifest of its source `files` to a hidden staging directory and return its path.

        Raises OSError if a file has changed since it was listed, as its rows might not match its fingerprint.
        """
        staging_dir = self._staging_folder()
        actions = {
            "rows": lambda: df.write.parquet(
                staging_dir, partitionBy=self.partition_column
            ),
            "fingerprints": lambda: fingerprints(self.spark, files),
        }
        file_fingerprints = run_concurrently(self.spark, actions)["fingerprints"]
        for file in files:
            if get_size_and_mtime(self.spark, file.uri) != _size_and_mtime(file):
                raise OSError(
                    f"{file.uri} changed while it was being read; run again once it has landed."
                )
        return self._record(
            {
                file.uri: _to_ingested_file(file, fingerprint)
                for file, fingerprint in file_fingerprints.items()
            },
            staging_dir,
        )

    def commit(self, staging_dir: str, is_full_load: bool = False) -> None:
        """Commit a staged delivery, appending it to earlier deliveries or superseding them if `is_full_load` is set."""
        deliveries = self._deliveries()
        version = (
            int(deliveries[-1].partition("=")[2].partition("-")[0]) + 1
            if deliveries
            else 1
        )
        rename(
            self.spark,
            staging_dir,
            f"{self.path}/{VERSION_COLUMN}={version:010d}{FULL_LOAD_SUFFIX if is_full_load else ADDED_SUFFIX}",
        )

    def exists(self) -> bool:
        """Check whether any delivery has been committed."""
        return bool(self._deliveries())

    def _deliveries(self) -> list[str]:
        """List the directory names of deliveries that have not been superseded by a full load."""
        names = glob_names(
            self.spark,
            f"{self.path}/{VERSION_COLUMN}=*{{{ADDED_SUFFIX},{FULL_LOAD_SUFFIX}}}",
        )
        return names[
            max(
                (
                    index
                    for index, name in enumerate(names)
                    if name.endswith(FULL_LOAD_SUFFIX)
                ),
                default=0,
            ) :
        ]

    def _staging_folder(self) -> str:
        return f"{self.path}/_staged/{uuid.uuid4().hex}"

    def _record(self, states: Mapping[str, IngestedFile], staging_dir: str) -> str:
        """Write the file manifest for a staged delivery, which may have no data rows, and return `staging_dir`."""
        entries = [(uri, *state) for uri, state in states.items()]
        create_local_df(self.spark, entries, FILE_SCHEMA).write.parquet(
            f"{staging_dir}/{FILE_LIST}"
        )
        return staging_dir

    def _taken_files(self, files: Files | None) -> dict[str, IngestedFile]:
        """Return the latest ingested state per path, optionally filtered to match `files` by path or size and mtime."""
        manifest_paths = [
            f"{self.path}/{name}/{FILE_LIST}" for name in self._deliveries()
        ]
        if not manifest_paths:
            return {}
        manifest_df = (
            self.spark.read.schema(FILE_SCHEMA)
            .parquet(*manifest_paths)
            .withColumn("list", col("_metadata.file_path"))
        )
        latest_df = keep_last(manifest_df, ["uri"], "list").dropna(subset="size")
        if files is not None:
            join_keys = {
                key
                for file in files
                for key in (file.uri, f"{file.size} {file.modified}")
            }
            latest_df = latest_df.withColumn(
                "clue", explode(array("uri", concat_ws(" ", "size", "modified")))
            )
            latest_df = latest_df.join(
                create_local_df(self.spark, zip(join_keys), "clue STRING"),
                "clue",
                "semi",
            )
        return {
            uri: IngestedFile(*state)
            for uri, *state in latest_df.select("uri", *IngestedFile._fields).collect()
        }
