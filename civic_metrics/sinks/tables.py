"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory and becomes visible only once its empty commit marker exists. Readers resolve the
markers, so they see the table either before or after a write, and an interrupted write needs no cleanup. Nothing is
renamed or deleted, which suits object stores and lets long-running reads finish. A table supports one writer at a time.

A release commits several tables together. Its versions all carry the release name, and their markers take effect only
once a marker with that name exists in `_releases`, next to the tables. Creating that one file publishes them all.
"""

from __future__ import annotations

import posixpath
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from copy import copy
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, substring_index, xxhash64
from pyspark.sql.types import StructType

from civic_metrics.operators.ordering import keep_last
from civic_metrics.storage import create_marker, list_entry_names

WHOLE = "whole"
PARTIAL = "partial"
RELEASED = "release"
MARKERS = "_committed"
RELEASES = "_releases"
KEYS = "_keys"
COLUMNS = "columns"
CHANGES = "changes"
MERGED = "merged"
PART = "key_part"

# A keyed table partition that spans this many directories is compacted by the next write to it.
MAX_LIVE_VERSIONS = 20

# The bitmasks of changed and compacted partitions must fit in the commit marker's file name.
MAX_PARTS = 256


class Version(NamedTuple):
    """A single write: a full snapshot (standalone or in the release named by `attempt`), or an append.

    For a keyed table, `changed` is a bitmask of the modified partitions and `rewrote` marks those also compacted.
    """

    number: int
    extent: str
    attempt: str
    changed: int = 0
    rewrote: int = 0

    @classmethod
    def parse(cls, marker: str) -> Version:
        number, extent, attempt, *masks = marker.split("-")
        return cls(int(number), extent, attempt, *(int(mask, 16) for mask in masks))

    @property
    def marker(self) -> str:
        return (
            f"{self}-{self.changed:x}-{self.rewrote:x}" if self.changed else str(self)
        )

    def __str__(self) -> str:
        return f"{self.number:010d}-{self.extent}-{self.attempt}"


class StoredTable:
    """A table at a stable path that supports full overwrites and appends.

    With a declared `schema`, it reads as empty until the first write. Streaming jobs pass their micro-batch
    ID as `batch_id`, so that reads see only earlier batches and replayed writes are skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._releases: Collection[str] | None = None

    def as_of(self, releases: Collection[str]) -> StoredTable:
        """Return a view of this table pinned to `releases`, ignoring any others that complete later."""
        pinned = copy(self)
        pinned._releases = releases
        return pinned

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._committed())

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        return self._scan(self._live(batch_id))

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with `rows`, even if empty, and return the stored result."""
        if not self.has_batch(batch_id):
            self.commit(self.stage(rows, WHOLE, batch_id))
        return self._scan(self._live(), rows.schema)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append `rows` atomically, without modifying existing files."""
        if not self.has_batch(batch_id):
            self.commit(self.stage(rows, PARTIAL, batch_id))

    def stage(
        self,
        rows: DataFrame,
        extent: str = WHOLE,
        batch_id: int | None = None,
        release: str = "",
    ) -> Version:
        """Write `rows` as an uncommitted version. `release` is required if the version belongs to a release."""
        number = self._next_number() if batch_id is None else batch_id
        return self._write(rows, Version(number, extent, release or uuid.uuid4().hex))

    def read_version(self, version: Version) -> DataFrame:
        """Read the rows of a single version, committed or not."""
        return self._scan([version])

    def commit(self, version: Version) -> None:
        """Commit a staged version. It is visible immediately or, if part of a release, once that release completes."""
        create_marker(self.spark, f"{self.path}/{MARKERS}/{version.marker}")

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch was already committed by a run that stopped right afterwards."""
        if batch_id is None:
            return False
        latest_batch_id = self._next_number() - 1
        if batch_id < latest_batch_id:
            raise RuntimeError(
                f"{self.path} is ahead of its stream, whose saved progress must have been lost."
            )
        return batch_id == latest_batch_id

    def versions_in_use(self) -> list[Version]:
        """Return the versions in the current snapshot and, for slow readers and replayed batches, the previous one."""
        return self._live() + self._live(self._next_number() - 1)

    def unused_paths(self) -> list[str]:
        """List obsolete versions, their markers and aborted writes, for a retention policy to remove between runs."""
        versions = self.versions_in_use()
        used = {
            MARKERS,
            KEYS,
            *map(str, versions),
            *(version.marker for version in versions),
        }
        folders = (f"{self.path}/{MARKERS}", self.path)
        return [
            f"{folder}/{name}"
            for folder in folders
            for name in list_entry_names(self.spark, folder)
            if name not in used
        ]

    def _committed(self) -> list[Version]:
        names = list_entry_names(self.spark, f"{self.path}/{MARKERS}")
        versions, releases = [
            Version.parse(name) for name in names if not name.startswith(".")
        ], self._releases
        if releases is None and any(version.extent == RELEASED for version in versions):
            releases = list_completed_releases(self.spark, posixpath.dirname(self.path))
        return [
            version
            for version in versions
            if version.extent != RELEASED or version.attempt in releases
        ]

    def _next_number(self) -> int:
        return max((version.number + 1 for version in self._committed()), default=0)

    def _live(self, batch_id: int | None = None) -> list[Version]:
        versions = [
            version
            for version in self._committed()
            if batch_id is None or version.number < batch_id
        ]
        start = max(
            (
                index
                for index, version in enumerate(versions)
                if version.extent != PARTIAL
            ),
            default=0,
        )
        return versions[start:]

    def _write(self, rows: DataFrame, version: Version) -> Version:
        rows.write.parquet(f"{self.path}/{version}")
        return version

    def _scan(
        self, versions: Sequence[Version], schema: StructType | None = None
    ) -> DataFrame:
        return self._scan_folders([str(version) for version in versions], schema)

    def _scan_folders(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if folders:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])
        if schema:
            return self.spark.createDataFrame([], schema).limit(0)
        raise FileNotFoundError(f"No table has been published at {self.path}.")


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per non-null key. An upsert writes only its own rows; reads take the latest.

    Rows are hash-partitioned by key. Lookups read, and upserts compact, only the partitions that contain their keys.
    As with streaming state, the partition count is fixed to the number of shuffle partitions at the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        layout = _read_stored_layout(spark, path)
        self.parts = (
            layout.parts
            if layout
            else min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_PARTS)
        )

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace `rows`, which must have unique keys. Other stored rows are unchanged."""
        self.append(rows, batch_id)

    def rows_for(self, keys_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Return the stored rows whose key is in `keys_df`. Only those rows are deduplicated across versions."""
        folders = self._folders_by_part(self._live(batch_id))
        partitions = (
            [row[0] for row in keys_df.select(self._part()).distinct().collect()]
            if folders
            else []
        )
        return self._newest(
            [folder for p in partitions for folder in folders[p]],
            keys_df.select(*self.keys),
        )

    def changes(
        self,
        candidates: DataFrame,
        update_condition: Column,
        batch_id: int | None = None,
    ) -> DataFrame:
        """Return the candidates that are new or meet `update_condition`, with the row they replace as `stored`."""
        stored_df = self.rows_for(candidates, batch_id).select(
            *self.keys, struct("*").alias("stored")
        )
        return candidates.join(stored_df, self.keys, "left").where(
            col("stored").isNull() | update_condition
        )

    def _part(self) -> Column:
        # Avoid Spark's shuffle hash, which would concentrate each table partition in a few tasks.
        return pmod(
            xxhash64(*[col(key).cast("string") for key in self.keys]), lit(self.parts)
        )

    def _write(self, rows: DataFrame, version: Version) -> Version:
        def write_partitions(df: DataFrame, kind: str) -> list[int]:
            folder = f"{self.path}/{version}/{kind}"
            df.withColumn(PART, self._part()).hint("rebalance", PART).write.parquet(
                folder, partitionBy=PART
            )
            return [
                int(name.partition("=")[2])
                for name in list_entry_names(self.spark, folder)
                if "=" in name
            ]

        if not _read_stored_layout(self.spark, self.path):
            self._scan_folders([]).write.parquet(
                f"{self.path}/{KEYS}/{COLUMNS}", mode="append"
            )
            create_marker(
                self.spark,
                f"{self.path}/{KEYS}/{'+'.join([*self.keys, str(self.parts)])}",
            )
        changed = write_partitions(rows, CHANGES)
        version = version._replace(changed=sum(1 << p for p in changed))
        folders = self._folders_by_part(
            [*self._live(), version] if version.extent == PARTIAL else [version]
        )
        to_compact = [
            folder
            for p in changed
            for folder in folders[p]
            if len(folders[p]) > MAX_LIVE_VERSIONS
        ]
        if to_compact:
            version = version._replace(
                rewrote=sum(
                    1 << p for p in write_partitions(self._newest(to_compact), MERGED)
                )
            )
        return version

    def _folders_by_part(self, versions: Sequence[Version]) -> dict[int, list[str]]:
        """Map each partition to its data directories, oldest first."""
        folders = defaultdict(list)
        for version in versions:
            for partition in range(self.parts):
                if version.rewrote >> partition & 1:
                    folders[partition] = [f"{version}/{MERGED}/{PART}={partition}"]
                elif version.changed >> partition & 1:
                    folders[partition].append(f"{version}/{CHANGES}/{PART}={partition}")
        return folders

    def _live(self, batch_id: int | None = None) -> list[Version]:
        versions = super()._live(batch_id)
        referenced = {
            path.partition("/")[0]
            for paths in self._folders_by_part(versions).values()
            for path in paths
        }
        return [
            version
            for version in versions
            if str(version) in referenced or version is versions[-1]
        ]

    def _scan(
        self, versions: Sequence[Version], schema: StructType | None = None
    ) -> DataFrame:
        partitions = self._folders_by_part(versions).values()
        base_df = self._scan_folders([p[0] for p in partitions])
        deltas = [path for p in partitions for path in p[1:]]
        if not deltas:
            return base_df
        changes_df = self._newest(deltas)
        return (
            base_df.join(changes_df, self.keys, "left_anti")
            .select(*base_df.columns)
            .unionByName(changes_df)
        )

    def _newest(
        self, folders: Sequence[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan_folders(folders)
        if not folders:
            return df
        # File paths end in <version>/<kind>/<partition>/<file name>.
        df = df.withColumn(
            "_version",
            substring_index(substring_index("_metadata.file_path", "/", -4), "-", 1),
        )
        if keys_df is not None:
            df = df.join(keys_df, self.keys, "left_semi")
        # Keys are unique within a directory, so deduplicate only if a partition spans several directories.
        if len(set(map(posixpath.basename, folders))) < len(folders):
            df = keep_last(df, self.keys, "_version")
        return df.drop("_version")


class _Layout(NamedTuple):
    keys: list[str]
    parts: int


def list_completed_releases(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of the committed releases for the tables in `folder`."""
    return {
        name
        for name in list_entry_names(spark, f"{folder}/{RELEASES}")
        if not name.startswith(".")
    }


def open_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table at `path` without needing to know its schema or whether it is keyed."""
    if layout := _read_stored_layout(spark, path):
        return KeyedTable(
            spark,
            path,
            spark.read.parquet(f"{path}/{KEYS}/{COLUMNS}").schema,
            layout.keys,
        )
    return StoredTable(spark, path)


def _read_stored_layout(spark: SparkSession, path: str) -> _Layout | None:
    markers = [
        name.split("+")
        for name in list_entry_names(spark, f"{path}/{KEYS}")
        if "+" in name
    ]
    return _Layout(markers[0][:-1], int(markers[0][-1])) if markers else None
