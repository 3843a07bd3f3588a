"""The layout of a job's output directory."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civic_metrics.execution import cached, run_concurrently
from civic_metrics.operators.rejects import filter_accepted, rejects
from civic_metrics.sinks.files import write_metrics_csv
from civic_metrics.sinks.tables import (
    PARTIAL,
    RELEASED,
    RELEASES,
    WHOLE,
    KeyedTable,
    StoredTable,
    Version,
    list_completed_releases,
    open_table,
)
from civic_metrics.storage import create_marker, list_entry_names
from civic_metrics.swaps import list_unused_versions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolder:
    """Root directory for a job's tables, datasets, exports, quarantined rows and checkpoints.

    Multiple jobs can share one root, since each writes only to the subdirectories it names.
    """

    spark: SparkSession
    root: str

    def table(self, name: str, schema: StructType | str | None = None) -> StoredTable:
        """Return the published table `name`."""
        return StoredTable(self.spark, f"{self.root}/tables/{name}", schema)

    def keyed_table(
        self, name: str, schema: StructType | str, keys: Sequence[str]
    ) -> KeyedTable:
        """Return the table `name`, which is upserted by `keys`."""
        return KeyedTable(self.spark, f"{self.root}/tables/{name}", schema, keys)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of the published table `name`, whether keyed or not."""
        return open_table(self.spark, self.table(name).path).read()

    def published_tables(self) -> dict[str, StoredTable]:
        """Return all published tables by name, pinned to the same snapshot of completed releases."""
        tables_dir = f"{self.root}/tables"
        releases = list_completed_releases(self.spark, tables_dir)
        names = list_entry_names(self.spark, tables_dir)
        tables = {
            name: open_table(self.spark, f"{tables_dir}/{name}").as_of(releases)
            for name in names
        }
        return {name: table for name, table in tables.items() if table.exists()}

    def register_views(self) -> None:
        """Register published tables and stream outputs as temporary views for SQL clients such as dashboards."""
        for name, table in self.published_tables().items():
            table.read().createOrReplaceTempView(f"`{name}`")
        for name in list_entry_names(self.spark, f"{self.root}/streams"):
            self.spark.read.parquet(self.stream_path(name)).createOrReplaceTempView(
                f"`{name}`"
            )

    def unused_paths(self) -> list[str]:
        """List obsolete versions and aborted writes of all tables and datasets, for a retention policy to remove."""
        base_dirs = [f"{self.root}/{subdir}" for subdir in ("tables", "quarantine")]
        paths = [
            f"{base}/{name}"
            for base in base_dirs
            for name in list_entry_names(self.spark, base)
            if name != RELEASES
        ]
        tables = [open_table(self.spark, path) for path in paths]
        in_use = {
            version.attempt for table in tables for version in table.versions_in_use()
        }
        return [
            *(path for table in tables for path in table.unused_paths()),
            *(
                f"{base_dirs[0]}/{RELEASES}/{name}"
                for name in sorted(
                    list_completed_releases(self.spark, base_dirs[0]) - in_use
                )
            ),
            *(
                path
                for subdir in ("csv", "exports")
                for path in list_unused_versions(self.spark, f"{self.root}/{subdir}")
            ),
        ]

    def quarantine(
        self, name: str, schema: StructType | str | None = None
    ) -> StoredTable:
        """Return the quarantine table `name`, which stores rejected input."""
        return StoredTable(self.spark, f"{self.root}/quarantine/{name}", schema)

    def csv_path(self, name: str) -> str:
        """Return the CSV directory for the metric dataset `name`."""
        return f"{self.root}/csv/{name}.csv"

    def export_path(self, name: str) -> str:
        """Return the directory for files exported to another system."""
        return f"{self.root}/exports/{name}"

    def stream_path(self, name: str) -> str:
        """Return the Parquet directory where a stream appends its finalised rows."""
        return f"{self.root}/streams/{name}"

    def progress_path(self, name: str) -> str:
        """Return a stream's checkpoint directory."""
        return f"{self.root}/progress/{name}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `name` and return the stored rows."""
        return self.table(name).replace(df)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Replace several tables atomically: a failure leaves either all the old versions or all the new ones."""
        release = Release(self)
        yield release
        release.commit()

    def publish_metrics(
        self, name: str, metrics: DataFrame, keys: Sequence[str] = ("day",)
    ) -> DataFrame:
        """Publish a metric table, then export sorted CSV from the stored copy to avoid recomputing it."""
        published = self.publish(name, metrics)
        write_metrics_csv(published, self.csv_path(name), keys)
        return published

    def set_aside(
        self, name: str, rejected_df: DataFrame, batch_id: int | None = None
    ) -> StoredTable:
        """Quarantine rejected rows, log a warning if there are any and return the quarantine table.

        A batch run overwrites the previous run's rejects; a micro-batch appends to those of earlier batches.
        """
        table = self.quarantine(name, rejected_df.schema)
        if not table.has_batch(batch_id):
            version = table.stage(
                rejected_df, WHOLE if batch_id is None else PARTIAL, batch_id
            )
            table.commit(version)
            if count := table.read_version(version).count():
                log.warning("Set %d unusable input rows aside in %s", count, table.path)
        return table

    @contextmanager
    def sifting(
        self, name: str, df: DataFrame, batch_id: int | None = None
    ) -> Iterator[DataFrame]:
        """Cache `df`, quarantine its rejected rows under `name` and yield the accepted rows."""
        with cached(df):
            self.set_aside(name, rejects(df), batch_id)
            yield filter_accepted(df)


@dataclass
class Release:
    """A set of staged tables that can depend on each other but are not visible to readers until committed."""

    output: OutputFolder
    staged: list[tuple[StoredTable, Version]] = field(default_factory=list)
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def table_names(self) -> list[str]:
        """The sorted names of the tables staged so far."""
        return sorted(table.path.rpartition("/")[2] for table, _ in self.staged)

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Stage the next version of the table `name` and return the stored rows."""
        table = self.output.table(name, df.schema)
        version = table.stage(df, RELEASED, None, self.name)
        self.staged.append((table, version))
        return table.read_version(version)

    def add_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Stage several tables concurrently with `add`. The tables must not depend on each other."""
        writes = {name: partial(self.add, name, df) for name, df in tables.items()}
        return run_concurrently(self.output.spark, writes)

    def commit(self) -> None:
        """Commit the staged tables, then create the release marker that makes them all visible atomically."""
        for table, version in self.staged:
            table.commit(version)
        create_marker(
            self.output.spark, f"{self.output.root}/tables/{RELEASES}/{self.name}"
        )
