"""Hadoop FileSystem helpers for any storage Spark is configured for, and scratch space shared by executors."""

from __future__ import annotations

import codecs
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "CIVIC_METRICS_LOCAL_SCRATCH"

Job = TypeVar("Job", bound=Callable)

# The folder of the innermost active `scratch_space`, if any.
_scratch_space: ContextVar[str | None] = ContextVar("scratch_space", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder. Raise FileNotFoundError if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def walk_files(
    spark: SparkSession, path: str, is_skipped: Callable[[str], object]
) -> Iterator[tuple]:
    """Recursively yield the relative path, URI, size and modification time of each file under `path`.

    Files and folders whose name satisfies `is_skipped` are excluded.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    pending_folders = [("", hadoop_path)]
    while pending_folders:
        prefix, folder = pending_folders.pop()
        for status in file_system.listStatus(folder):
            child = status.getPath()
            uri = child.toUri().toString()
            if is_skipped(name := unquote(uri.rpartition("/")[2])):
                continue
            if status.isDirectory():
                pending_folders.append((f"{prefix}{name}/", child))
            else:
                yield prefix + name, uri, *_extract_size_and_mtime(status)


def get_size_and_mtime(spark: SparkSession, uri: str) -> tuple[int, int]:
    """Return a file's size in bytes and its modification time in epoch microseconds."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return _extract_size_and_mtime(file_system.getFileStatus(hadoop_path))


def _extract_size_and_mtime(status) -> tuple[int, int]:
    return status.getLen(), status.getModificationTime() * 1000


def read_head(spark: SparkSession, uri: str, size: int) -> bytes:
    """Read the first `size` bytes of a file, decompressing it if its extension matches a compression codec."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    ).getCodec(hadoop_path)
    # The local file system can only open names that contain a colon if its checksum layer is bypassed.
    skip_checksum = uri.startswith("file:") and ":" in hadoop_path.getName()
    stream = (file_system.getRawFileSystem() if skip_checksum else file_system).open(
        hadoop_path
    )
    with closing(codec.createInputStream(stream) if codec else stream) as input_stream:
        return bytes(input_stream.readNBytes(size))


def read_first_line(spark: SparkSession, uri: str) -> bytes:
    """Read a file up to its first line feed, stripping any UTF-8 byte-order mark."""
    size = 2**12
    while b"\n" not in (head := read_head(spark, uri, size)) and len(head) == size:
        size *= 16
    return head.removeprefix(codecs.BOM_UTF8).partition(b"\n")[0]


def iter_file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Yield the size in bytes of each file at or under `path`, listing the files lazily."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    files = file_system.listFiles(hadoop_path, True)
    while files.hasNext():
        yield files.next().getLen()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic, even on object stores."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder to `new_path`, which must not exist. This is atomic on hierarchical file systems."""
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}.")


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that all executors can access: the session's checkpoint folder, falling back to its warehouse.

    In local mode only, an environment variable can override the warehouse fallback.
    """
    sc = spark.sparkContext
    local_folder = (
        os.environ.get(LOCAL_FOLDER_VARIABLE)
        if sc.master.partition("[")[0] == "local"
        else None
    )
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
        or local_folder
    )
    return (folder or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/civic-metrics/{purpose}-{uuid.uuid4().hex}"


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_to_scratch(space: str | None, rows: DataFrame, purpose: str) -> DataFrame:
    path = (
        f"{space}/{purpose}-{uuid.uuid4().hex}"
        if space
        else new_scratch_path(rows.sparkSession, purpose)
    )
    return _write_and_read(rows, path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to the shared folder and read them back. The files last until the enclosing `scratch_space` exits.

    The result has no lineage, survives executor loss and gives the planner accurate size statistics.
    """
    return _write_to_scratch(_scratch_space.get(), rows, purpose)


@contextmanager
def _temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    folder = new_scratch_path(spark, purpose)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def intermediate_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames in one temporary folder, which is deleted on exit."""
    with _temporary_folder(spark, purpose) as folder:
        yield lambda rows: _write_and_read(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def scratch_space(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete everything materialized within the block on exit.

    Yields a `materialize` function bound to the outer scope, for results that must outlive the block.
    """
    outer_folder = _scratch_space.get()
    with _temporary_folder(spark, "scratch") as folder:
        token = _scratch_space.set(folder)
        try:
            yield partial(_write_to_scratch, outer_folder)
        finally:
            _scratch_space.reset(token)


def releasing_scratch(job: Job) -> Job:
    """Decorate a job to run in its own `scratch_space`. Its result must be read from its published output."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with scratch_space(spark):
            return job(spark, *args, **kwargs)

    return wrapper
