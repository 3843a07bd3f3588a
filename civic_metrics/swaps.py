"""Crash-safe replacement of dataset folders. A swap takes two renames, and a failure between them loses no data.

The new folder is first moved to a path that marks the swap as pending. Readers fall back to that path if the dataset
path is missing, and the next writer completes the swap. The old folder is retained.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

from civic_metrics.storage import exists, list_entry_names, rename

# Folder next to the datasets that holds their previous and incomplete versions.
VERSIONS_FOLDER = "_versions"

PENDING_SWAP_SUFFIX = ".due"


def new_version_path(path: str) -> str:
    """Return a new unique path for a version of the dataset at `path`."""
    return _build_versions_path(path, f"-{uuid.uuid4().hex}")


def swap_in(spark: SparkSession, finished: str, path: str) -> None:
    """Replace the dataset at `path` with the fully written folder `finished`."""
    complete_swap(spark, path)
    rename(spark, finished, _build_versions_path(path, PENDING_SWAP_SUFFIX))
    complete_swap(spark, path)


def complete_swap(spark: SparkSession, path: str) -> None:
    """Complete the pending swap for `path`, if any, resuming from where it was interrupted."""
    if exists(spark, pending_path := _build_versions_path(path, PENDING_SWAP_SUFFIX)):
        if exists(spark, path):
            rename(spark, path, new_version_path(path))
        rename(spark, pending_path, path)


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or its pending replacement if `path` is missing mid-swap. Does not modify any files."""
    pending_path = _build_versions_path(path, PENDING_SWAP_SUFFIX)
    return (
        pending_path
        if not exists(spark, path) and exists(spark, pending_path)
        else path
    )


def list_dataset_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, including datasets with a pending swap."""
    version_names = list_entry_names(spark, f"{folder}/{VERSIONS_FOLDER}")
    pending_names = [
        name.removesuffix(PENDING_SWAP_SUFFIX)
        for name in version_names
        if name.endswith(PENDING_SWAP_SUFFIX)
    ]
    return sorted({*list_entry_names(spark, folder), *pending_names})


def list_unused_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the previous and incomplete versions of the datasets in `folder`."""
    versions_dir = f"{folder}/{VERSIONS_FOLDER}"
    return [
        f"{versions_dir}/{name}"
        for name in list_entry_names(spark, versions_dir)
        if not name.endswith(PENDING_SWAP_SUFFIX)
    ]


def _build_versions_path(path: str, suffix: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, VERSIONS_FOLDER, name + suffix)
