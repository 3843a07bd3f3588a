"""Helpers for writing, reading and comparing small test tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from civic_metrics.sources.tables import SCHEMAS, table_path
from civic_metrics.storage import get_shared_folder


def to_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(DataType.fromDDL(SCHEMAS[name]))
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write each raw table as three Parquet files to force merging of partial results, and return the directory."""
    for name, rows in tables.items():
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                to_arrow_table(name, rows[part::3]), table_dir / f"{part}.parquet"
            )
    return str(data_dir)


def write_files(base_dir: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files from a mapping of relative path to content, and return the base directory."""
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)


def list_scratch_names(spark: SparkSession) -> set[str]:
    """Return the names of the entries in the session's scratch directory."""
    return {
        path.name for path in Path(get_shared_folder(spark)).glob("civic-metrics/*")
    }


def read_raw_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of a raw table without Spark."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the raw tables in `data_dir` and return the rows."""
    # A query that exceeds the memory limit should fail rather than spill to the working directory.
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def as_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Convert rows to tuples, sorted in an order that tolerates small floating-point differences."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        (tuple(row.values() if isinstance(row, dict) else row) for row in collected),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows are equal as multisets, comparing floats within the relative `tolerance`.

    Column names must also match when comparing a DataFrame with a list of dicts.
    """

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12) or repr(
                left
            ) == repr(right)
        return repr(left) == repr(right)

    if (
        isinstance(actual, DataFrame)
        and isinstance(expected, list)
        and expected
        and isinstance(expected[0], dict)
    ):
        assert actual.columns == list(
            expected[0]
        ), f"{actual.columns} != {list(expected[0])}"
    actual_rows = as_tuples(actual)
    expected_rows = as_tuples(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
