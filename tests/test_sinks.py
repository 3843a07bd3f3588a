"""Tests for atomic table commits and for row order and value preservation in file exports."""

from __future__ import annotations

import csv
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from civic_metrics import swaps
from civic_metrics.session import temporary_settings
from civic_metrics.sinks import tables
from civic_metrics.sinks.files import write_delimited, write_metrics_csv
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.metric_datasets import (
    describe_dataset,
    find_datasets,
    read_metrics_csv,
)
from civic_metrics.storage import (
    LOCAL_FOLDER_VARIABLE,
    intermediate_tables,
    new_scratch_path,
    get_shared_folder,
)
from tests.support.crashes import crash_at
from tests.support.tables import as_tuples, write_files

SCHEMA = "key STRING, value INT"


@pytest.fixture
def output(spark, output_dir):
    return OutputFolder(spark, output_dir)


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(list(values.items()), SCHEMA)


def test_reading_unpublished_table_raises_unless_schema_is_declared(output):
    with pytest.raises(FileNotFoundError):
        output.table("t").read()
    assert output.table("t", SCHEMA).read().count() == 0


def test_reader_keeps_snapshot_when_table_is_replaced(output, rows):
    snapshot_df = output.publish("t", rows(a=1, b=2))
    for value in (3, 4, 5):
        output.publish("t", rows(c=value))
    assert as_tuples(snapshot_df) == [("a", 1), ("b", 2)]
    assert as_tuples(output.table("t").read()) == [("c", 5)]


def test_empty_result_publishes_empty_table(output, rows):
    output.publish("t", rows(a=1))
    output.publish("t", rows())
    published_df = output.table("t").read()
    assert (published_df.columns, published_df.count()) == (["key", "value"], 0)


def test_partial_write_is_not_visible_to_readers(spark, output, rows):
    output.publish("t", rows(a=1))
    value = when(col("id") == 99, raise_error("simulated crash")).otherwise(1)
    with pytest.raises(Exception, match="simulated crash"):
        output.publish(
            "t",
            spark.range(100, numPartitions=4).select(
                lit("x").alias("key"), value.alias("value")
            ),
        )
    assert as_tuples(output.table("t").read()) == [("a", 1)]
    assert as_tuples(output.publish("t", rows(b=2))) == [("b", 2)]


def test_release_is_not_visible_until_all_tables_are_staged(output, rows):
    output.publish("first", rows(a=1))
    with crash_at("stage", "second"), output.release() as release:
        release.add_all({"first": rows(a=2), "second": rows(b=2)})
    assert {
        name: as_tuples(table.read())
        for name, table in output.published_tables().items()
    } == {"first": [("a", 1)]}


@pytest.mark.parametrize(
    ("table", "after"), [("first", False), ("second", False), ("second", True)]
)
def test_crash_during_release_commit_keeps_previous_versions_visible(
    output, rows, table, after
):
    def publish(value: int) -> None:
        with output.release() as release:
            for name in ("first", "second"):
                release.add(name, rows(a=value))

    def read_values() -> list[int]:
        return [
            row.value
            for name in ("first", "second")
            for row in output.read(name).collect()
        ]

    publish(1)
    with crash_at("commit", table, after):
        publish(2)
    assert read_values() == [1, 1]
    publish(3)
    assert read_values() == [3, 3]


def test_published_tables_are_pinned_to_one_release(output, rows):
    release_names, snapshots = [], []
    for value in range(3):
        with output.release() as release:
            release.add("t", rows(a=value))
        release_names.append(release.name)
        snapshots.append(output.published_tables())
    assert [as_tuples(snapshot["t"].read()) for snapshot in snapshots] == [
        [("a", value)] for value in range(3)
    ]
    assert len(output.unused_paths()) == 3 and all(
        path.endswith(release_names[0]) for path in output.unused_paths()
    )
    output.table("t").append(rows(b=9))
    assert as_tuples(output.read("t")) == [("a", 2), ("b", 9)]


def test_unused_paths_exclude_current_and_previous_versions(output, rows):
    table = output.table("t")
    oldest_version = Path(table.replace(rows(a=1)).inputFiles()[0]).parent.name
    uncommitted_version = str(table.stage(rows(a=2)))
    table.replace(rows(a=3))
    assert [Path(path).name for path in output.unused_paths()] == [uncommitted_version]
    table.append(rows(b=4))
    assert [Path(path).name for path in output.unused_paths()] == [
        oldest_version,
        oldest_version,
        uncommitted_version,
    ]
    assert as_tuples(table.read()) == [("a", 3), ("b", 4)]


def test_upsert_keeps_latest_row_per_key_across_compactions(output, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_VERSIONS", 3)
    table = output.keyed_table("t", SCHEMA, ["key"])
    expected = {}
    for step in range(7):
        updates = {"always": step, f"key{step % 4}": step or None}
        table.upsert(rows(**updates))
        expected |= updates
        assert as_tuples(table.read()) == sorted(expected.items())
    partition_dirs = {Path(file).parent for file in table.read().inputFiles()}
    assert max(Counter(path.name for path in partition_dirs).values()) <= 3


def test_single_key_upsert_reads_and_rewrites_only_its_partition(
    output, rows, monkeypatch
):
    def get_partitions(files) -> set[str]:
        return {Path(file).parent.name for file in files}

    monkeypatch.setattr(tables, "MAX_LIVE_VERSIONS", 1)
    table = output.keyed_table("t", SCHEMA, ["key"])
    initial_data = {f"key{i}": i for i in range(200)}
    table.upsert(rows(**initial_data))
    files_before = set(table.read().inputFiles())
    matched_df = table.rows_for(rows(key7=0))
    assert as_tuples(matched_df) == [("key7", 7)]
    table.upsert(rows(key7=0))
    assert (
        len(get_partitions(files_before)) == 8
        and len(get_partitions(matched_df.inputFiles())) == 1
    )
    assert get_partitions(
        files_before ^ set(table.read().inputFiles())
    ) == get_partitions(matched_df.inputFiles())
    assert as_tuples(output.read("t")) == sorted((initial_data | {"key7": 0}).items())
    assert output.unused_paths() == []


def test_read_calls_keep_last_only_when_partition_has_multiple_deltas(output, rows):
    table = output.keyed_table("t", SCHEMA, ["key"])
    dedup_called = []
    for value in range(3):
        table.upsert(rows(a=value))
        with mock.patch.object(
            tables, "keep_last", wraps=tables.keep_last
        ) as keep_last_spy:
            assert as_tuples(table.read()) == [("a", value)]
        dedup_called.append(keep_last_spy.called)
    assert dedup_called == [False, False, True]


def test_upsert_skips_replayed_micro_batch_and_rejects_stale_batch_id(output, rows):
    table = output.keyed_table("t", SCHEMA, ["key"])
    table.upsert(rows(a=1), batch_id=0)
    table.upsert(rows(a=2), batch_id=1)
    table.upsert(rows(a=3), batch_id=1)
    assert as_tuples(table.read()) == [("a", 2)]
    assert as_tuples(table.read(batch_id=1)) == [("a", 1)]
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        table.upsert(rows(a=4), batch_id=0)


def test_sql_reads_plain_and_keyed_tables_by_name(spark, output, rows):
    output.publish("plain", rows(a=1))
    for value in (10, 20):
        output.keyed_table("keyed", SCHEMA, ["key"]).upsert(rows(a=value))
    output.register_views()
    assert as_tuples(
        spark.sql("SELECT plain.value + keyed.value FROM plain JOIN keyed USING (key)")
    ) == [(21,)]


def test_metrics_csv_is_sorted_lexicographically_across_part_files(spark, tmp_path):
    labels = {f"x_{i}": f'a, "b"\n{i}' for i in range(200)} | {
        "É": " padded ",
        "Z": "\\",
    }
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_metrics_csv(
            spark.createDataFrame(labels.items(), ["slug", "label"]),
            str(tmp_path / "m"),
            ["slug"],
        )
    parts = [
        list(csv.reader(part.open(newline="", encoding="utf-8")))
        for part in sorted(tmp_path.glob("m/*.csv"))
    ]
    assert len(parts) > 1 and all(part[0] == ["slug", "label"] for part in parts)
    assert [tuple(record) for part in parts for record in part[1:]] == sorted(
        labels.items()
    )
    assert as_tuples(describe_dataset(spark, str(tmp_path / "m"))) == [
        ("slug,label", 202, "Z", "É")
    ]


def test_dates_are_written_as_timestamps_and_read_back_as_dates(spark, tmp_path):
    daily_df = spark.createDataFrame(
        [(date(2021, 3, 14), 1e-7)], "day DATE, share DOUBLE"
    )
    for _ in range(2):
        write_metrics_csv(daily_df, str(tmp_path / "m"), ["day"])
    assert [part.read_text() for part in tmp_path.glob("m/*.csv")] == [
        "timestamp,share\n2021-03-14T00:00:00Z,1.0E-7\n"
    ]
    assert as_tuples(
        read_metrics_csv(spark, str(tmp_path / "m"), daily_df.schema)
    ) == as_tuples(daily_df)


@pytest.mark.parametrize("target", ["", "/notes.csv"], ids=["folder", "file"])
def test_csv_write_does_not_overwrite_unrelated_files(rows, tmp_path, target):
    existing_dir = write_files(tmp_path, {"notes.csv": "keep me"})
    with pytest.raises(FileExistsError):
        write_metrics_csv(rows(a=1), existing_dir + target, ["key"])
    assert (tmp_path / "notes.csv").read_text() == "keep me"


def test_failed_csv_write_leaves_previous_export_readable(spark, output, rows):
    write_delimited(rows(a=1), output.csv_path("m"))
    with pytest.raises(Exception, match="simulated crash"):
        failing_df = rows(b=2).withColumn(
            "value", raise_error("simulated crash").cast("int")
        )
        write_delimited(failing_df, output.csv_path("m"))
    assert as_tuples(read_metrics_csv(spark, output.csv_path("m"), SCHEMA)) == [
        ("a", 1)
    ]
    assert len(output.unused_paths()) == 1


@pytest.mark.parametrize(("renames", "shown"), [(0, 1), (1, 1), (2, 2)])
def test_crash_during_directory_swap_leaves_dataset_readable(
    spark, output, rows, renames, shown
):
    path = output.csv_path("m")
    side_effects = [*[mock.DEFAULT] * renames, RuntimeError("simulated crash")]
    write_delimited(rows(a=1), path)
    with mock.patch.object(
        swaps, "rename", wraps=swaps.rename, side_effect=side_effects
    ), pytest.raises(RuntimeError):
        write_delimited(rows(a=2), path)
    result_df = read_metrics_csv(
        spark, find_datasets(spark, f"{output.root}/csv")["m"], SCHEMA
    )
    assert as_tuples(result_df) == [("a", shown)]
    assert not any(
        unused_path in file
        for unused_path in output.unused_paths()
        for file in result_df.inputFiles()
    )
    write_delimited(rows(a=3), path)
    assert spark.read.csv(path, SCHEMA, header=True).collect() == [("a", 3)]


@pytest.mark.parametrize(
    ("master", "expected"),
    [
        ("yarn", "hdfs:/warehouse"),
        ("local-cluster[2,1,1024]", "hdfs:/warehouse"),
        ("local[2]", "/scratch"),
    ],
)
def test_local_scratch_dir_requires_local_master_and_env_var(
    spark, monkeypatch, master, expected
):
    monkeypatch.setenv(LOCAL_FOLDER_VARIABLE, "/scratch")
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:/warehouse"}, sparkContext=stub_context
    )
    assert get_shared_folder(stub_session) == expected


def test_intermediate_tables_are_deleted_on_context_exit(spark, rows):
    shared_dir = Path(get_shared_folder(spark))
    with intermediate_tables(spark, "short-lived") as materialize:
        assert as_tuples(materialize(rows(a=1))) == [("a", 1)]
        assert list(shared_dir.glob("*/short-lived-*"))
    assert not list(shared_dir.glob("*/short-lived-*"))
