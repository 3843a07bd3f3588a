"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and crashes."""

from __future__ import annotations

import os
import time
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from civic_metrics.defaults import RUN_DAY, RUN_TIME
from civic_metrics.ingest.deliveries import RawTable
from civic_metrics.ingest.jobs import PARTITION_COLUMNS
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.landed_files import list_files
from civic_metrics.sources.tables import read_table, table_path
from civic_metrics.streaming import queries
from civic_metrics.streaming.code_hosting import (
    stream_activity_counts,
    stream_contributor_counts,
)
from civic_metrics.streaming.forum import stream_engagement
from civic_metrics.streaming.migration import stream_stages
from civic_metrics.streaming.newsletter import stream_signups
from civic_metrics.streaming.onboarding import stream_registrations
from civic_metrics.streaming.web_sessions import stream_sessions
from tests.support import by_hand
from tests.support.crashes import crash_at
from tests.support.tables import (
    to_arrow_table,
    as_tuples,
    assert_same_rows,
    read_raw_rows,
    write_tables,
)


def land_file(input_dir: Path, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a raw table, with a later modification time than the existing files."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(to_arrow_table(table, rows), table_dir / f"{file_index}.parquet")
    os.utime(table_dir / f"{file_index}.parquet", (time.time() + file_index,) * 2)


def split_into_quarters(rows: list[dict]) -> list[list[dict]]:
    return [rows[len(rows) * i // 4 : len(rows) * (i + 1) // 4] for i in range(4)]


@pytest.fixture
def batches(monkeypatch) -> list:
    """Collect the progress reports of non-empty micro-batches when each streaming query stops."""
    progress_reports = []
    original_stop = StreamingQuery.stop

    def stop_and_record_progress(query: StreamingQuery) -> None:
        original_stop(query)
        progress_reports.extend(
            batch for batch in query.recentProgress if batch.numInputRows
        )

    monkeypatch.setattr(StreamingQuery, "stop", stop_and_record_progress)
    return progress_reports


def delete_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        Path(output_dir).glob("progress/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "at_once", "table", "order", "end"),
    [
        (
            stream_activity_counts,
            queries.stream_daily_activity,
            "code_activity",
            "fetched_at",
            RUN_TIME,
        ),
        (
            stream_contributor_counts,
            queries.stream_daily_contributors,
            "code_activity",
            "fetched_at",
            RUN_TIME,
        ),
        (
            stream_sessions,
            queries.stream_web_sessions,
            "events",
            "ts",
            queries.END_OF_STREAM,
        ),
    ],
    ids=["activity", "contributors", "sessions"],
)
def test_windows_are_written_exactly_once_across_restarts(
    spark, sample_dir, tmp_path, output_dir, job, at_once, table, order, end
):
    first, second, *rest = split_into_quarters(
        sorted(read_raw_rows(sample_dir, table), key=lambda row: row[order])
    )
    run = partial(job, spark, str(tmp_path), output_dir)
    expected = as_tuples(at_once(spark, sample_dir))
    for rows in (first, second):
        land_file(tmp_path, table, rows)
        emitted_rows = as_tuples(run())
        assert emitted_rows and set(emitted_rows) < set(expected)
    delete_last_commit(output_dir)
    for rows in rest:
        land_file(tmp_path, table, rows)
    assert as_tuples(run(complete_until=end, files_per_batch=1)) == expected
    assert as_tuples(run(complete_until=end)) == expected


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_activity_counts, "code_activity"),
        (stream_contributor_counts, "code_activity"),
        (stream_sessions, "events"),
    ],
    ids=["activity", "contributors", "sessions"],
)
def test_unsorted_files_produce_same_windows_for_any_batch_size(
    spark, sample_dir, tmp_path, caplog, job, table
):
    df = read_table(spark, sample_dir, table)
    source_files = list_files(spark, table_path(sample_dir, table))
    raw_table = RawTable(
        spark, table_path(str(tmp_path), table), PARTITION_COLUMNS.get(table)
    )
    df = df.where("kind IN ('commit', 'fork')") if "kind" in df.columns else df
    for split_df in df.randomSplit([1.0, 1.0], 1):
        raw_table.commit(raw_table.stage(split_df, source_files))
    run = partial(job, spark, str(tmp_path))
    baseline, *batched = [
        as_tuples(run(f"{tmp_path}/{size}", files_per_batch=size))
        for size in (None, 1, 2)
    ]
    assert baseline and batched == [baseline, baseline]
    assert "dropped records" not in caplog.text


def test_state_is_evicted_during_backlog_and_processed_files_are_not_rescanned(
    spark, tmp_path, output_dir, batches
):
    def land_month(month: int) -> None:
        days = [datetime(2022, month, day, 12) for day in range(1, 21)]
        land_file(
            tmp_path,
            "code_activity",
            [
                {"kind": "fork", "created_at": str(day), "fetched_at": day}
                for day in days
            ],
        )

    run = partial(
        stream_activity_counts, spark, str(tmp_path), output_dir, files_per_batch=1
    )
    for month in (1, 3, 2, 4, 5):
        land_month(month)
    assert run().count() == 99
    # March stays in state until February arrives; the last file stays until the end-of-backlog watermark advance.
    state_row_counts = [
        state.numRowsTotal for batch in batches for state in batch.stateOperators
    ]
    assert state_row_counts[:5] == [20, 20, 40, 20, 20]
    batches.clear()
    land_month(6)
    assert run().count() == 119
    assert [batch.numInputRows for batch in batches if not batch.stateOperators] == [20]


def test_micro_batch_updates_state_only_for_its_keys(
    spark, tmp_path, output_dir, batches
):
    def make_signups(user_ids: range, seq_offset: int, day: str) -> list[dict]:
        common_fields = {"subscribed": True, "vars": {"timestamp": day}}
        return [
            {"seq": seq_offset + i, "address": f"{i}@mail.example", **common_fields}
            for i in user_ids
        ]

    run = partial(stream_signups, spark, str(tmp_path), output_dir)
    land_file(
        tmp_path, "subscribers", make_signups(range(20_000), 100_000, "2022-01-02")
    )
    run()
    batches.clear()
    land_file(
        tmp_path, "subscribers", make_signups(range(17_000, 22_000), 0, "2022-01-01")
    )
    assert as_tuples(run()) == [
        (date(2022, 1, 1), "unlisted", 5000),
        (date(2022, 1, 2), "unlisted", 17_000),
    ]
    state_metrics = [batch.stateOperators[0] for batch in batches]
    assert {(state.numRowsUpdated, state.numRowsTotal) for state in state_metrics} == {
        (5000, 22_000)
    }


def test_restarted_stream_reads_new_file_with_old_modification_time(
    spark, tmp_path, output_dir
):
    def land_signup(seq: int) -> None:
        signup = {
            "seq": seq,
            "address": f"{seq}@mail.example",
            "subscribed": True,
            "vars": {"timestamp": "2022-01-01"},
        }
        land_file(tmp_path, "subscribers", [signup])

    land_signup(1)
    stream_signups(spark, str(tmp_path), output_dir)
    land_signup(2)
    os.utime(tmp_path / "subscribers.parquet/1.parquet", (10**9,) * 2)
    assert as_tuples(stream_signups(spark, str(tmp_path), output_dir)) == [
        (date(2022, 1, 1), "unlisted", 2)
    ]


def test_sessionization_handles_extreme_timestamps(spark, tmp_path):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23),
        datetime(2024, 1, 1),
        datetime.max,
    ]
    input_dir = write_tables(
        tmp_path, events=[{"user_id": 1, "ts": ts} for ts in timestamps]
    )
    assert sorted(
        queries.stream_web_sessions(spark, input_dir)
        .selectExpr("string(started_at)")
        .collect()
    ) == [(str(ts),) for ts in timestamps]


def test_daily_window_closes_at_0330_and_ignores_late_and_future_records(
    spark, tmp_path, output_dir
):
    def make_commit(created_at: str, fetched_at: datetime) -> dict:
        return {"kind": "commit", "created_at": created_at, "fetched_at": fetched_at}

    run = partial(stream_activity_counts, spark, str(tmp_path), output_dir)
    pre_cutoff = RUN_TIME - timedelta(seconds=1)
    previous_day_row = (date(2022, 6, 30), 0, 0, 2, 0)
    land_file(
        tmp_path,
        "code_activity",
        [make_commit("2022-06-30", pre_cutoff), make_commit("2031-01-01", pre_cutoff)],
    )
    assert as_tuples(run(complete_until=pre_cutoff)) == []
    land_file(
        tmp_path,
        "code_activity",
        [make_commit("2022-06-30", pre_cutoff), make_commit("2022-07-01", pre_cutoff)],
    )
    assert as_tuples(run(complete_until=RUN_TIME)) == [previous_day_row]
    land_file(
        tmp_path,
        "code_activity",
        [make_commit("2022-06-30", RUN_TIME), make_commit("2022-07-01", RUN_TIME)],
    )
    assert as_tuples(run(complete_until=RUN_TIME + timedelta(days=9))) == [
        previous_day_row,
        (RUN_DAY, 0, 0, 2, 0),
    ]


def test_late_data_is_logged_and_does_not_change_closed_windows(
    spark, tmp_path, output_dir, caplog
):
    fork = {
        "kind": "fork",
        "created_at": "2022-06-01",
        "fetched_at": datetime(2022, 6, 1, 12),
    }
    for _ in range(2):
        assert "dropped records" not in caplog.text
        land_file(tmp_path, "code_activity", [fork])
        closed_windows_df = stream_activity_counts(
            spark, str(tmp_path), output_dir, RUN_TIME
        )
        assert as_tuples(closed_windows_df) == [(date(2022, 6, 1), 0, 1, 0, 0)]
    assert "dropped records" in caplog.text


def test_event_at_gap_boundary_extends_session_from_previous_run(
    spark, tmp_path, output_dir
):
    start = datetime(2024, 1, 1, 23, 45)
    end = datetime(2024, 1, 2, 0, 15)
    run = partial(stream_sessions, spark, str(tmp_path), output_dir)
    land_file(
        tmp_path,
        "events",
        [{"user_id": 1, "ts": start, "event_type": "view"}, {"user_id": 2, "ts": end}],
    )
    assert as_tuples(run()) == []
    land_file(tmp_path, "events", [{"user_id": 1, "ts": end}])
    assert as_tuples(run(complete_until=queries.END_OF_STREAM)) == [
        (1, start, end, 2, 1),
        (2, end, end, 1, 0),
    ]


@pytest.mark.parametrize(
    ("job", "at_once", "table", "result"),
    [
        (
            stream_signups,
            queries.stream_newsletter_signups,
            "subscribers",
            "live_signups",
        ),
        (
            stream_engagement,
            queries.stream_forum_engagement,
            "api_pages",
            "live_engagement",
        ),
        (
            stream_stages,
            queries.stream_migration_status,
            "migration_feeds",
            "live_stages",
        ),
        (
            stream_registrations,
            queries.stream_onboarding_by_region,
            "onboarding_files",
            "live_registrations",
        ),
    ],
    ids=["newsletter", "forum", "migration", "onboarding"],
)
def test_incremental_updates_handle_out_of_order_input_and_crashes(
    spark, awkward_dir, tmp_path, output_dir, job, at_once, table, result
):
    rows = read_raw_rows(awkward_dir, table)
    first, second, *rest = split_into_quarters(Random(4).sample(rows, len(rows)))
    input_dir = write_tables(
        tmp_path, admin_registry=read_raw_rows(awkward_dir, "admin_registry")
    )
    run = partial(job, spark, input_dir, output_dir, files_per_batch=1)

    land_file(tmp_path, table, first)
    rows_before_crash = as_tuples(run())
    land_file(tmp_path, table, second)
    with crash_at("commit", result):
        run()
    assert as_tuples(OutputFolder(spark, output_dir).read(result)) == rows_before_crash
    with crash_at("commit", result, after=True):
        run()
    for chunk in rest:
        land_file(tmp_path, table, chunk)
    assert_same_rows(run(), at_once(spark, awkward_dir))


def test_lost_checkpoint_raises_instead_of_double_counting(
    spark, awkward_dir, output_dir
):
    OutputFolder(spark, output_dir).publish(
        "live_signups", queries.stream_newsletter_signups(spark, awkward_dir)
    )
    with pytest.raises(RuntimeError, match="progress is lost"):
        stream_signups(spark, awkward_dir, output_dir)


def test_migration_stream_quarantines_invalid_records_exactly_once(
    spark, awkward_dir, tmp_path, output_dir
):
    rows = read_raw_rows(awkward_dir, "migration_feeds")
    for chunk in split_into_quarters(rows):
        land_file(tmp_path, "migration_feeds", chunk)
    run = partial(stream_stages, spark, str(tmp_path), output_dir, files_per_batch=2)
    with crash_at("commit", "live_stages"):
        run()
    run()
    valid_seqs = {
        seq
        for seq, _, cells in by_hand.parse_feed_records(awkward_dir)
        if cells.get("CODICEISTAT")
    }
    expected = [
        (r["seq"], r["row_xml"])
        for r in rows
        if r["feed"] in ("migrated", "trial") and r["seq"] not in valid_seqs
    ]
    rejects_df = OutputFolder(spark, output_dir).quarantine("live_stage_records").read()
    assert_same_rows(rejects_df.select("seq", "record"), expected)
