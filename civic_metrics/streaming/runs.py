"""The two write patterns used by the streaming jobs: appending closed windows and updating stored tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    raise_error,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from civic_metrics.functions.dates import (
    epoch_micros,
    format_interval,
    timestamp_ntz_lit,
)
from civic_metrics.operators.joins import create_values_df, union_all
from civic_metrics.session import temporary_settings
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sinks.tables import StoredTable
from civic_metrics.sources.tables import stream_table
from civic_metrics.storage import list_entry_names

log = logging.getLogger(__name__)

# Merge sessions within each partition before the shuffle, so that a crawler's hits do not skew a single task.
WINDOW_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# Spark's initial watermark is in 1970 and older rows are dropped, so event times are shifted forward by this offset.
EVENT_TIME_LEAD = timedelta(days=30_000_000)

# The files in a backlog, each with its event-time range in microseconds.
BACKLOG_SCHEMA = "file STRING, landed TIMESTAMP, oldest BIGINT, newest BIGINT"

# Pass as `complete_until` to declare that no more data will arrive, which closes every window.
END_OF_STREAM = datetime.max


@dataclass(frozen=True)
class WindowedStream:
    """Definition of the windowed aggregation `name` over the `time` column of a raw `table`.

    `select` filters the input rows and preserves their columns. `aggregate` groups them by the watermarked `event_time`
    and must not count heartbeats: rows that are null except for that time. A window closes `lateness` after its end.
    """

    name: str
    table: str
    time: str
    select: Callable[[DataFrame], DataFrame]
    aggregate: Callable[[DataFrame], DataFrame]
    lateness: timedelta = timedelta()


def append_closed_windows(
    stream: WindowedStream,
    input_dir: str,
    output: OutputFolder,
    complete_until: datetime | None,
    files_per_batch: int | None,
) -> DataFrame:
    """Append each window to the output exactly once, when it closes, and return all windows written so far.

    Before a backlog is read in batches, each new file is scanned for its event-time range. The watermark is then held
    at the oldest unread event time, so windows close and are evicted from state incrementally, but never before all of
    their files have been read. The result is therefore independent of file order and `files_per_batch`.

    A watermark only advances with new data, so the latest windows would stay open until the next record.
    `complete_until` declares that all data up to that time has arrived, and is injected as a heartbeat row.
    """
    spark = output.spark
    checkpoint_path = output.progress_path(stream.name)
    output_path = output.stream_path(stream.name)
    heartbeat_dir = f"{checkpoint_path}-clock"
    backlog = StoredTable(spark, f"{checkpoint_path}-backlog", BACKLOG_SCHEMA)

    def read_events(max_files: int | None) -> DataFrame:
        file_metadata = {
            "file": col("_metadata.file_path"),
            "landed": col("_metadata.file_modification_time"),
        }
        rows = stream_table(spark, input_dir, stream.table, max_files).withColumns(
            file_metadata
        )
        return stream.select(rows).withColumn(
            "event_time", _to_event_time(col(stream.time))
        )

    def run_query(
        max_files: int | None, watermark_holds: DataFrame | None = None
    ) -> DataFrame:
        heartbeats = spark.readStream.schema("micros BIGINT").parquet(
            f"{heartbeat_dir}/*"
        )
        events = read_events(max_files).withColumn("progress", col("event_time"))
        if watermark_holds is not None:
            hold_time = timestamp_micros(coalesce("micros", lit(0)))
            events = (
                events.join(watermark_holds, "file", "left")
                .withColumn("progress", hold_time)
                .drop("micros")
            )
        heartbeats = heartbeats.select(
            *[
                timestamp_micros("micros").alias(name)
                for name in ("event_time", "progress")
            ]
        )
        watermarked = union_all([events, heartbeats]).withWatermark(
            "progress", format_interval(stream.lateness)
        )
        # The watermark is computed from `progress`; copying that column's metadata applies it to `event_time`.
        windows = stream.aggregate(
            watermarked.withMetadata(
                "event_time", watermarked.schema["progress"].metadata
            ).drop("progress")
        )
        with temporary_settings(spark, WINDOW_SETTINGS):
            _run_to_completion(
                windows.writeStream.format("parquet").option("path", output_path),
                output,
                stream.name,
            )
        return spark.read.schema(windows.schema).parquet(output_path)

    def write_heartbeat(micros: Column) -> None:
        create_values_df(spark, "micros", array_compact(array(micros))).write.parquet(
            f"{heartbeat_dir}/{uuid.uuid4().hex}"
        )

    if files_per_batch or (backlog.exists() and not backlog.read().isEmpty()):
        # Record the time ranges in a separate streaming query, so that no file is scanned for them twice.
        time_range_writer = read_events(None).writeStream.foreachBatch(
            lambda batch_df, _: backlog.append(_get_file_time_ranges(batch_df))
        )
        _run_to_completion(time_range_writer, output, f"{stream.name}-times")
        run_query(files_per_batch, _get_oldest_unread_times(backlog.read()))
        # All files have been read, so advance the watermark to where a single batch would have left it.
        write_heartbeat(
            lit(backlog.read().agg(F.max("newest")).first()[0]).cast("long")
        )
        backlog.replace(backlog.read().limit(0))
    if complete_until:
        flush_offset = (
            EVENT_TIME_LEAD if complete_until == END_OF_STREAM else timedelta()
        )
        write_heartbeat(
            unix_micros(_to_event_time(timestamp_ntz_lit(complete_until)))
            + flush_offset // timedelta.resolution
        )
    return run_query(None)


def _get_file_time_ranges(events: DataFrame) -> DataFrame:
    micros = unix_micros("event_time")
    return events.groupBy("file", "landed").agg(
        F.min(micros).alias("oldest"), F.max(micros).alias("newest")
    )


def _get_oldest_unread_times(backlog: DataFrame) -> DataFrame:
    """For each `file`, return the oldest event time (`micros`) that may still be unread after that file is read.

    Spark reads files in order of modification time, with ties in arbitrary order.
    """
    newest_first = Window.orderBy(desc(unix_micros("landed")))
    oldest_in_later_files = F.min("oldest").over(
        newest_first.rangeBetween(Window.unboundedPreceding, -1)
    )
    has_unique_mtime = (
        count("*").over(newest_first.rangeBetween(Window.currentRow, Window.currentRow))
        == 1
    )
    micros = coalesce(
        when(has_unique_mtime, oldest_in_later_files),
        F.min("oldest").over(newest_first),
    )
    return backlog.select("file", micros.alias("micros"))


def _to_event_time(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to the stream's event time, shifted by `EVENT_TIME_LEAD`.

    Out-of-range values (roughly 80,000 years from the epoch) raise an error instead of being silently dropped.
    """
    micros = epoch_micros(timestamp)
    offset_micros = EVENT_TIME_LEAD // timedelta.resolution
    range_error = raise_error(
        concat(lit("Not a time that a stream can hold: "), timestamp.cast("string"))
    )
    return timestamp_micros(
        when(F.abs(micros) >= offset_micros, range_error).otherwise(
            micros + offset_micros
        )
    )


def for_each_batch(
    output: OutputFolder,
    name: str,
    rows: DataFrame,
    apply: Callable[[DataFrame, int], object],
    feeds_itself: bool = False,
) -> None:
    """Pass each micro-batch's new or updated rows and its batch ID to `apply`, which updates the table `name`.

    After a crash, the last batch is replayed. Set `feeds_itself` for a stream that writes to one of its own sources:
    it then checks for new files before every batch, not just at startup, and stops when there are none.
    """
    if output.table(name).exists() and not list_entry_names(
        output.spark, output.progress_path(name)
    ):
        raise RuntimeError(
            f"The table {name} exists but its stream's progress is lost; rebuild it in a new folder."
        )
    _run_to_completion(
        rows.writeStream.outputMode("update").foreachBatch(apply),
        output,
        name,
        feeds_itself,
    )


def add_to_totals(
    totals: StoredTable, deltas: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add one micro-batch's signed `deltas` to a small totals table, exactly once.

    The first non-key column must be a count; keys whose count drops to 0 are deleted.
    """
    measure_cols = [name for name in deltas.columns if name not in keys]
    updated_totals = (
        totals.read(batch_id)
        .unionByName(deltas)
        .groupBy(*keys)
        .agg(*[F.sum(m).alias(m) for m in measure_cols])
    )
    totals.replace(updated_totals.where(col(measure_cols[0]) != 0), batch_id)


def _run_to_completion(
    writer: DataStreamWriter,
    output: OutputFolder,
    name: str,
    feeds_itself: bool = False,
) -> None:
    writer = writer.option("checkpointLocation", output.progress_path(name))
    query = (writer if feeds_itself else writer.trigger(availableNow=True)).start()
    await_completion = (
        query.processAllAvailable if feeds_itself else query.awaitTermination
    )
    try:
        await_completion()
    finally:
        query.stop()
    if any(
        operator.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ):
        log.warning(
            "The stream %s dropped records that landed after their window had closed",
            name,
        )
