"""Migration stage per municipality, updated incrementally as feed records and corrections arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from civic_metrics.execution import cached, run_concurrently
from civic_metrics.operators.ordering import keep_last
from civic_metrics.operators.rejects import filter_accepted, rejects
from civic_metrics.plans.migration.records import MIGRATED, parse_stage_records
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.tables import stream_table
from civic_metrics.streaming.runs import for_each_batch

STAGES_SCHEMA = "codice_istat STRING, stage STRING, stage_date DATE, abitanti BIGINT, last_seq BIGINT, records BIGINT"


def stream_stages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each municipality's migration stage into the stages table, and return the table.

    Records may arrive in any order; a stage never regresses. Records that are malformed or have no municipality
    code are quarantined.
    """
    output = OutputFolder(spark, output_dir)
    stages = output.keyed_table("live_stages", STAGES_SCHEMA, ["codice_istat"])

    def read_records() -> DataFrame:
        return parse_stage_records(
            stream_table(spark, input_dir, "migration_feeds", files_per_batch)
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Force evaluation so that Spark commits its state, even for a replayed batch that is already in the table.
        with cached(batch_df):
            batch_df.count()
            stages.upsert(batch_df, batch_id)

    # Rejected records use a separate stream, since the state store would otherwise retain them forever.
    quarantine_batch = partial(output.set_aside, "live_stage_records")
    streams = {
        "stages": partial(
            for_each_batch,
            output,
            "live_stages",
            _aggregate_furthest_stage(filter_accepted(read_records())),
            upsert_batch,
        ),
        "rejects": partial(
            for_each_batch,
            output,
            "live_stage_records",
            rejects(read_records()),
            quarantine_batch,
        ),
    }
    run_concurrently(spark, streams)
    return stages.read()


def _aggregate_furthest_stage(records: DataFrame) -> DataFrame:
    """Aggregate the streaming state per municipality: its most advanced stage's latest report, and its record count."""
    reports = records.selectExpr(
        "codice_istat", "feed AS stage", "stage_date", "abitanti", "seq AS last_seq"
    )
    return keep_last(
        reports,
        ["codice_istat"],
        struct(col("stage") == MIGRATED, "last_seq"),
        records=count("*"),
    )
