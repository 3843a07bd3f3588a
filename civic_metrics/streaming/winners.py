"""Stateful running totals over each key's top-ranked version, such as a post's latest or an address's earliest record.

When a key's top version (`winner`) changes, the old one must be retracted from the totals, but a streaming aggregation
emits only the new one. The state therefore also tracks the version included in the totals (`counted`), which is updated
through acknowledgements: each batch writes its changes to a folder that the same stream reads as another source. A batch
thus touches only its own keys and those changed by the previous batch, and hot keys are partially aggregated map-side.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DataType

from civic_metrics.operators.joins import union_all
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.storage import rename
from civic_metrics.streaming.runs import add_to_totals, for_each_batch


def maintain_top_version_totals(
    output: OutputFolder,
    name: str,
    schema: str,
    group_cols: Sequence[str],
    versions: DataFrame,
    key: str,
    rank: Column,
) -> DataFrame:
    """Update and return the table `name`, which sums the highest-`rank` version of each `key` by `group_cols`.

    The `versions` stream must have the columns of `schema` and may arrive in any order. A top-ranked version with
    a null in any grouping column is excluded from the totals.
    """
    spark = output.spark
    totals = output.table(name, schema)
    ack_dir = f"{output.progress_path(name)}-receipts"
    measure_cols = [
        column for column in DataType.fromDDL(schema).names if column not in group_cols
    ]
    candidates = versions.select(
        key, struct(rank.alias("rank"), *group_cols, *measure_cols).alias("winner")
    )
    acks = spark.readStream.schema(candidates.schema).parquet(f"{ack_dir}/issued/*")
    combined = union_all([candidates, acks.withColumnRenamed("winner", "counted")])
    state = combined.groupBy(key).agg(
        F.max("winner").alias("winner"), F.max("counted").alias("counted")
    )

    def compute_deltas(changes: DataFrame, version_col: str, sign: int) -> DataFrame:
        rows = changes.select(f"{version_col}.*").dropna(subset=list(group_cols))
        return rows.select(
            *group_cols,
            *[(sign * col(measure)).alias(measure) for measure in measure_cols],
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ack_id = f"{batch_id}-{uuid.uuid4().hex}"
        batch_df.write.parquet(f"{ack_dir}/drafts/{ack_id}")
        changes = spark.read.schema(batch_df.schema).parquet(
            f"{ack_dir}/drafts/{ack_id}"
        )
        has_changes = not changes.isEmpty()
        if has_changes or not totals.exists():
            add_to_totals(
                totals,
                compute_deltas(changes, "winner", 1).union(
                    compute_deltas(changes, "counted", -1)
                ),
                group_cols,
                batch_id,
            )
        if has_changes:
            rename(spark, f"{ack_dir}/drafts/{ack_id}", f"{ack_dir}/issued/{ack_id}")

    pending_changes = state.where(~col("winner").eqNullSafe(col("counted")))
    for_each_batch(output, name, pending_changes, process_batch, feeds_itself=True)
    return totals.read()
