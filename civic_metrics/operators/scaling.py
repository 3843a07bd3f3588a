"""Sample weighting to match official control totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, try_divide, when

from civic_metrics.functions.numbers import total


def scale(sample_value: Column, sample_total: Column, control_total: Column) -> Column:
    """Scale `sample_value` by `control_total / sample_total`, returning null if `sample_total` is 0."""
    return try_divide(sample_value.cast("double") * control_total, sample_total)


def rescale_to_total(
    sample_df: DataFrame,
    dimensions: Sequence[str],
    weight_col: str,
    control_total: Column,
) -> DataFrame:
    """Sum `weight_col` by each dimension in a single scan and scale each breakdown to `control_total`.

    Returns `dimension`, `code`, `sampled` and `scaled`. Null codes count toward the sample total but are
    omitted from the output. Any resulting shortfall is allocated to the dimension's highest code.
    """
    cells_df = sample_df.groupBy(*dimensions).agg(total(weight_col).alias("sampled"))
    code_totals_df = (
        cells_df.unpivot("sampled", list(dimensions), "dimension", "code")
        .groupBy("dimension", "code")
        .agg(total("sampled").alias("sampled"))
    )
    dimension_totals_df = code_totals_df.groupBy("dimension").agg(
        total("sampled").alias("sample_total"),
        total("sampled", where=col("code").isNull()).alias("uncoded"),
        F.max("code").alias("highest"),
    )
    scaled_value, scaled_uncoded = (
        scale(col(name), col("sample_total"), col("control"))
        for name in ("sampled", "uncoded")
    )
    adjustment = when(
        col("code") == col("highest"), greatest(scaled_uncoded, lit(0.0))
    ).otherwise(0.0)
    # Safe to broadcast: there is only one row per dimension.
    return (
        code_totals_df.join(
            broadcast(dimension_totals_df.withColumn("control", control_total)),
            "dimension",
        )
        .where(col("code").isNotNull())
        .select(
            "dimension", "code", "sampled", (scaled_value + adjustment).alias("scaled")
        )
    )


def rake(
    cells_df: DataFrame,
    value_col: str,
    margins: Mapping[str, Sequence[str]],
    num_iterations: int,
) -> DataFrame:
    """Apply iterative proportional fitting to the positive `value_col` of an aggregated contingency table.

    `margins` maps each target total column to its grouping keys. Each iteration scales the
    cells to every margin in turn, so the last margin is matched exactly.
    """
    for _ in range(num_iterations):
        for target_col, keys in margins.items():
            factor = col(target_col) / F.sum(value_col).over(Window.partitionBy(*keys))
            cells_df = cells_df.withColumn(value_col, col(value_col) * factor)
    return cells_df
