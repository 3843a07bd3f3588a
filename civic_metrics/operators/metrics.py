"""Wide metric tables: one row per key, one column per named metric."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, min_by

from civic_metrics.functions import ColumnOrName, as_column
from civic_metrics.functions.numbers import total
from civic_metrics.operators.joins import union_all


@dataclass(frozen=True, eq=False)
class MetricSource:
    """Named aggregates over one table, computed in a single scan and shuffle. Rows with a null key are excluded."""

    rows: DataFrame
    key: ColumnOrName
    metrics: Mapping[str, Column]

    def by(self, key_name: str) -> DataFrame:
        """Aggregate this source's metrics to one row per key."""
        agg_exprs = [expr.alias(name) for name, expr in self.metrics.items()]
        aggregated_df = self.rows.groupBy(as_column(self.key).alias(key_name)).agg(
            *agg_exprs
        )
        return aggregated_df.where(col(key_name).isNotNull())


def build_metric_table(key: str, sources: Sequence[MetricSource]) -> DataFrame:
    """Combine metrics from multiple sources into a wide table, in declaration order, filling missing values with 0.

    Each source is aggregated separately first to avoid join fan-out.
    """
    return align_metrics(key, [source.by(key) for source in sources])


def align_metrics(key: str, dfs: Sequence[DataFrame]) -> DataFrame:
    """Compute the zero-filled full outer join of DataFrames that are unique on `key`, in a single shuffle."""
    metric_names = [name for df in dfs for name in df.columns if name != key]
    if duplicates := sorted(
        {name for name in metric_names if metric_names.count(name) > 1}
    ):
        raise ValueError(f"Metrics are declared more than once: {duplicates}")
    return (
        union_all(dfs)
        .groupBy(key)
        .agg(*[total(name).alias(name) for name in metric_names])
    )


def first_seen(
    df: DataFrame, entity_col: ColumnOrName, order: str, name: str, day_col: str = "day"
) -> MetricSource:
    """Build the metric `name`, counting each non-null entity once, on the day of its row with the lowest `order`.

    Order by `day_col` for event-time order, or by a sequence number for arrival order.
    `entity_col` may be an exploded array.
    """
    occurrences_df = df.withColumn("_entity", as_column(entity_col)).where(
        col("_entity").isNotNull()
    )
    first_seen_df = occurrences_df.groupBy("_entity").agg(
        min_by(day_col, order).alias(day_col)
    )
    return MetricSource(first_seen_df, day_col, {name: count("*")})
