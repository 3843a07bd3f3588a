"""Join and union helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    bool_or,
    broadcast,
    col,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType


def create_values_df(
    spark: SparkSession, output_col: str, values: Sequence | Column
) -> DataFrame:
    """Create a one-column DataFrame from a short list or constant array, for keys that must appear even without data."""
    array = values if isinstance(values, Column) else lit(list(values))
    return spark.range(1, numPartitions=1).select(explode(array).alias(output_col))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so the planner knows its size and no Python workers are needed."""
    struct_type = DataType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_dimension(
    df: DataFrame, dimension_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed `df` to a dimension table of any size. The join key types must match.

    Adaptive query execution broadcasts the dimension if it is small at runtime, and otherwise splits skewed
    partitions across tasks. Both optimisations require both inputs to come directly from a shuffle, which is not
    true of a dimension just aggregated on the join keys. Also joining on the keys' hash forces that shuffle.
    """
    key_hash = xxhash64(*join_keys)
    joined_df = df.withColumn("_route", key_hash).join(
        dimension_df.withColumn("_route", key_hash), ["_route", *join_keys], how
    )
    return joined_df.drop("_route")


def flag_has_match(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the join key exists in `lookup_df`, without duplicating rows."""
    keys_df = lookup_df.select(*join_keys).distinct().withColumn(flag_col, lit(True))
    return join_dimension(df, keys_df, join_keys).fillna({flag_col: False})


def zero_fill_dimension(
    metrics_df: DataFrame, key: str, members: Sequence[str]
) -> DataFrame:
    """Return one row per member, filling missing metrics with 0. `metrics_df` must be unique on `key`."""
    dimension_df = create_values_df(metrics_df.sparkSession, key, members)
    filtered_df = metrics_df.where(col(key).isin(*members))
    # At most one row per member remains, so the length of `members` bounds the broadcast size.
    return dimension_df.join(broadcast(filtered_df), key, "left").fillna(0)


def merge_entity_sources(
    df: DataFrame,
    key: str,
    source: str,
    shared: Sequence[str],
    fields: Mapping[str, Mapping[str, str]],
    order_col: str = "seq",
) -> DataFrame:
    """Merge records from multiple sources into one row per entity, as a full outer merge in a single aggregation.

    `fields` maps each value of the `source` column, in priority order, to a mapping of output to input columns.
    These take their values from that source's latest record, including nulls. The `shared` columns come from the
    entity's first record by priority and `order_col`. `in_<source>` indicates whether the entity exists in a source.
    """
    priority = array_position(lit(list(fields)), col(source))
    agg_exprs = [min_by(name, "_precedence").alias(name) for name in shared]
    for source_name, column_mapping in fields.items():
        is_from_source = col(source) == source_name
        source_order = when(is_from_source, col(order_col))
        agg_exprs += [
            max_by(column, source_order).alias(name)
            for name, column in column_mapping.items()
        ]
        agg_exprs.append(bool_or(is_from_source).alias(f"in_{source_name}"))
    return (
        df.withColumn("_precedence", struct(priority, order_col))
        .groupBy(key)
        .agg(*agg_exprs)
    )
