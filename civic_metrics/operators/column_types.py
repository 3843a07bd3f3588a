"""Infer a safe data type for each string column of a table loaded without a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, nullif, struct, when

from civic_metrics.functions import exact_column
from civic_metrics.functions.dates import iso_day
from civic_metrics.functions.numbers import total
from civic_metrics.functions.text import is_blank
from civic_metrics.operators.joins import create_values_df, union_all

CELL_CLASSES = ("blank", "boolean", "integer", "double", "timestamp", "text")

# Casts are far more lenient than these patterns: '1d' parses as a double, 'yes' as a boolean, '2020' as a timestamp.
INTEGER_PATTERN = r"^[+-]?\d{1,18}\z"
DOUBLE_PATTERN = r"^[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"
TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"


def _classify_cell(cell: Column) -> Column:
    """Return the index in `CELL_CLASSES` of the first class that matches the entire cell."""
    class_index = CELL_CLASSES.index
    is_timestamp = cell.rlike(TIMESTAMP_PATTERN) & iso_day(cell).isNotNull()
    return (
        when(is_blank(cell), class_index("blank"))
        .when(cell.isin("True", "False"), class_index("boolean"))
        # Regexes are slow, so guard them with cheap checks: signs and digits sort before ':'.
        .when(cell >= ":", class_index("text"))
        .when(
            cell.endswith("Z"),
            when(is_timestamp, class_index("timestamp")).otherwise(class_index("text")),
        )
        .when(cell.rlike(INTEGER_PATTERN), class_index("integer"))
        .when(cell.rlike(DOUBLE_PATTERN), class_index("double"))
        .otherwise(class_index("text"))
    )


def _inferred_type() -> Column:
    boolean_count, integer_count, double_count, timestamp_count, text_count = (
        col(f"{name}_cells") for name in CELL_CLASSES[1:]
    )
    non_blank_count = (
        boolean_count + integer_count + double_count + timestamp_count + text_count
    )
    return (
        when(non_blank_count == 0, "string")
        .when(boolean_count == non_blank_count, "boolean")
        .when(integer_count == non_blank_count, "bigint")
        .when(integer_count + double_count == non_blank_count, "double")
        .when(timestamp_count == non_blank_count, "timestamp")
        .otherwise("string")
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one row per string column with `column_name`, cell counts by class, and `inferred_type`.

    Checks every cell in a single scan rather than sampling, so a rare nonconforming value cannot be lost in a cast.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    if not string_cols:
        raise ValueError("The table has no text column.")
    cells = df.unpivot([], list(map(exact_column, string_cols)), "column_name", "cell")
    class_counts = cells.groupBy(
        "column_name", _classify_cell(col("cell")).alias("class")
    ).count()
    count_exprs = [
        total("count", where=col("class") == i).alias(f"{name}_cells")
        for i, name in enumerate(CELL_CLASSES)
    ]
    # An empty table has no class counts, but its columns must still appear in the profile.
    all_columns_df = union_all(
        [class_counts, create_values_df(df.sparkSession, "column_name", string_cols)]
    )
    return (
        all_columns_df.groupBy("column_name")
        .agg(*count_exprs)
        .withColumn("inferred_type", _inferred_type())
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the first type that matches all its values. Empty strings become null."""
    inferred_types = (
        profile_text_columns(df).select("column_name", "inferred_type").collect()
    )
    cast_exprs = {}
    for name, inferred_type in inferred_types:
        target_type = "timestamp_ntz" if inferred_type == "timestamp" else inferred_type
        cast_exprs[name] = nullif(exact_column(name), lit("")).cast(target_type)
    return df.withColumns(cast_exprs)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with `data_type`, `row_count`, `filled` (non-null count) and `total` (numeric sum)."""

    def build_summary(name: str, data_type: str) -> Column:
        numeric_value = (
            exact_column(name) if data_type in ("bigint", "double") else lit(None)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(data_type.removesuffix("_ntz")).alias("data_type"),
            count("*").alias("row_count"),
            count(exact_column(name)).alias("filled"),
            F.sum(numeric_value.cast("double")).alias("total"),
        )

    summaries = array(
        *[build_summary(name, data_type) for name, data_type in df.dtypes]
    )
    return df.agg(summaries.alias("columns")).select(inline("columns"))
