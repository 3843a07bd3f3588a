"""The registry of public administrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    lower,
    max_by,
    size,
    split,
    substr,
    when,
)

from civic_metrics.functions.text import or_empty
from civic_metrics.operators.columns import compute_once
from civic_metrics.operators.ordering import build_value_history
from civic_metrics.sources.delimited import DelimitedFileSet
from civic_metrics.sources.text_files import Files

# The tab-separated fields of a registry line, after the code.
FIELDS = ("des_amm", "comune", "provincia", "regione", "tipologia")

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_registry_files(
    spark: SparkSession, path: str, selected_files: Files | None = None
) -> DataFrame:
    """Read `seq`, `cod_amm` and `FIELDS` from TSV files, resolving columns by each file's own header.

    Quotes are treated as literals, values are not trimmed, and fields missing from a short line are null. Extra columns
    are ignored, and a missing required column fails the read. Without `seq`, order is derived from file name and line.
    """
    file_set = DelimitedFileSet(spark, path, "\t", quoted=False, only=selected_files)

    def get_required_field(name: str) -> Column:
        file_set.require(name, indices := file_set.places(name))
        return when(
            file_set.by_layout(indices) < size("cells"),
            or_empty(file_set.cell(indices)),
        )

    generate_seq = set(file_set.places("seq")) == {-1}
    seq = (
        col("seq")
        if generate_seq
        else get_required_field("seq").try_cast("long").alias("seq")
    )
    return file_set.rows(generate_seq).select(
        seq, *[get_required_field(name).alias(name) for name in ("cod_amm", *FIELDS)]
    )


def administration_history(entries: DataFrame) -> DataFrame:
    """Build the change history per lower-cased code from the output of `read_registry_files`.

    Each `version` of the fields is valid from `from_seq` until `to_seq`.
    """
    return build_value_history(
        _drop_blank_and_header_rows(entries.fillna("")), ["cod_amm"], FIELDS, "seq"
    )


def get_latest_administrations(entries: DataFrame) -> DataFrame:
    """Deduplicate the output of `read_registry_files`, keeping the latest entry per lower-cased code.

    Missing values are never filled from earlier entries.
    """
    # One aggregate per field lets Catalyst prune unused columns before the shuffle.
    latest_fields = [max_by(name, "seq").alias(name) for name in FIELDS]
    grouped_by_code = _drop_blank_and_header_rows(entries).groupBy("cod_amm")
    return grouped_by_code.agg(
        *latest_fields, F.max("seq").alias("last_seq"), count("*").alias("versions")
    )


def administrations(raw_df: DataFrame) -> DataFrame:
    """Parse the raw table and apply `get_latest_administrations`. Quotes are literals, so splitting on tabs suffices."""
    line = col("raw_line")
    line_without_bom = when(
        line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))
    ).otherwise(line)
    fields = [
        get("fields", i).alias(name) for i, name in enumerate(("cod_amm", *FIELDS))
    ]
    return get_latest_administrations(
        compute_once(raw_df, fields=split(line_without_bom, "\t")).select(
            "seq", *fields
        )
    )


def get_regions_by_code(raw_df: DataFrame) -> DataFrame:
    """Return the `regione` of each administration, or '' if its latest entry has none."""
    return administrations(raw_df).select("cod_amm", "regione").fillna("")


def _drop_blank_and_header_rows(entries: DataFrame) -> DataFrame:
    """Lower-case `cod_amm`, then drop rows without a code and repeated header rows."""
    return entries.withColumn("cod_amm", lower("cod_amm")).where(
        ~col("cod_amm").isin("", "cod_amm")
    )
