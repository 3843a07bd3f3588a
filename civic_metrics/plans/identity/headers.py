"""Handle schema drift between weekly delivery headers and the expected provider list."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from civic_metrics.functions.dates import week_start
from civic_metrics.operators.joins import create_local_df, union_all
from civic_metrics.sources.delimited import DelimitedFileSet

# Required in every delivery. All other columns are treated as counts.
FIXED_HEADERS = ("year", "week", "total")

LOADED = "loaded"
IGNORED = "ignored"
ABSENT = "absent"


def unpivot_delivery_counts(
    delivery: DelimitedFileSet, series: str, providers: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot the count columns to one row per input row and `provider` (the column header), adding `week_start`.

    If `providers` is given, only exactly matching headers are included. A file missing a provider's column yields
    no rows for that provider. A file missing any of the `FIXED_HEADERS` fails the read.
    """
    for name in FIXED_HEADERS:
        delivery.require(name, delivery.places(name, exact=True))

    def build_count_struct(name: str) -> Column:
        positions = delivery.places(name, exact=True)
        count_struct = struct(
            lit(name).alias("provider"),
            delivery.cell(positions).try_cast("long").alias("issued"),
        )
        return when(delivery.by_layout(positions) >= 0, count_struct)

    counts = array(
        *[
            build_count_struct(name)
            for name in _get_count_column_headers(delivery)
            if providers is None or name in providers
        ]
    )
    counts = array_compact(counts.cast("array<struct<provider: string, issued: long>>"))
    date_cols = [
        delivery.cell(delivery.places(name, exact=True)).try_cast("int").alias(name)
        for name in ("year", "week")
    ]
    parsed_df = (
        delivery.rows()
        .select(*date_cols, counts.alias("counts"))
        .withColumn("week_start", week_start("year", "week"))
    )
    long_df = parsed_df.select("*", inline("counts"))
    return long_df.select(
        lit(series).alias("series"), "provider", "year", "week", "issued", "week_start"
    )


def audit_headers(
    deliveries: Mapping[str, DelimitedFileSet],
    providers: Sequence[str],
    published_df: DataFrame,
) -> DataFrame:
    """Reconcile delivered and published counts per `series` and `name` (an expected provider or a count header).

    `status` is loaded for an expected header, ignored for an unexpected one, and absent for a provider with no column.
    For an ignored header, `resembles` is the provider it matches case-insensitively. `delivered` is the source column's
    sum; `published_rows` and `published` are the row count and sum for that name in `published_df`.
    """
    providers_by_lowercase = {name.lower(): name for name in reversed(providers)}
    status_rows = []
    for series, delivery in deliveries.items():
        headers = _get_count_column_headers(delivery)
        for name in dict.fromkeys([*providers, *headers]):
            status = (
                ABSENT
                if name not in headers
                else LOADED if name in providers else IGNORED
            )
            status_rows.append(
                (
                    series,
                    name,
                    status,
                    (
                        providers_by_lowercase.get(name.lower())
                        if status == IGNORED
                        else None
                    ),
                )
            )
    status_df = create_local_df(
        published_df.sparkSession,
        status_rows,
        "series STRING, name STRING, status STRING, resembles STRING",
    )

    delivered_df = union_all(
        unpivot_delivery_counts(delivery, series)
        for series, delivery in deliveries.items()
    )
    counts_df = union_all(
        [
            delivered_df.withColumnRenamed("issued", "sent"),
            published_df.withColumn("rows", lit(1)),
        ]
    )
    totals_df = counts_df.groupBy("series", col("provider").alias("name")).agg(
        F.sum("sent").alias("delivered"),
        count("rows").alias("published_rows"),
        F.sum("issued").alias("published"),
    )
    audit_df = status_df.join(totals_df, ["series", "name"], "left").fillna(0)
    return audit_df.withColumn(
        "delivered", when(col("status") != ABSENT, col("delivered"))
    )


def _get_count_column_headers(delivery: DelimitedFileSet) -> list[str]:
    return list(
        dict.fromkeys(
            name
            for header in delivery.headers
            for name in header
            if name not in FIXED_HEADERS
        )
    )
