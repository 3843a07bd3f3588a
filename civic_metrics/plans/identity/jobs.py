"""Jobs that publish the digital identity tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, LongType, StructField, StructType

from civic_metrics.execution import cached, run_concurrently
from civic_metrics.operators.joins import union_all
from civic_metrics.plans.identity.headers import audit_headers, unpivot_delivery_counts
from civic_metrics.plans.identity.sample import (
    CODE_LISTS,
    compute_breakdowns,
    decode_details,
)
from civic_metrics.plans.identity.weekly import (
    PROVIDERS,
    SERIES,
    UNLISTED_PROVIDERS,
    unpivot_providers,
    growth,
    compute_yearly_shares,
)
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.delimited import DelimitedFileSet, read_delimited
from civic_metrics.sources.tables import SCHEMAS
from civic_metrics.storage import releasing_scratch

WEEK_SCHEMA = "year INT, week INT"


def get_delivery_filename(delivery: str) -> str:
    """Return the file or directory name for a delivery (`overall`, `eighteen` or `details`)."""
    return f"issuance_{delivery}.tsv"


def read_weekly_deliveries(
    spark: SparkSession,
    input_dir: str,
    headers: Mapping[str, str] | None = None,
    providers: Sequence[str] = PROVIDERS,
    keys: str = f"seq BIGINT, {WEEK_SCHEMA}",
) -> DataFrame:
    """Read and union both weekly deliveries, tagging each row with its `series`.

    `keys` is the DDL schema of the key columns. Provider headers must match `providers` exactly.
    """
    unlisted_providers = [name for name in UNLISTED_PROVIDERS if name not in providers]
    count_fields = [
        StructField(name, LongType())
        for name in ("total", *providers, *unlisted_providers)
    ]
    schema = StructType([*DataType.fromDDL(keys), *count_fields])

    def read_series(series: str) -> DataFrame:
        path = f"{input_dir}/{get_delivery_filename(series)}"
        df = read_delimited(
            spark,
            path,
            schema,
            "\t",
            headers,
            optional=unlisted_providers,
            exact=providers,
        )
        return df.withColumn("series", lit(series))

    return union_all(
        run_concurrently(
            spark, {series: partial(read_series, series) for series in SERIES}
        ).values()
    )


@releasing_scratch
def publish_weekly_issuance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    providers: Sequence[str] = PROVIDERS,
) -> DataFrame:
    """Publish only the two weekly deliveries in long format, using the column headers as provider names.

    Returns each provider's yearly total and share.
    """
    weekly_df = read_weekly_deliveries(
        spark, input_dir, providers=providers, keys=WEEK_SCHEMA
    )
    long_df = unpivot_providers(weekly_df, providers)
    tables = {
        f"provider_weeks_{series}": long_df.where(col("series") == series)
        for series in SERIES
    }
    with OutputFolder(spark, output_dir).release() as release:
        return compute_yearly_shares(union_all(release.add_all(tables).values()))


@releasing_scratch
def audit_weekly_issuance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    providers: Sequence[str] = PROVIDERS,
) -> DataFrame:
    """Publish the weekly deliveries, tolerating schema drift, and report any counts left unpublished.

    A column is loaded only if its header exactly matches one of `providers`; a provider with no column gets no rows.
    A missing year, week or total column fails the run and leaves the output unchanged. Returns the header audit.
    """
    paths = {
        series: f"{input_dir}/{get_delivery_filename(series)}" for series in SERIES
    }
    deliveries = run_concurrently(
        spark,
        {
            series: partial(DelimitedFileSet, spark, path, "\t")
            for series, path in paths.items()
        },
    )
    tables = {
        f"provider_weeks_{series}": unpivot_delivery_counts(delivery, series, providers)
        for series, delivery in deliveries.items()
    }
    with OutputFolder(spark, output_dir).release() as release:
        published_df = union_all(release.add_all(tables).values())
        return release.add(
            "provider_header_audit", audit_headers(deliveries, providers, published_df)
        )


@releasing_scratch
def publish_identity_issuance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    headers: Mapping[str, str] | None = None,
    providers: Sequence[str] = PROVIDERS,
) -> DataFrame:
    """Publish the seven identity tables from the three tab-separated deliveries.

    `providers` lists the provider column headers, which are also used as provider names. `headers` maps any
    other columns that are named differently in the source files. Returns the union of the three breakdowns.
    """
    weekly_df = read_weekly_deliveries(spark, input_dir, headers, providers)
    details_path = f"{input_dir}/{get_delivery_filename('details')}"
    details_df = read_delimited(
        spark,
        details_path,
        SCHEMAS["issuance_details"],
        "\t",
        headers,
        keep_others=True,
    )
    long_df = unpivot_providers(weekly_df, providers)
    tables = {
        f"identity_weekly_{series}": long_df.where(col("series") == series)
        for series in SERIES
    }
    tables |= {
        "identity_growth": growth(weekly_df),
        "identity_details": decode_details(details_df),
    }

    with OutputFolder(spark, output_dir).release() as release:
        staged_tables = release.add_all(tables)
        official_total = (
            staged_tables["identity_growth"].select("total_issued").scalar()
        )
        with cached(
            compute_breakdowns(staged_tables["identity_details"], official_total)
        ) as scaled_df:
            breakdowns = {
                f"identity_by_{name}": scaled_df.where(col("dimension") == name)
                for name in CODE_LISTS
            }
            return union_all(release.add_all(breakdowns).values())
