"""Onboarding metrics for administrations that register to have their software catalogued."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, lower, struct

from civic_metrics.functions.dates import iso_day_or_default
from civic_metrics.functions.numbers import total
from civic_metrics.operators.joins import flag_has_match, join_dimension
from civic_metrics.operators.rejects import REJECTED, explode_or_reject
from civic_metrics.plans.catalogue.registry import get_regions_by_code
from civic_metrics.plans.catalogue.software import aggregate_by_publisher
from civic_metrics.sources.yaml_documents import with_records

# The YAML key of the registration list, and the launch date, used as the default for a missing timestamp.
LIST_KEY = "registrati"
LAUNCH_DAY = date(2019, 5, 1)

REGISTRATION_SCHEMA = "ipa STRING, timestamp STRING"


def registrations(files: DataFrame) -> DataFrame:
    """Parse files into one row per registration, with a lower-cased `cod_amm` and a `day` (null if unparseable).

    A file that is empty, malformed or missing the list produces one `rejected` row.
    """
    parsed_df = with_records(files, REGISTRATION_SCHEMA, root=LIST_KEY)
    return explode_or_reject(
        parsed_df, col("records"), struct("file_id", "body")
    ).select(
        lower("record.ipa").alias("cod_amm"),
        iso_day_or_default("record.timestamp", LAUNCH_DAY).alias("day"),
        REJECTED,
    )


def count_registrations(entries: DataFrame) -> DataFrame:
    """Count the rows from `registrations` per day and code, retaining the `rejected` files."""
    return entries.groupBy("day", "cod_amm", REJECTED).agg(
        count("*").alias("registrations")
    )


def count_daily_registrations(counts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Sum the output of `count_registrations` per day, in total and for administrations with catalogued software."""
    flagged_df = flag_has_match(
        counts.dropna(subset="day"),
        aggregate_by_publisher(catalogue),
        ["cod_amm"],
        "publishes",
    )
    return flagged_df.groupBy("day").agg(
        total("registrations").alias("num_pas"),
        total("registrations", where=col("publishes")).alias("num_pas_with_softwares"),
    )


def count_registrations_by_region(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """Sum the output of `count_registrations` per day and region.

    `regions` is the lookup table from `get_regions_by_code`. Unknown codes get the region ''.
    """
    joined_df = join_dimension(
        counts.dropna(subset="day"), regions, ["cod_amm"]
    ).fillna({"regione": ""})
    return joined_df.groupBy("day", "regione").agg(
        total("registrations").alias("registrations")
    )


def build_funnel_by_region(
    registry: DataFrame, entries: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Count administrations per region at each funnel stage: listed, registered, publishing and reused."""
    registered_codes = (
        entries.select("cod_amm").distinct().withColumn("registration", lit(True))
    )
    funnel_df = (
        get_regions_by_code(registry)
        .join(registered_codes, "cod_amm", "left")
        .join(aggregate_by_publisher(catalogue), "cod_amm", "left")
    )
    is_registered = col("registration").isNotNull()
    is_publisher = col("entries").isNotNull()
    return funnel_df.groupBy("regione").agg(
        count("*").alias("listed"),
        count_if(is_registered).alias("registered"),
        count_if(is_registered & is_publisher).alias("publishing"),
        count_if(is_registered & col("reused")).alias("reused"),
        count_if(~is_registered & is_publisher).alias("publishing_unregistered"),
    )
