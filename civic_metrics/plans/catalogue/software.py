"""Metrics for software catalogue entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lower,
    max_by,
    try_divide,
)

from civic_metrics.functions.arrays import array_mean, has_elements
from civic_metrics.functions.dates import iso_day
from civic_metrics.functions.numbers import total
from civic_metrics.operators.columns import explode_with_position
from civic_metrics.operators.joins import zero_fill_dimension
from civic_metrics.operators.metrics import MetricSource, first_seen, build_metric_table
from civic_metrics.operators.ordering import keep_last
from civic_metrics.operators.timeline import add_running_totals
from civic_metrics.plans.catalogue.registry import get_regions_by_code
from civic_metrics.plans.territory.regions import REGIONS
from civic_metrics.storage import materialize

USED_BY = "publiccode.used_by"
LABEL_LISTS = {
    "categories": "publiccode.categories",
    "audiences": "publiccode.intended_audience.scope",
}

# Schema of one entry in the catalogue's YAML list, using the source field names.
RAW_ENTRY_SCHEMA = """
    slug STRING, vitalityDataChart ARRAY<DOUBLE>,
    publiccode STRUCT<
        releaseDate: STRING, usedBy: ARRAY<STRING>, categories: ARRAY<STRING>,
        intendedAudience: STRUCT<scope: ARRAY<STRING>>, it: STRUCT<riuso: STRUCT<codiceIPA: STRING>>
    >
"""


def publisher_code() -> Column:
    """Return the lowercase registry code of the administration that released the entry for reuse, or null."""
    return lower("publiccode.it.riuso.codice_ipa")


def release_day() -> Column:
    """Return the entry's release date."""
    return iso_day("publiccode.release_date")


def is_reused() -> Column:
    """Return whether the entry's `used_by` list is non-empty."""
    return has_elements(USED_BY)


def vitality() -> Column:
    """Return the entry's mean recent activity score, or 0 if it has no scores."""
    return array_mean("vitality_data_chart")


def get_latest_entries(catalogue: DataFrame, **columns: Column) -> DataFrame:
    """Return the latest entry per slug, selecting `slug`, `seq` and `columns` first to reduce the shuffle."""
    projected = catalogue.select(
        "slug", "seq", *[column.alias(name) for name, column in columns.items()]
    )
    return keep_last(projected, ["slug"], "seq")


def _explode_reuser_names(entries: DataFrame) -> DataFrame:
    return entries.withColumn("reuser", explode("used_by")).withColumn(
        "reuser", lower("reuser")
    )


def release_metrics(catalogue: DataFrame) -> MetricSource:
    """Define metrics per release day: total, released-for-reuse and reused entry counts, and mean vitality."""
    metrics = {
        "num_softwares": count("*"),
        "num_softwares_reuse": count(publisher_code()),
        "num_softwares_reusing": count_if(is_reused()),
        "vitality": avg(vitality()),
    }
    return MetricSource(catalogue, release_day(), metrics)


def compute_daily_metrics(catalogue: DataFrame) -> DataFrame:
    """Combine `release_metrics` with daily counts of new publishers and reusers.

    An administration counts as new on the release day of its first entry in catalogue order, which may not be
    its earliest release. Use `compute_adoption_curve` for chronological order.
    """
    dated_entries = catalogue.select(
        "seq",
        release_day().alias("day"),
        publisher_code().alias("publisher"),
        col(USED_BY).alias("used_by"),
    ).dropna(subset="day")
    sources = [
        first_seen(dated_entries, "publisher", order="seq", name="num_pas"),
        release_metrics(catalogue),
        first_seen(
            _explode_reuser_names(dated_entries),
            "reuser",
            order="seq",
            name="num_pas_reusing",
        ),
    ]
    return build_metric_table("day", sources)


def compute_reuse_shares(daily_metrics: DataFrame) -> DataFrame:
    """Compute the fractions of software released for reuse and reused, as ratios of sums, not means of ratios."""
    totals = daily_metrics.agg(
        total("num_softwares").alias("software_total"),
        total("num_softwares_reuse").alias("num_reuse"),
        total("num_softwares_reusing").alias("num_reusing"),
    )
    count_cols = ("num_reuse", "num_reusing")
    return totals.withColumns(
        {f"{name}_percent": try_divide(name, "software_total") for name in count_cols}
    )


def compute_adoption_curve(catalogue: DataFrame) -> DataFrame:
    """Compute new and cumulative software, publisher and reuser counts chronologically by release day."""
    latest = get_latest_entries(
        catalogue, day=release_day(), publisher=publisher_code(), used_by=col(USED_BY)
    )
    dated_entries = materialize(latest.dropna(subset="day"), "latest-software")
    sources = [
        MetricSource(dated_entries, "day", {"new_softwares": count("*")}),
        first_seen(dated_entries, "publisher", order="day", name="new_publishers"),
        first_seen(
            _explode_reuser_names(dated_entries),
            "reuser",
            order="day",
            name="new_reusers",
        ),
    ]
    running_total_cols = {
        f"total_{name}": f"new_{name}"
        for name in ("softwares", "publishers", "reusers")
    }
    return add_running_totals(
        build_metric_table("day", sources), "day", running_total_cols
    )


def aggregate_by_publisher(catalogue: DataFrame) -> DataFrame:
    """Count entries per publishing administration (`cod_amm`) and flag whether any are reused."""
    return (
        catalogue.groupBy(publisher_code().alias("cod_amm"))
        .agg(count("*").alias("entries"), bool_or(is_reused()).alias("reused"))
        .dropna(subset="cod_amm")
    )


def aggregate_by_region(catalogue: DataFrame, registry: DataFrame) -> DataFrame:
    """Run `compute_regional_counts` with a region lookup built from the raw `registry` rows."""
    return compute_regional_counts(catalogue, get_regions_by_code(registry))


def compute_regional_counts(
    catalogue: DataFrame, administrations: DataFrame
) -> DataFrame:
    """Count publishing administrations and their entries in each of the twenty regions."""
    publishers = aggregate_by_publisher(catalogue).join(administrations, "cod_amm")
    counts = publishers.groupBy("regione").agg(
        count("*").alias("num_pas"), F.sum("entries").alias("num_softwares")
    )
    return zero_fill_dimension(counts, "regione", REGIONS)


def explode_labels(catalogue: DataFrame, label_type: str) -> DataFrame:
    """Explode categories or audiences into one row per slug and array position, keyed by `<slug>_<position>`.

    If a slug has multiple entries, the latest value at each position is kept.
    """
    label_col = f"software_{label_type}"
    labels = explode_with_position(
        catalogue, "slug", LABEL_LISTS[label_type], label_col
    )
    return labels.groupBy("slug").agg(max_by(label_col, "seq").alias(label_col))


def build_dashboard_tables(
    catalogue: DataFrame, registry: DataFrame
) -> dict[str, DataFrame]:
    """Build the daily, regional, category and audience tables, keyed by output table name."""
    labels = {
        f"catalogue_{name}": explode_labels(catalogue, name) for name in LABEL_LISTS
    }
    return {
        "catalogue_daily": compute_daily_metrics(catalogue),
        "catalogue_regions": aggregate_by_region(catalogue, registry),
        **labels,
    }


def build_category_audience_matrix(catalogue: DataFrame) -> DataFrame:
    """Compute software, reused software and publisher counts and mean vitality per category and audience."""
    labels = {name: array_distinct(path) for name, path in LABEL_LISTS.items()}
    latest = get_latest_entries(
        catalogue,
        reused=is_reused(),
        publisher=publisher_code(),
        vitality=vitality(),
        **labels,
    )
    exploded = latest.withColumn("category", explode("categories")).withColumn(
        "audience", explode("audiences")
    )
    return (
        exploded.dropna(subset=["category", "audience"])
        .groupBy("category", "audience")
        .agg(
            count("*").alias("softwares"),
            count_if("reused").alias("reused"),
            count_distinct("publisher").alias("publishers"),
            avg("vitality").alias("vitality"),
        )
    )
