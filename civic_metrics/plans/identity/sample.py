"""Population estimates from the detailed issuance sample, scaled to the official counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from civic_metrics.functions.dates import LAST_WEEK, week_start, parse_year_week
from civic_metrics.functions.numbers import is_positive, total
from civic_metrics.functions.text import decode
from civic_metrics.operators.columns import compute_once, decode_codes
from civic_metrics.operators.scaling import rake, rescale_to_total, scale
from civic_metrics.plans.identity.weekly import (
    PROVIDERS,
    compute_official_counts,
    filter_overall_series,
)

# Published labels for the age band, sex and issuing channel codes. Two age codes share a label.
CODE_LISTS = {
    "fascia_eta": {
        1: "18-24",
        2: "24-34",
        3: "35-44",
        4: "45-54",
        5: "55-64",
        6: "65-74",
        7: ">75",
        8: "Sconosciuta",
        9: "18-24",
    },
    "sesso": {1: "Maschile", 2: "Femminile", 3: "Non dichiarato"},
    "modalita_rilascio": {1: "Online cie", 2: "Online webcam", 3: "Offline"},
}

STRATUM_KEYS = ("year", "week", "provider")

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def decode_details(details_df: DataFrame) -> DataFrame:
    """Add `week_start` (Monday) and decoded labels to every record."""
    year, week = parse_year_week("num_settimana")
    dated_df = details_df.withColumns({"_year": year, "_week": week}).withColumn(
        "week_start", week_start("_year", "_week")
    )
    return decode_codes(dated_df.drop("_year", "_week"), CODE_LISTS)


def control_total(weekly_df: DataFrame) -> Column:
    """Return the official number of identities issued as a scalar subquery."""
    return filter_overall_series(weekly_df).agg(total("total")).scalar()


def sample_total(details_df: DataFrame) -> Column:
    """Return the number of identities in the sample as a scalar subquery."""
    return details_df.agg(total("id_rilasciate")).scalar()


def compute_breakdowns(details_df: DataFrame, official_total: Column) -> DataFrame:
    """Aggregate identities by age band, sex and channel, scaling each breakdown to the official total."""
    scaled_df = rescale_to_total(
        details_df, list(CODE_LISTS), "id_rilasciate", official_total
    )
    labels = [
        when(col("dimension") == name, decode("code", codes))
        for name, codes in CODE_LISTS.items()
    ]
    return scaled_df.select(
        "dimension",
        "code",
        coalesce(*labels).alias("label"),
        col("sampled").alias("sample_issued"),
        col("scaled").alias("totale"),
    )


def build_breakdown_cube(details_df: DataFrame, weekly_df: DataFrame) -> DataFrame:
    """Return scaled counts for every combination of dimensions, labelling rolled-up dimensions 'all'."""
    dimensions = ["uid", *CODE_LISTS]
    # Pre-aggregate so the cube expands grouped rows, rather than raw records, into its 16 grouping sets.
    aggregated_df = details_df.groupBy(*dimensions).agg(
        total("id_rilasciate").alias("issued")
    )
    grouping_flags = [grouping(name).alias(f"any_{name}") for name in dimensions]
    cube_df = aggregated_df.cube(*dimensions).agg(
        total("issued").alias("sample_issued"), *grouping_flags
    )
    dimension_labels = [
        when(col(f"any_{name}") == 1, "all")
        .otherwise(coalesce(col(name).cast("string"), lit("missing")))
        .alias(name)
        for name in dimensions
    ]
    scaled_count = scale(
        col("sample_issued"), sample_total(details_df), control_total(weekly_df)
    )
    return cube_df.select(
        *dimension_labels, "sample_issued", scaled_count.alias("totale")
    )


def compute_sample_counts(details_df: DataFrame) -> DataFrame:
    """Sum the sample into `sampled` per valid year, week and listed provider."""
    year, week = parse_year_week("num_settimana")
    listed_df = details_df.where(col("uid").between(1, len(PROVIDERS)))
    aggregated_df = listed_df.groupBy("num_settimana", "uid").agg(
        total("id_rilasciate").alias("sampled")
    )
    valid_df = compute_once(aggregated_df, year=year, week=week).where(
        col("week") <= LAST_WEEK
    )
    return valid_df.groupBy("year", "week", col("uid").alias("provider")).agg(
        total("sampled").alias("sampled")
    )


def reconcile_sample(details_df: DataFrame, weekly_df: DataFrame) -> DataFrame:
    """Compare sample and official counts per week and provider, adding `coverage` and a reconciliation `status`."""
    official = col("official")
    sampled = col("sampled")
    status = (
        when(official.isNull(), "no_official")
        .when(sampled.isNull(), "no_sample")
        .when(sampled > official, "sample_exceeds")
        .otherwise("ok")
    )
    return (
        compute_official_counts(weekly_df)
        .withColumnRenamed("issued", "official")
        .join(compute_sample_counts(details_df), list(STRATUM_KEYS), "full")
        .withColumns({"coverage": try_divide(sampled, official), "status": status})
    )


def compute_raked_weights(
    details_df: DataFrame, weekly_df: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute a `weight` per week and provider by raking the sample to the weekly and provider totals."""
    margins = {"week_target": ["year", "week"], "provider_target": ["provider"]}
    targets_df = compute_official_counts(weekly_df).withColumns(
        {
            name: F.sum("issued").over(Window.partitionBy(*keys))
            for name, keys in margins.items()
        }
    )
    strata_df = targets_df.join(
        compute_sample_counts(details_df), list(STRATUM_KEYS)
    ).where(least("sampled", *margins) > 0)
    # With at most nine strata per week, the data fits in one partition, which avoids a shuffle on each iteration.
    initial_df = strata_df.repartition(1).withColumn(
        "fitted", col("sampled").cast("double")
    )
    fitted_df = rake(initial_df, "fitted", margins, iterations)
    return fitted_df.select(
        *STRATUM_KEYS,
        "sampled",
        "fitted",
        (col("fitted") / col("sampled")).alias("weight"),
    )


def estimate_issuing_time_quantiles(details_df: DataFrame) -> DataFrame:
    """Estimate issuing time quantiles in hours per provider and channel, excluding unmeasured (0) times."""
    keys = ["uid", "modalita_rilascio"]
    measured_df = details_df.dropna(subset=keys).where(is_positive("tempi_medi"))
    summary_df = measured_df.groupBy(*keys).agg(
        count("*").alias("measured"),
        percentile_approx(
            "tempi_medi", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
        F.max("tempi_medi").alias("longest"),
    )
    quantile_cols = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return summary_df.select(*keys, "measured", *quantile_cols, "longest")
