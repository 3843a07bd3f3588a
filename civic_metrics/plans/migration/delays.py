"""Predict migration delays, in days relative to the preferred date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    greatest,
    lit,
    log,
    nullif,
    regr_sxx,
    regr_sxy,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from civic_metrics.functions.numbers import or_zero, total
from civic_metrics.operators.joins import join_dimension
from civic_metrics.plans.migration.state import known_population, planned_date
from civic_metrics.plans.territory.regions import normalise_region
from civic_metrics.storage import materialize

# Ridge penalty that keeps the slope near 0 unless the training data covers a wide range of population sizes.
SLOPE_PENALTY = 10.0

MILESTONES = {"half_by": 0.5, "nine_tenths_by": 0.9, "complete_by": 1.0}


def predict_delays(state_df: DataFrame, train_before: date) -> DataFrame:
    """Return `predicted_delay` for each municipality with a preferred date.

    The model is trained on migrations before `train_before`. A prediction is the overall mean, plus a linear
    term in the log of the planned population, plus a vendor effect. The effect is shrunk toward 0 for vendors
    with few migrations, as in a random-effects model.
    `split` is 'train', 'test' for later migrations, or 'pending'.
    """
    migration_date = col("data_subentro")
    samples_df = materialize(
        state_df.dropna(subset="stima_data_subentro_preferita").select(
            "codice_istat",
            when(migration_date.isNull(), "pending")
            .when(migration_date < train_before, "train")
            .otherwise("test")
            .alias("split"),
            datediff(migration_date, "stima_data_subentro_preferita").alias(
                "actual_delay"
            ),
            "fornitore",
            log(nullif("stima_abitanti", lit(0))).alias("size"),
        ),
        "delay-cases",
    )
    vendor_moments_df = _compute_vendor_moments(
        samples_df.where(col("split") == "train")
    )
    params = _estimate_pooled_parameters(vendor_moments_df)

    size_effect = params.slope * or_zero(col("size") - params.mean_size)
    vendor_size_effect = params.slope * or_zero(col("vendor_size") - params.mean_size)
    shrinkage_factor = try_divide(
        lit(params.spread), params.spread + params.noise / col("moves")
    )
    vendor_effect = or_zero(
        shrinkage_factor
        * (col("vendor_delay") - params.mean_delay - vendor_size_effect)
    )
    return join_dimension(samples_df, vendor_moments_df, ["fornitore"]).select(
        "codice_istat",
        "split",
        "actual_delay",
        (params.mean_delay + size_effect + vendor_effect).alias("predicted_delay"),
    )


def forecast_completion(
    state_df: DataFrame, delays_df: DataFrame, run_day: date
) -> DataFrame:
    """Forecast the dates by which 50%, 90% and 100% of each region's population will have migrated.

    A pending municipality is expected on its planned date plus its predicted delay, but no earlier than `run_day`.
    A milestone is null if too many residents live in `unplanned` municipalities for it to be reached.
    """
    is_migrated = col("in_subentro")
    residents = col("residents")
    predicted_date = date_add(
        planned_date(), F.round(or_zero("predicted_delay")).cast("int")
    )
    expected_date = when(is_migrated, coalesce("data_subentro", lit(run_day))).when(
        predicted_date.isNotNull(), greatest(predicted_date, lit(run_day))
    )
    daily_totals_df = (
        state_df.join(delays_df, "codice_istat", "left")
        .groupBy(
            normalise_region("regione").alias("regione"), expected_date.alias("day")
        )
        .agg(
            total(known_population()).alias("residents"),
            total(known_population(), where=is_migrated).alias("moved"),
        )
        .dropna(subset="regione")
    )
    region_window = Window.partitionBy("regione")
    cumulative_share = try_divide(
        F.sum(residents).over(region_window.orderBy(asc_nulls_last("day"))),
        F.sum(residents).over(region_window),
    )
    milestones = [
        F.min(when(col("share") >= threshold, col("day"))).alias(name)
        for name, threshold in MILESTONES.items()
    ]
    return (
        daily_totals_df.withColumn("share", cumulative_share)
        .groupBy("regione")
        .agg(
            total(residents).alias("abitanti"),
            total("moved").alias("migrated"),
            total(residents, where=col("day").isNull()).alias("unplanned"),
            *milestones,
        )
    )


def _compute_vendor_moments(train_df: DataFrame) -> DataFrame:
    """Compute counts, means, and centred sums of squares and cross-products per vendor."""
    return train_df.groupBy("fornitore").agg(
        count("*").alias("moves"),
        count("size").alias("sized_moves"),
        avg("actual_delay").alias("vendor_delay"),
        avg("size").alias("vendor_size"),
        (var_pop("actual_delay") * count("*")).alias("delay_squares"),
        regr_sxx("actual_delay", "size").alias("size_squares"),
        regr_sxy("actual_delay", "size").alias("products"),
    )


def _estimate_pooled_parameters(vendor_moments_df: DataFrame) -> Row:
    """Estimate the five parameters shared by all vendors, each defaulting to 0 when there is no data.

    `noise` is the within-vendor variance of delays and `spread` is the variance of the vendor means.
    """

    def weighted_mean(value_col: str, weight_col: str) -> Column:
        return try_divide(F.sum(col(value_col) * col(weight_col)), F.sum(weight_col))

    param_exprs = {
        "mean_delay": weighted_mean("vendor_delay", "moves"),
        "mean_size": weighted_mean("vendor_size", "sized_moves"),
        "slope": F.sum("products") / (F.sum("size_squares") + SLOPE_PENALTY),
        "noise": try_divide(F.sum("delay_squares"), F.sum(col("moves") - 1)),
        "spread": var_samp("vendor_delay"),
    }
    return vendor_moments_df.agg(
        *[or_zero(expr).alias(name) for name, expr in param_exprs.items()]
    ).first()
