"""Forecast weekly issuance per provider from last year's level, yearly growth and seasonality."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    cos,
    count,
    desc,
    greatest,
    lit,
    row_number,
    sin,
    sqrt,
    stddev_pop,
    try_divide,
    var_samp,
    when,
)

from civic_metrics.functions.dates import LAST_WEEK
from civic_metrics.functions.numbers import clamp, median_of_counts, or_zero
from civic_metrics.plans.identity.weekly import compute_official_counts

YEAR_WEEKS, QUARTER_WEEKS = 52, 13

# Seasonality is fitted on the full training history, with weights that decay exponentially at this half-life.
HALF_LIFE_WEEKS = YEAR_WEEKS

# Weight before decay. Weights are rounded up to integers (at least 1) so they can be used as counts in a median.
FULL_WEIGHT = 1000

# Number of most recent training weeks held out to evaluate the model against the level-only baseline.
BACKTEST_WEEKS = 26


def forecast_issuance(weekly_df: DataFrame, first_year: int) -> DataFrame:
    """Return `predicted` and `actual` issuance per provider and week from `first_year`, trained on prior years only.

    A backtest determines the weight of the trend and seasonal components. If they would not have improved
    recent predictions, the forecast falls back to the mean of the last 52 weeks.
    """
    counts_df = compute_official_counts(weekly_df).withColumn(
        "time", col("year") + col("week") / (LAST_WEEK + 1)
    )
    age = row_number().over(Window.partitionBy("provider").orderBy(desc("time")))
    history_df = counts_df.where(col("year") < first_year).withColumn("age", age)

    model_df = _fit_provider_models(history_df).join(
        _compute_backtest_weights(history_df), "provider", "left"
    )
    predicted = greatest(
        col("level") + or_zero("trust") * _deviation_from_level(), lit(0.0)
    )
    forecast_df = counts_df.where(col("year") >= first_year).join(
        model_df, "provider", "left"
    )
    # Round to remove floating-point differences caused by summation order.
    return forecast_df.select(
        "provider",
        "year",
        "week",
        col("issued").alias("actual"),
        F.round(predicted, 2).alias("predicted"),
    )


def _seasonal_phase() -> Column:
    return 2 * math.pi * col("week") / (LAST_WEEK + 1)


def _fit_provider_models(history_df: DataFrame) -> DataFrame:
    """Fit the model and return one row of parameters per provider.

    `swing` is a week's relative deviation from the centred one-year moving average. Seasonality is a sinusoid fitted
    to these deviations. `typical` is their weighted median, which corrects for a few spikes inflating the mean.
    """
    centred_window = (
        Window.partitionBy("provider")
        .orderBy("age")
        .rowsBetween(-YEAR_WEEKS // 2, YEAR_WEEKS // 2)
    )
    has_full_window = count("*").over(centred_window) > YEAR_WEEKS
    deviation = when(
        has_full_window, try_divide("issued", avg("issued").over(centred_window)) - 1
    )
    decay_weight = ceil(FULL_WEIGHT * F.pow(0.5, col("age") / HALF_LIFE_WEEKS))
    weighted_df = history_df.withColumn("swing", deviation).withColumn(
        "weight", when(col("swing").isNotNull(), decay_weight)
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("weight") * value) / F.sum("weight")

    cos_coef, sin_coef = (
        2 * weighted_mean(col("swing") * trig_fn(_seasonal_phase()))
        for trig_fn in (cos, sin)
    )
    effective_sample_size = F.sum("weight") / weighted_mean(col("weight"))
    variance = weighted_mean(col("swing") ** 2) - weighted_mean(col("swing")) ** 2
    seasonal_weight = _shrinkage_weight(
        cos_coef**2 + sin_coef**2, 4 * variance / effective_sample_size
    )
    return weighted_df.groupBy("provider").agg(
        avg(_value_in_recent_weeks("issued", YEAR_WEEKS)).alias("level"),
        avg(_value_in_recent_weeks("time", YEAR_WEEKS)).alias("level_time"),
        or_zero(_yearly_growth()).alias("growth"),
        or_zero(median_of_counts("swing", "weight")).alias("typical"),
        or_zero(seasonal_weight * cos_coef).alias("cosine"),
        or_zero(seasonal_weight * sin_coef).alias("sine"),
    )


def _value_in_recent_weeks(
    col_name: str, num_weeks: int, years_back: int = 0
) -> Column:
    """Return the column's value in the last `num_weeks` weeks, offset by `years_back` years, and null otherwise."""
    return when(
        (col("age") - years_back * YEAR_WEEKS).between(1, num_weeks), col(col_name)
    )


def _yearly_growth() -> Column:
    """Return an aggregate expression for year-over-year growth, damped if it did not persist in the latest quarter.

    Comparing the same weeks of each year cancels seasonality. Damping avoids extrapolating a one-off level shift,
    such as one caused by a new law.
    """
    year_growth, quarter_growth = (
        avg(_value_in_recent_weeks("issued", weeks))
        - avg(_value_in_recent_weeks("issued", weeks, years_back=1))
        for weeks in (YEAR_WEEKS, QUARTER_WEEKS)
    )
    variance = (
        sum(
            var_samp(_value_in_recent_weeks("issued", YEAR_WEEKS, years_back))
            for years_back in (0, 1)
        )
        / YEAR_WEEKS
    )
    return (
        year_growth
        * clamp(try_divide(quarter_growth, year_growth), 0.0, 1.0)
        * _shrinkage_weight(year_growth**2, variance)
    )


def _shrinkage_weight(squared_estimate: Column, variance: Column) -> Column:
    """Return a weight that is 0 for an estimate indistinguishable from noise and approaches 1 for a strong signal."""
    return clamp(1 - 2 * try_divide(variance, squared_estimate), 0.0, 1.0)


def _deviation_from_level() -> Column:
    """Return the difference between the model's prediction and the baseline level."""
    trend = col("level") + col("growth") * (col("time") - col("level_time"))
    seasonality = col("cosine") * cos(_seasonal_phase()) + col("sine") * sin(
        _seasonal_phase()
    )
    return trend * (1 + col("typical") + seasonality) - col("level")


def _compute_backtest_weights(history_df: DataFrame) -> DataFrame:
    """Compute each provider's `trust` weight on the holdout weeks.

    The weight is the least-squares slope of observed on modelled deviations from the level, minus its standard
    error, clamped to [0, 1].
    """
    train_df = history_df.withColumn("age", col("age") - BACKTEST_WEEKS).where(
        col("age") > 0
    )
    holdout_df = history_df.where(col("age") <= BACKTEST_WEEKS).join(
        _fit_provider_models(train_df), "provider"
    )
    modelled = col("modelled")
    observed = col("issued") - col("level")
    sum_of_squares = F.sum(modelled**2)
    slope = try_divide(F.sum(modelled * observed), sum_of_squares)
    std_error = try_divide(stddev_pop(observed - modelled), sqrt(sum_of_squares))
    by_provider = holdout_df.withColumn("modelled", _deviation_from_level()).groupBy(
        "provider"
    )
    return by_provider.agg(clamp(slope - std_error, 0.0, 1.0).alias("trust"))
