"""A model that predicts software reuse, used to promote promising entries that have no users yet."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    exp,
    lit,
    log1p,
    nanvl,
    when,
)

from civic_metrics.functions.arrays import element_count
from civic_metrics.functions.numbers import clamp, or_zero
from civic_metrics.plans.catalogue import software
from civic_metrics.storage import materialize

# Entries whose `seq` is a multiple of this value are held out as the test set.
HOLDOUT_MODULUS = 5

# Ages below zero or above this limit are mostly release date typos, so they are clamped to avoid skewing the fit.
MAX_AGE_YEARS = 10.0

REGULARISATION = 0.005


def _build_features(run_day: date) -> list[Column]:
    """Build the features: vitality, age, missing-age flag, administration-publisher flag and log label counts."""
    age_years = datediff(lit(run_day), software.release_day()) / 365.25
    return [
        clamp(nanvl(software.vitality(), lit(0.0)), 0.0, 100.0),
        clamp(or_zero(age_years), 0.0, MAX_AGE_YEARS),
        age_years.isNull().cast("double"),
        software.publisher_code().isNotNull().cast("double"),
        *[log1p(element_count(path)) for path in software.LABEL_LISTS.values()],
    ]


def score_reuse(catalogue: DataFrame, run_day: date) -> DataFrame:
    """Predict each entry's reuse probability, `score`, with a logistic regression fitted on the train `split`."""
    split = when(col("seq") % HOLDOUT_MODULUS == 0, "test").otherwise("train")
    latest_entries = software.get_latest_entries(
        catalogue,
        split=split,
        reused=software.is_reused(),
        features=array(*_build_features(run_day)),
    )
    features_df = materialize(latest_entries, "reuse-features")
    score = _fit_logistic_regression(features_df.where(col("split") == "train"))
    return features_df.select("slug", "split", "reused", score.alias("score"))


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit the model and return its probability as a column expression, or a constant if either class is missing."""
    label = col("reused").cast("double")
    positive_rate = train_df.agg(or_zero(avg(label))).first()[0]
    if positive_rate in (0.0, 1.0):
        return lit(positive_rate)
    examples = train_df.select(
        array_to_vector("features").alias("features"), label.alias("label")
    )
    model = LogisticRegression(regParam=REGULARISATION, tol=1e-5).fit(examples)
    terms = [
        col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    ]
    return 1 / (1 + exp(-(model.intercept + sum(terms))))
