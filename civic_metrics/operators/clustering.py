"""Cluster rows by numeric features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    stddev_pop,
    struct,
)

from civic_metrics.storage import materialize

# K-means has converged once no centroid moves more than this many standard deviations.
TOLERANCE = 1e-3
MAX_ITERATIONS = 1000

# A fit that fails to converge or produces an empty cluster is retried with the next seed.
SEEDS = range(1, 21)


def kmeans_segments(
    rows: DataFrame, features: Sequence[str], num_segments: int
) -> DataFrame:
    """Add `segment`, a k-means cluster label on the standardised `features`, numbered from 0 by the first feature.

    Raises RuntimeError if no fit converges with all segments populated, or one per distinct point if there are fewer.
    """
    rows = materialize(rows, "segments")
    scaled_features = _standardise_features(rows, features)
    if not scaled_features:
        return rows.withColumn("segment", lit(0))

    points = rows.select(array_to_vector(array(*scaled_features)).alias("features"))
    for seed in SEEDS:
        model = KMeans(
            k=num_segments, seed=seed, tol=TOLERANCE, maxIter=MAX_ITERATIONS
        ).fit(points)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        has_all_clusters = (
            num_nonempty == num_segments
            or num_nonempty == points.distinct().limit(num_segments).count()
        )
        if has_all_clusters and model.summary.numIter < MAX_ITERATIONS:
            break
    else:
        raise RuntimeError(
            f"K-means found no settled grouping into {num_segments} segments from {len(SEEDS)} starts."
        )

    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = array(
        *[_squared_distance(scaled_features, centroid) for centroid in centroids]
    )
    return rows.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _standardise_features(rows: DataFrame, features: Sequence[str]) -> list[Column]:
    """Return the features as z-scores. Constant features are dropped because they cannot separate clusters."""
    agg_exprs = [
        struct(F.min(name) < F.max(name), avg(name), stddev_pop(name))
        for name in features
    ]
    stats = dict(zip(features, rows.agg(*agg_exprs).first(), strict=True))
    return [
        (col(name) - mean) / stddev
        for name, (varies, mean, stddev) in stats.items()
        if varies
    ]


def _squared_distance(
    coordinates: Sequence[Column], centroid: Sequence[float]
) -> Column:
    return sum(
        (coordinate - value) ** 2
        for coordinate, value in zip(coordinates, centroid, strict=True)
    )
