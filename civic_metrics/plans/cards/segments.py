"""Clustering of municipalities by card adoption, used to target support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from civic_metrics.functions.numbers import is_positive
from civic_metrics.operators.clustering import kmeans_segments
from civic_metrics.plans.cards.rollout import is_installed


def build_adoption_profiles(rollout: DataFrame) -> DataFrame:
    """Compute each issuing municipality's cards per resident, share issued in the last 3 months and minutes per card."""
    issuing_df = rollout.dropna(subset=["codice_istat", "carte_emesse_3_mesi"]).where(
        is_installed()
        & (col("popolazione") > 0)
        & (col("carte_emesse") > 0)
        & is_positive("minuti_per_emissione")
    )
    return issuing_df.groupBy("codice_istat").agg(
        avg(col("carte_emesse") / col("popolazione")).alias("uptake"),
        avg(col("carte_emesse_3_mesi") / col("carte_emesse")).alias("momentum"),
        avg("minuti_per_emissione").alias("minutes"),
    )


def assign_adoption_segments(rollout: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each adoption profile a `segment` using k-means clustering."""
    return kmeans_segments(
        build_adoption_profiles(rollout),
        ["uptake", "momentum", "minutes"],
        num_segments,
    )
