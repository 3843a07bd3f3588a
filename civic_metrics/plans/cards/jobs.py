"""The identity-card job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from civic_metrics.plans.cards.coverage import (
    compute_national_coverage,
    compute_regional_coverage,
)
from civic_metrics.plans.cards.rollout import clean_municipalities
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.delimited import read_delimited
from civic_metrics.sources.tables import SCHEMAS
from civic_metrics.storage import releasing_scratch

ROLLOUT_FILE = "card_rollout.tsv"


@releasing_scratch
def publish_card_coverage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the municipal, regional and national card tables from the tab-separated rollout file.

    `headers` maps the columns whose file header differs from the schema. Returns the regional table.
    """
    path = f"{input_dir}/{ROLLOUT_FILE}"
    rollout = read_delimited(
        spark, path, SCHEMAS["card_rollout"], "\t", headers, keep_others=True
    )
    with OutputFolder(spark, output_dir).release() as release:
        municipalities = release.add(
            "card_municipalities", clean_municipalities(rollout)
        )
        regions = release.add("card_regions", compute_regional_coverage(municipalities))
        release.add("card_nation", compute_national_coverage(regions))
    return regions
