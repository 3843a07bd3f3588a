"""Population shares that can get a card (coverage, `raggiunta`) and that hold one (penetration)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, rint

from civic_metrics.functions.numbers import percentage, rounded_percentage, total
from civic_metrics.functions.text import or_empty
from civic_metrics.operators.joins import union_all
from civic_metrics.plans.cards.rollout import is_installed

COUNT_COLUMNS = ("comuni", "comuni_installati")
SUM_COLUMNS = ("popolazione", "raggiunta", "carte")


def _area_totals() -> list[Column]:
    return [
        count("*").alias("comuni"),
        count_if(is_installed()).alias("comuni_installati"),
        total("popolazione").alias("popolazione"),
        total("popolazione", where=is_installed()).alias("raggiunta"),
        total("carte_emesse").alias("carte"),
    ]


def _share_and_complement(
    numerator: str, denominator: str, share_name: str, complement_name: str
) -> list[Column]:
    """Return a percentage and its complement. The complement uses the rounded share, so the two sum to 100."""
    share = rounded_percentage(numerator, denominator)
    return [share.alias(share_name), (100 - share).alias(complement_name)]


def _population_shares() -> list[Column]:
    return [
        *_share_and_complement(
            "raggiunta", "popolazione", "pct_raggiunta", "pct_non_raggiunta"
        ),
        *_share_and_complement("carte", "popolazione", "pct_carte", "pct_no_carte"),
    ]


def compute_regional_coverage(
    rollout: DataFrame, include_uncovered: bool = False
) -> DataFrame:
    """Compute coverage and card penetration per region. The dashboard excludes regions without any station."""
    regions = (
        rollout.where(col("regione").isNotNull())
        .groupBy("regione")
        .agg(*_area_totals())
    )
    if not include_uncovered:
        regions = regions.where(col("comuni_installati") > 0)
    covered_penetration = _share_and_complement(
        "carte", "raggiunta", "pct_carte_raggiunta", "pct_no_carte_raggiunta"
    )
    shares_df = regions.select(
        "regione", *SUM_COLUMNS, *_population_shares(), *covered_penetration
    )
    # Round only this complement again, to match how it has always been published.
    return shares_df.withColumn(
        "pct_non_raggiunta", rint(col("pct_non_raggiunta") * 100) / 100
    )


def compute_national_coverage(regions: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_regional_coverage` into one row, so the two tables always reconcile."""
    return regions.agg(*[total(name).alias(name) for name in SUM_COLUMNS]).select(
        *SUM_COLUMNS, *_population_shares()
    )


def build_coverage_rollup(rollout: DataFrame) -> DataFrame:
    """Roll up unrounded coverage by province, region and nation, including uncovered and unnamed areas."""
    area_columns = [or_empty(name).alias(name) for name in ("regione", "provincia")]
    provinces = rollout.groupBy(*area_columns).agg(*_area_totals())
    # Higher levels reuse the province shuffle, and the national row is produced even for empty input.
    sum_exprs = [total(name).alias(name) for name in COUNT_COLUMNS + SUM_COLUMNS]
    levels = {
        "province": provinces,
        "region": provinces.groupBy("regione").agg(*sum_exprs),
        "nation": provinces.agg(*sum_exprs),
    }
    return union_all(
        df.withColumn("level", lit(level)) for level, df in levels.items()
    ).select(
        "level",
        *area_columns,
        *COUNT_COLUMNS,
        *SUM_COLUMNS,
        percentage("raggiunta", "popolazione").alias("pct_raggiunta"),
        percentage("carte", "popolazione").alias("pct_carte"),
    )
