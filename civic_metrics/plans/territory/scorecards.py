"""Cross-service metrics aggregated by municipality, province and region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from civic_metrics.functions.numbers import percentage, total
from civic_metrics.operators.metrics import MetricSource, build_metric_table
from civic_metrics.operators.ordering import keep_last
from civic_metrics.operators.scaling import scale
from civic_metrics.plans.identity.sample import control_total, sample_total
from civic_metrics.plans.territory.regions import normalise_region

PROVINCE_COLUMNS = ("carte_emesse", "popolazione", "provincia")


def compute_municipality_metrics(
    details: DataFrame, rollout: DataFrame, plan: DataFrame
) -> DataFrame:
    """Aggregate identity, card and planning metrics for every municipality code in any of the three sources."""
    identity_metrics = {
        "identities_requested": F.sum("id_richieste"),
        "identities_issued": F.sum("id_rilasciate"),
        "providers": count_distinct("uid"),
    }
    card_metrics = {
        "popolazione": F.sum("popolazione"),
        "carte_emesse": F.sum("carte_emesse"),
    }
    sources = [
        MetricSource(details, "comune", identity_metrics),
        MetricSource(rollout, "codice_istat", card_metrics),
        MetricSource(plan, "codice_istat", {"plan_rows": count("*")}),
    ]
    return build_metric_table("codice_istat", sources).where(col("codice_istat") != "")


def build_region_scorecard(
    rollout: DataFrame, details: DataFrame, state: DataFrame, software: DataFrame
) -> DataFrame:
    """Aggregate card, sampled identity, migration and software catalogue metrics per region.

    Region names are normalised because their case differs between sources. The identity sample has no region
    column, so regions are looked up by municipality in the card rollout.
    """
    region = normalise_region("regione")
    region_lookup = rollout.select(
        col("codice_istat").alias("comune"), region.alias("regione")
    ).distinct()
    identities = (
        details.groupBy("comune")
        .agg(F.sum("id_rilasciate").alias("issued"))
        .join(region_lookup, "comune")
    )
    sources = [
        MetricSource(
            rollout,
            region,
            {"popolazione": F.sum("popolazione"), "carte": F.sum("carte_emesse")},
        ),
        MetricSource(identities, "regione", {"identities_sampled": F.sum("issued")}),
        MetricSource(
            state,
            region,
            {"comuni": count("*"), "comuni_subentrati": count_if("in_subentro")},
        ),
        MetricSource(software, "regione", {"num_softwares": F.sum("num_softwares")}),
    ]
    return build_metric_table("regione", sources).withColumns(
        {
            "pct_carte": percentage("carte", "popolazione"),
            "pct_subentrati": percentage("comuni_subentrati", "comuni"),
        }
    )


def compute_uptake_by_province(
    rollout: DataFrame, details: DataFrame, weekly: DataFrame
) -> DataFrame:
    """Compute estimated digital identities and issued cards per 100 residents for each province.

    The identity sample is scaled to the official total. The rollout is deduplicated by municipality,
    keeping the row with the most cards.
    """
    valid_rollout = rollout.dropna(subset=["codice_istat", "provincia"]).select(
        "codice_istat", *PROVINCE_COLUMNS
    )
    municipalities = keep_last(
        valid_rollout, ["codice_istat"], struct(*PROVINCE_COLUMNS)
    )
    sample_counts = details.groupBy(col("comune").alias("codice_istat")).agg(
        total("id_rilasciate").alias("sampled")
    )
    provinces = (
        municipalities.join(sample_counts, "codice_istat", "left")
        .groupBy("provincia")
        .agg(
            *[
                total(name).alias(name)
                for name in ("popolazione", "carte_emesse", "sampled")
            ]
        )
    )
    identities = scale(col("sampled"), sample_total(details), control_total(weekly))
    return provinces.select(
        "provincia",
        "popolazione",
        identities.alias("identities"),
        percentage(identities, "popolazione").alias("identities_per_100"),
        percentage("carte_emesse", "popolazione").alias("cards_per_100"),
    )
