"""Software reuse between administrations. Entries identify their users by free-text name, not by registry code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    transform,
)

from civic_metrics.functions.text import or_empty, normalize_name
from civic_metrics.operators.columns import compute_once
from civic_metrics.operators.fuzzy import one_edit_pairs
from civic_metrics.operators.graphs import pagerank
from civic_metrics.operators.joins import join_dimension
from civic_metrics.operators.ordering import keep_first
from civic_metrics.plans.catalogue.registry import administrations, get_regions_by_code
from civic_metrics.plans.catalogue.software import (
    USED_BY,
    get_latest_entries,
    publisher_code,
)
from civic_metrics.storage import materialize


def reuses(catalogue: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per software and reusing administration, excluding its publisher, with both regions.

    Names are matched case-insensitively. If several administrations share a name, the lowest code is used.
    """
    registry_names = administrations(registry).select(
        lower("des_amm").alias("name"),
        col("cod_amm").alias("user"),
        or_empty("regione").alias("to_region"),
    )
    users = keep_first(registry_names.where(col("name") != ""), ["name"], "user")
    publishers = get_regions_by_code(registry).toDF("publisher", "from_region")

    # Each administration has one name, so deduplicating an entry's names also deduplicates its users.
    user_names = array_distinct(transform(USED_BY, lambda name: lower(name)))
    latest_entries = get_latest_entries(
        catalogue, publisher=publisher_code(), names=user_names
    )
    mentions = join_dimension(
        latest_entries, publishers, ["publisher"], "inner"
    ).withColumn("name", explode("names"))
    reuse_pairs = join_dimension(mentions, users, ["name"], "inner").where(
        col("user") != col("publisher")
    )
    return reuse_pairs.select("slug", "publisher", "from_region", "user", "to_region")


def count_reuse_between_regions(reuse_pairs: DataFrame) -> DataFrame:
    """Aggregate the output of `reuses` by publisher region and reuser region."""
    return reuse_pairs.groupBy("from_region", "to_region").agg(
        count("*").alias("reuses"),
        count_distinct("slug").alias("softwares"),
        count_distinct("user").alias("users"),
    )


def influence(reuse_pairs: DataFrame) -> DataFrame:
    """Run PageRank on the output of `reuses`. An administration ranks higher if influential ones use its software."""
    edges = reuse_pairs.select(
        col("user").alias("source"), col("publisher").alias("target")
    ).distinct()
    return pagerank(edges).withColumnsRenamed(
        {
            "node": "cod_amm",
            "incoming": "reusers",
            "outgoing": "suppliers",
            "rank": "influence",
        }
    )


def match_reuser_names(catalogue: DataFrame, registry: DataFrame) -> DataFrame:
    """Fuzzy-match free-text names to administrations within edit distance 1, after normalizing case and whitespace.

    `edits` is the minimum edit distance, `candidates` counts the matches at that distance, and `cod_amm` is their
    lowest code.
    """
    normalized_df = compute_once(
        administrations(registry), known_name=normalize_name("des_amm")
    )
    registry_names = materialize(
        normalized_df.where(col("known_name") != "")
        .groupBy("known_name")
        .agg(F.min("cod_amm").alias("cod_amm"), count("*").alias("candidates")),
        "administration-names",
    )
    mentions = compute_once(
        catalogue.select(explode(USED_BY).alias("typed")), name=normalize_name("typed")
    )
    mention_counts = (
        mentions.where(col("name") != "")
        .groupBy("name")
        .agg(count("*").alias("mentions"))
    )
    joined_df = materialize(
        mention_counts.join(
            registry_names.withColumnRenamed("known_name", "name"), "name", "left"
        ),
        "typed-names",
    )

    exact_matches = joined_df.where(col("cod_amm").isNotNull()).withColumn(
        "edits", lit(0)
    )
    unmatched_df = joined_df.where(col("cod_amm").isNull()).select("name", "mentions")
    fuzzy_matches = (
        one_edit_pairs(unmatched_df, registry_names, "name", "known_name")
        .groupBy("name")
        .agg(
            F.min("cod_amm").alias("cod_amm"),
            F.sum("candidates").alias("candidates"),
            lit(1).alias("edits"),
        )
    )
    result_df = exact_matches.unionByName(
        unmatched_df.join(fuzzy_matches, "name", "left")
    ).fillna({"candidates": 0})
    return result_df.select("name", "mentions", "cod_amm", "edits", "candidates")
