"""Resolve map coordinates for migrated municipalities and maintain the coordinate cache."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    explode,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from civic_metrics.functions.geo import is_valid_point
from civic_metrics.operators.joins import join_dimension, union_all
from civic_metrics.operators.ordering import keep_first
from civic_metrics.plans.migration.state import PLACE

OWN = "own"
CACHE = "cache"
GAZETTEER = "gazetteer"
FALLBACK = "fallback"

# The country name used by the gazetteer, and the default point (in Rome) for unmatched places.
COUNTRY = "Italy"
FALLBACK_POINT = {"lat": 41.894802, "lon": 12.485338}

# Placeholder for unknown coordinates in a dry run, which skips address lookups.
DRY_RUN_POINT = {"lat": 42.0, "lon": 42.0}

LAYERS = ("subentro", "presubentro")
CACHE_SCHEMA = "lookup_key STRING, lat DOUBLE, lon DOUBLE"


def get_known_coordinates(geo_lookup_df: DataFrame, origin: str) -> DataFrame:
    """Return the best (lowest `seq`) entry per lookup key from the cache or the gazetteer."""
    entries_df = geo_lookup_df.where(col("origin") == origin)
    return entries_df.groupBy("lookup_key").agg(
        *[min_by(name, "seq").alias(name) for name in FALLBACK_POINT]
    )


def _cache_key() -> Column:
    return concat_ws("_", *PLACE)


def _build_lookup_candidates() -> Column:
    """Build the lookups in priority order: the cache key, then progressively less specific addresses."""
    addresses = [
        concat_ws(" ", *PLACE),
        concat_ws(" ", "nome", "provincia"),
        concat_ws(" ", "nome", lit(COUNTRY)),
        col("nome"),
    ]
    lookups = [(CACHE, _cache_key()), *[(GAZETTEER, address) for address in addresses]]
    return array(*[_build_lookup_candidate(origin, key) for origin, key in lookups])


def _build_lookup_candidate(origin: str, key: Column) -> Column:
    return struct(lit(origin).alias("origin"), key.alias("lookup_key"))


def locate_migrated(
    state_df: DataFrame,
    cache_df: DataFrame,
    geo_lookup_df: DataFrame,
    fallback: Mapping[str, float] = FALLBACK_POINT,
) -> DataFrame:
    """Return one row per migrated municipality with `lat`, `lon` and their source, `located_by`.

    The first address found in the gazetteer is used; if its coordinates are invalid, the fallback applies.
    """
    points_df = union_all(
        [
            cache_df.where(is_valid_point()).withColumn("origin", lit(CACHE)),
            get_known_coordinates(geo_lookup_df, GAZETTEER).withColumn(
                "origin", lit(GAZETTEER)
            ),
        ]
    ).select("origin", "lookup_key", struct("lat", "lon").alias("found"))

    # A municipality that already has coordinates passes through the join with a single key that never matches.
    lookup_keys = when(
        is_valid_point(), array(_build_lookup_candidate(OWN, col("codice_istat")))
    ).otherwise(_build_lookup_candidates())
    lookups_df = (
        state_df.where("in_subentro")
        .select("*", posexplode(lookup_keys).alias("preference", "search"))
        .select("*", "search.*")
    )
    point = when(col("origin") == OWN, struct("lat", "lon")).otherwise(col("found"))
    candidates_df = join_dimension(
        lookups_df, points_df, ["origin", "lookup_key"]
    ).select(
        "codice_istat",
        *PLACE,
        "in_presubentro",
        "origin",
        "preference",
        point.alias("point"),
    )
    best_matches_df = keep_first(
        candidates_df, ["codice_istat"], struct(col("point").isNull(), "preference")
    )

    is_valid = is_valid_point("point.lat", "point.lon")
    coordinates = [
        when(is_valid, col("point")[name]).otherwise(value).alias(name)
        for name, value in fallback.items()
    ]
    located_by = when(is_valid, col("origin")).otherwise(FALLBACK).alias("located_by")
    return best_matches_df.select(
        "codice_istat", *PLACE, "in_presubentro", *coordinates, located_by
    )


def build_map_layers(geocoded_df: DataFrame) -> DataFrame:
    """Build both map layers: all migrated municipalities, and the subset that also had a trial."""
    layers = when(col("in_presubentro"), lit(list(LAYERS))).otherwise(
        lit(list(LAYERS[:1]))
    )
    return geocoded_df.select(
        explode(layers).alias("layer"),
        "codice_istat",
        col("nome").alias("comune"),
        "provincia",
        "regione",
        "lat",
        "lon",
        "located_by",
    )


def upsert_cache(cache_df: DataFrame, geocoded_df: DataFrame) -> DataFrame:
    """Upsert this run's lookups into the cache, marking each entry's `outcome` as kept, inserted or updated.

    Fallback points are cached too, so that failed lookups are not repeated on every run.
    """
    updates_df = geocoded_df.where(col("located_by").isin(GAZETTEER, FALLBACK))
    entries_df = union_all(
        [
            updates_df.select(
                _cache_key().alias("lookup_key"), "lat", "lon", "codice_istat"
            ),
            cache_df,
        ]
    )
    is_existing = col("codice_istat").isNull()
    merged_df = keep_first(
        entries_df,
        ["lookup_key"],
        struct(is_existing, "codice_istat"),
        was_cached=bool_or(is_existing),
    )
    outcome = (
        when(is_existing, "kept")
        .when(col("was_cached"), "updated")
        .otherwise("inserted")
    )
    return merged_df.select("lookup_key", "lat", "lon", outcome.alias("outcome"))
