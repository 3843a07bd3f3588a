"""Geocode places against a gazetteer, tolerating misspelt, outdated and variant names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    stddev_pop,
    struct,
    transform,
    when,
)

from civic_metrics.functions import ColumnOrName
from civic_metrics.functions.geo import distance_km, is_valid_point
from civic_metrics.functions.text import plain_words, strip_bracketed_text
from civic_metrics.operators.columns import compute_once
from civic_metrics.operators.fuzzy import one_edit_pairs
from civic_metrics.operators.joins import join_dimension, union_all
from civic_metrics.operators.ordering import keep_first
from civic_metrics.plans.migration.locations import COUNTRY, GAZETTEER
from civic_metrics.plans.migration.records import PLAN
from civic_metrics.plans.territory.regions import REGIONS
from civic_metrics.session import measured_broadcasts
from civic_metrics.storage import intermediate_tables, materialize

# Match methods in descending order of confidence.
MATCH_METHODS = ("same_name", "typing_error", "main_word", "province_centre")

# An address with no province is treated as a different place with the same name if it is outside the province's
# radius (`reach`): this multiple of the typical distance between the province's places and its centre.
PROVINCE_RADIUS_FACTOR = 2.5

# Prior for that distance (an average province) and its weight in places. It dominates when few places are known.
USUAL_KM_FROM_CENTRE, USUAL_WEIGHT = 40.0, 10

# Shorter names are prone to false positives, so they fuzzy-match only if their province has a single candidate.
MIN_DISTINCTIVE_WORD_LENGTH = 6

# Stop words common in place names, and variants of "saint", which is often abbreviated.
GENERIC_WORDS = "comune|citta|borgo|castel|castello|frazione|inferiore|superiore|marittima|marittimo"
SAINT_WORDS = "san|sant|santa|santo|santi|ss"


def extract_place_mentions(reports_df: DataFrame) -> DataFrame:
    """Extract every municipality mention from `union_reports`, with an `order` that sorts the latest plan row first."""
    sort_key = struct(
        (col("feed") != PLAN).alias("from_feed"), (-col("seq")).alias("age")
    )
    return reports_df.select(
        "codice_istat", "nome", "provincia", sort_key.alias("order")
    )


def geocode(mentions_df: DataFrame, geo_lookup_df: DataFrame) -> DataFrame:
    """Return one row per `codice_istat` with the best gazetteer match across all of its mentions.

    Matching ignores case, accents, punctuation and bracketed text. If there is no exact match, a name in the
    same province may differ by one edit or share only its longest distinctive word. Unmatched places fall back
    to their province centre. `method` is one of `MATCH_METHODS`, 'other_name' if only a lower-priority mention
    (such as a former name) matched exactly, or 'not_found'.
    """
    with measured_broadcasts(mentions_df.sparkSession), intermediate_tables(
        mentions_df.sparkSession, "geocoding"
    ) as save:
        entries_df = save(_prepare_gazetteer_entries(geo_lookup_df))
        variants_df = save(
            join_dimension(
                _deduplicate_mentions(mentions_df),
                _compute_province_extents(entries_df),
                ["province"],
            )
        )
        lookups_df = variants_df.withColumn(
            "scope", explode(array_distinct(array("province", lit(""))))
        )

        joined_df = join_dimension(
            lookups_df,
            entries_df.withColumnRenamed("known_name", "name"),
            ["name", "scope"],
            "inner",
        )
        exact_matches_df = save(_build_match_candidates("same_name", joined_df))
        unmatched_df = save(
            lookups_df.where(col("name") != "").join(
                exact_matches_df, "codice_istat", "left_anti"
            )
        )
        candidate_dfs = [
            exact_matches_df,
            *_find_fuzzy_matches(unmatched_df, entries_df),
            _match_province_centres(variants_df),
        ]
        return materialize(
            _select_best_matches(variants_df, candidate_dfs), "geocoded-places"
        )


def _select_best_matches(
    variants_df: DataFrame, candidate_dfs: list[DataFrame]
) -> DataFrame:
    names_df = variants_df.select(
        "codice_istat", struct("order", "nome", "provincia").alias("main")
    )
    best_matches_df = (
        union_all([names_df, *candidate_dfs])
        .groupBy("codice_istat")
        .agg(F.min("main").alias("main"), F.min("hit").alias("hit"))
    )
    is_alias_match = (col("hit.rank") == 0) & (col("hit.order") != col("main.order"))
    method = when(is_alias_match, "other_name").otherwise(
        get(lit(list(MATCH_METHODS)), "hit.rank")
    )
    return best_matches_df.select(
        "codice_istat",
        "main.nome",
        "main.provincia",
        coalesce(method, lit("not_found")).alias("method"),
        col("hit.address").alias("matched_address"),
        "hit.lat",
        "hit.lon",
    )


def _deduplicate_mentions(mentions_df: DataFrame) -> DataFrame:
    """Keep each municipality's first mention per normalised `name` and `province`."""
    normalised_df = _add_normalised_words(mentions_df, "nome").select(
        *mentions_df.columns,
        _normalise_saint_words("words").alias("name"),
        plain_words("provincia").alias("province"),
    )
    return keep_first(normalised_df, ["codice_istat", "name", "province"], "order")


def _add_normalised_words(df: DataFrame, text_col: str) -> DataFrame:
    """Add a `words` column holding the normalised `text_col` without bracketed text."""
    return df.withColumn("words", strip_bracketed_text(text_col)).withColumn(
        "words", plain_words("words")
    )


def _normalise_saint_words(words: ColumnOrName) -> Column:
    return regexp_replace(words, rf"\b({SAINT_WORDS})\b", "s")


def _longest_distinctive_word(name_col: str) -> Column:
    """Return the longest word of a normalised name, excluding `GENERIC_WORDS`."""
    words = regexp_extract_all(name_col, lit(rf"\b(?!(?:{GENERIC_WORDS})\b)(\S+)"))
    return array_max(
        transform(words, lambda word: struct(length(word), word.alias("word")))
    )["word"]


def _prepare_gazetteer_entries(geo_lookup_df: DataFrame) -> DataFrame:
    """Return the first valid entry per `known_name` and `scope` (the address's province, or '' if it has none)."""
    region_pattern = array_join(
        array(*[plain_words(lit(name)) for name in (*REGIONS, COUNTRY)]), "|"
    )
    # Strip a region only after a province code, since place names such as "Vittorio Veneto" also end in one.
    suffix_pattern = concat(
        lit(f" {COUNTRY.lower()}$|(?<= [a-z]{{2}}) ("), region_pattern, lit(")$")
    )
    valid_df = geo_lookup_df.where((col("origin") == GAZETTEER) & is_valid_point())
    addresses_df = compute_once(
        _add_normalised_words(valid_df, "lookup_key"),
        local=regexp_replace("words", suffix_pattern, lit("")),
    )
    entries_df = addresses_df.where(col("local") != "").select(
        _normalise_saint_words(regexp_replace("local", " [a-z]{2}$", "")).alias(
            "known_name"
        ),
        regexp_extract("local", " ([a-z]{2})$", 1).alias("scope"),
        col("lookup_key").alias("address"),
        "lat",
        "lon",
        "seq",
    )
    return keep_first(entries_df, ["known_name", "scope"], "seq")


def _compute_province_extents(entries_df: DataFrame) -> DataFrame:
    """Compute the centre and radius (`reach`) of each province in the gazetteer."""
    lat, lon = avg("lat"), avg("lon")
    dispersion_km = distance_km(
        lat, lon, lat + stddev_pop("lat"), lon + stddev_pop("lon")
    )
    place_count = count("*")
    radius_km = (
        PROVINCE_RADIUS_FACTOR
        * (dispersion_km * place_count + USUAL_KM_FROM_CENTRE * USUAL_WEIGHT)
        / (place_count + USUAL_WEIGHT)
    )
    by_province = entries_df.where(col("scope") != "").groupBy(
        col("scope").alias("province")
    )
    return by_province.agg(
        lat.alias("centre_lat"), lon.alias("centre_lon"), radius_km.alias("reach")
    )


def _find_fuzzy_matches(
    lookups_df: DataFrame, entries_df: DataFrame
) -> list[DataFrame]:
    """Match entries by an edit distance of one, and by a longest distinctive word that is unique in their scope."""
    typo_matches_df = one_edit_pairs(
        lookups_df, entries_df, "name", "known_name", within=["scope"], swaps=True
    )
    keywords_df = compute_once(
        entries_df, word=_longest_distinctive_word("known_name")
    ).dropna(subset="word")
    unique_keywords_df = keep_first(
        keywords_df, ["word", "scope"], "seq", places=count("*")
    ).where(col("places") == 1)
    keyword_matches_df = join_dimension(
        compute_once(lookups_df, word=_longest_distinctive_word("name")),
        unique_keywords_df,
        ["word", "scope"],
        "inner",
    )
    candidates_df = _build_match_candidates(
        "typing_error", typo_matches_df, "name", "province", "known_name"
    )
    candidate_count = count_distinct("known_name")
    best_per_variant_df = keep_first(
        candidates_df,
        ["codice_istat", "name", "province"],
        "hit",
        rivals=candidate_count,
    )
    is_confident = (length("name") >= MIN_DISTINCTIVE_WORD_LENGTH) | (
        col("rivals") == 1
    )
    return [
        best_per_variant_df.where(is_confident).select("codice_istat", "hit"),
        _build_match_candidates("main_word", keyword_matches_df),
    ]


def _match_province_centres(variants_df: DataFrame) -> DataFrame:
    centre_cols = {
        "lat": col("centre_lat"),
        "lon": col("centre_lon"),
        "scope": col("province"),
    }
    null_entry_cols = {
        "address": lit(None).cast("string"),
        "seq": lit(None).cast("long"),
    }
    return _build_match_candidates(
        "province_centre",
        variants_df.dropna(subset="reach").withColumns(centre_cols | null_entry_cols),
    )


def _build_match_candidates(
    method: str, matches_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Filter to plausible matches and pack each into a `hit` struct that sorts the most confident first."""
    province_differs = col("scope") != col("province")
    is_within_radius = distance_km("lat", "lon", "centre_lat", "centre_lon") <= col(
        "reach"
    )
    # If the province is unknown, accept only exact name matches.
    is_plausible = ~province_differs | coalesce(
        is_within_radius, lit(method == "same_name")
    )
    rank = lit(MATCH_METHODS.index(method)).alias("rank")
    candidate = struct(
        rank,
        "order",
        province_differs.alias("elsewhere"),
        "seq",
        "address",
        "lat",
        "lon",
    )
    return matches_df.where(is_plausible).select(
        "codice_istat", *passthrough_cols, candidate.alias("hit")
    )
