"""Geocode places by fuzzy-matching register names within two edits, with a fallback point for unmatched places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    lower,
    regexp_replace,
    replace,
    sort_array,
    struct,
    trim,
)

from civic_metrics.functions.geo import is_valid_point
from civic_metrics.functions.text import normalize_nfd, or_empty
from civic_metrics.operators.columns import compute_once
from civic_metrics.operators.fuzzy import similar_pairs
from civic_metrics.operators.joins import join_dimension, union_all
from civic_metrics.plans.migration.locations import FALLBACK_POINT
from civic_metrics.session import measured_broadcasts
from civic_metrics.storage import materialize, scratch_space

# Scope that covers entries from all provinces.
COUNTRYWIDE = ""


def search_places(places_df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Match each row of `places_df` to the closest register entry by `nome` and `provincia`.

    Both are normalised to lower-case, unaccented letters and digits. Entries need a code and valid coordinates, and
    multi-word names also match with the first word abbreviated to its initial. Among entries within two edits, those
    with the fewest `edits` are kept, restricted to the place's province if any are in it. `candidates` counts their
    municipalities, and the entry with the lowest id supplies `codice_istat`, `matched_name`, `lat` and `lon`.
    Unmatched places get the fallback point.

    Each distinct name is searched once, and names with the same nearest matches share one entry lookup, so neither
    frequent inputs nor names shared by many places cause join fan-out.
    """
    with measured_broadcasts(places_df.sparkSession), scratch_space(
        places_df.sparkSession
    ) as save_result:
        normalised_df = materialize(_normalise_places(places_df), "places")
        entries_df = materialize(
            _prepare_register_entries(register_df), "place-entries"
        )
        nearest_names_df = materialize(
            _find_nearest_names(normalised_df.where(col("name") != ""), entries_df),
            "nearest-names",
        )
        matches_df = materialize(
            _resolve_matches(nearest_names_df, entries_df), "place-answers"
        )
        province_matches_df = matches_df.withColumnsRenamed(
            {"scope": "province", "answer": "local"}
        )
        country_matches_df = matches_df.where(col("scope") == COUNTRYWIDE)
        joined_df = join_dimension(
            join_dimension(
                join_dimension(normalised_df, nearest_names_df, ["name"]),
                province_matches_df,
                ["forms", "province"],
            ),
            country_matches_df,
            ["forms"],
        )
        best_match = coalesce("local", "answer")
        geocoded_df = joined_df.select(
            *places_df.columns,
            *[
                best_match["entry"][name].alias(name)
                for name in ("codice_istat", "matched_name")
            ],
            "edits",
            coalesce(best_match["candidates"], lit(0)).alias("candidates"),
            *[
                coalesce(best_match["entry"][axis], lit(value)).alias(axis)
                for axis, value in FALLBACK_POINT.items()
            ],
        )
        return save_result(geocoded_df, "located-places")


def _remove_spaces(words: Column) -> Column:
    return replace(words, lit(" "))


def _normalise_places(places_df: DataFrame) -> DataFrame:
    """Add `words` (the normalised `nome`) and the alphanumeric join keys `name` and `province`."""

    def normalise_text(text_col: str) -> Column:
        return trim(
            regexp_replace(
                lower(normalize_nfd(or_empty(text_col))), r"[^\p{L}\p{N} ]", ""
            )
        )

    normalised_df = compute_once(
        places_df,
        words=normalise_text("nome"),
        province=_remove_spaces(normalise_text("provincia")),
    )
    return normalised_df.withColumn("name", _remove_spaces(col("words")))


def _prepare_register_entries(register_df: DataFrame) -> DataFrame:
    """Return the first valid `entry` per name variant (`form`), `scope` and municipality."""
    valid_df = _normalise_places(
        register_df.where(col("codice_istat").isNotNull() & is_valid_point())
    )
    abbreviated_name = _remove_spaces(regexp_replace("words", "^([^ ])[^ ]* ", "$1"))
    variants_df = valid_df.where(col("name") != "").withColumn(
        "form", explode(array("name", abbreviated_name))
    )
    scoped_df = variants_df.withColumn(
        "scope", explode(array("province", lit(COUNTRYWIDE)))
    )
    entry = struct(
        "entry_id", "codice_istat", col("nome").alias("matched_name"), "lat", "lon"
    )
    return scoped_df.groupBy("form", "scope", "codice_istat").agg(
        F.min(entry).alias("entry")
    )


def _find_nearest_names(places_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return the variants (`forms`) at the minimum edit distance (`edits`) for each `name` that has a match.

    Each extra edit generates many more join keys and candidates, so each pass searches only the unmatched names.
    """
    names_df = materialize(places_df.select("name").distinct(), "place-names")
    variants_df = materialize(entries_df.select("form").distinct(), "place-forms")
    exact_matches_df = names_df.join(
        variants_df, col("name") == col("form"), "left_semi"
    )
    match_dfs = [
        exact_matches_df.select(
            "name", lit(0).alias("edits"), array("name").alias("forms")
        )
    ]
    for max_edits in (1, 2):
        names_df = materialize(
            names_df.join(match_dfs[-1], "name", "left_anti"), "misspelt-names"
        )
        grouped_matches = similar_pairs(
            names_df, variants_df, "name", "form", max_edits
        ).groupBy("name", col("errors").alias("edits"))
        match_dfs.append(
            materialize(
                grouped_matches.agg(sort_array(collect_list("form")).alias("forms")),
                "near-names",
            )
        )
    return union_all(match_dfs)


def _resolve_matches(nearest_names_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return the first entry and the number of candidate municipalities per set of `forms` and `scope`."""
    variants_df = (
        nearest_names_df.select("forms").distinct().withColumn("form", explode("forms"))
    )
    best_match = struct(
        F.min("entry").alias("entry"),
        count_distinct("codice_istat").alias("candidates"),
    )
    return (
        join_dimension(variants_df, entries_df, ["form"], "inner")
        .groupBy("forms", "scope")
        .agg(best_match.alias("answer"))
    )
