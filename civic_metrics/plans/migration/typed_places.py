"""Fuzzy matching of free-text place names against the register of municipality names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    nullifzero,
    regexp_replace,
    replace,
    struct,
    when,
)

from civic_metrics.functions.geo import is_valid_point
from civic_metrics.functions.text import or_empty, plain_words, strip_bracketed_text
from civic_metrics.operators.columns import compute_once
from civic_metrics.operators.fuzzy import similar_pairs
from civic_metrics.operators.joins import join_dimension, union_all
from civic_metrics.operators.ordering import keep_first
from civic_metrics.session import measured_broadcasts
from civic_metrics.storage import intermediate_tables, materialize

# Register entry kinds, from highest to lowest priority.
NAME_KINDS = ["official", "former", "hamlet"]

# Sentinel scope for searches that ignore the province.
COUNTRYWIDE = ""

# A wrong or missing province is less likely than one typo, but more likely than two.
PROVINCE_MISMATCH_PENALTY = 1.5


def locate_typed_places(places: DataFrame, register: DataFrame) -> DataFrame:
    """Geocode each row of `places` to the municipality and coordinates that best match its `nome` and `provincia`.

    Matching uses only letters and digits, ignoring case, accents and bracketed text. It accepts official, former and
    hamlet names, a first word abbreviated to its initial, and up to two typos, reported in `typing_errors`. `outcome`
    is 'in_province', 'countrywide' (wrong or missing province), 'ambiguous' (several municipalities tie) or
    'not_found'. The last two return no municipality, since a wrong point on a map is worse than a missing one.
    Register entries without coordinates fall back to their municipality's; entries without a code are ignored.

    Input spellings and register names are deduplicated before matching. The edit distance is increased only for
    spellings with no match in their own scope, since a more distant candidate could not outrank such a match.
    """
    places = _normalise_places(places.select("place_id", "nome", "provincia"))
    with measured_broadcasts(places.sparkSession), intermediate_tables(
        places.sparkSession, "typed-places"
    ) as save:
        known = save(_build_name_index(register))
        lookups = save(
            _explode_scopes(
                places.where(col("name") != "").select("name", "province").distinct()
            )
        )
        exact = join_dimension(
            lookups.withColumn("known_name", col("name")),
            known,
            ["known_name", "scope"],
            "inner",
        )
        matches = [save(exact.withColumn("errors", lit(0)))]
        for distance in (1, 2):
            resolved = (
                matches[-1]
                .where(col("scope") == col("province"))
                .select("name", "province")
            )
            lookups = save(lookups.join(resolved, ["name", "province"], "left_anti"))
            matches.append(save(_match_by_edit_distance(lookups, known, distance)))
        best_matches = materialize(
            _select_best_matches(union_all(matches)), "typed-places"
        )
    geocoded = join_dimension(places.drop("words"), best_matches, ["name", "province"])
    return geocoded.drop("name", "province").fillna({"outcome": "not_found"})


def _remove_spaces(words: Column) -> Column:
    return replace(words, lit(" "))


def _normalise_places(places: DataFrame) -> DataFrame:
    """Add `words` (normalised `nome`), `name` (`words` without spaces) and `province` (normalised `provincia`)."""
    df = compute_once(
        places.withColumn("bare", strip_bracketed_text(or_empty("nome"))),
        words=plain_words("bare"),
    )
    columns = {
        "name": _remove_spaces(col("words")),
        "province": plain_words(or_empty("provincia")),
    }
    return df.withColumns(columns).drop("bare")


def _explode_scopes(places: DataFrame) -> DataFrame:
    return places.withColumn(
        "scope", explode(array_distinct(array("province", lit(COUNTRYWIDE))))
    )


def _build_name_index(register: DataFrame) -> DataFrame:
    """Return the top-ranked entry and the min and max ISTAT code per `known_name` (full or abbreviated) and `scope`."""
    priority = coalesce(
        nullifzero(array_position(lit(NAME_KINDS), col("kind"))),
        lit(len(NAME_KINDS) + 1),
    )
    entries = register.dropna(subset="codice_istat").select(
        "codice_istat",
        "nome",
        "provincia",
        "kind",
        when(is_valid_point(), struct("lat", "lon")).alias("point"),
        struct(~is_valid_point(), priority, "entry_id").alias("order"),
    )
    fallbacks = entries.groupBy("codice_istat").agg(
        min_by("point", "order").alias("seat")
    )
    geocoded = join_dimension(entries, fallbacks, ["codice_istat"]).withColumn(
        "point", coalesce("point", "seat")
    )

    abbreviated = _remove_spaces(regexp_replace("words", r"^(\S)\S* ", "$1"))
    names = _explode_scopes(
        _normalise_places(geocoded).where(col("name") != "")
    ).select(
        explode(array_distinct(array("name", abbreviated))).alias("known_name"),
        "scope",
        *entries.columns,
    )
    code_bounds = {
        "first_code": F.min("codice_istat"),
        "last_code": F.max("codice_istat"),
    }
    return keep_first(
        names.drop("provincia"), ["known_name", "scope"], "order", **code_bounds
    )


def _match_by_edit_distance(
    lookups: DataFrame, known: DataFrame, distance: int
) -> DataFrame:
    """Join `lookups` to known names in the same scope that are exactly `distance` edits away, regardless of length."""
    # Countrywide pairs cover every province, so join keys are generated once per name rather than once per scope.
    pairs = similar_pairs(lookups, known, "name", "known_name", distance).where(
        col("errors") == distance
    )
    return join_dimension(
        join_dimension(lookups, pairs, ["name"], "inner"),
        known,
        ["known_name", "scope"],
        "inner",
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    is_local = col("scope") != COUNTRYWIDE
    cost = col("errors") + when(is_local, 0).otherwise(PROVINCE_MISMATCH_PENALTY)
    is_tied = (
        F.min(struct(cost, "first_code"))["first_code"]
        != F.max(struct(-cost, "last_code"))["last_code"]
    )
    best_matches = keep_first(
        matches, ["name", "province"], struct(cost, "order"), ambiguous=is_tied
    )
    outcome = (
        when(col("ambiguous"), "ambiguous")
        .when(is_local, "in_province")
        .otherwise("countrywide")
    )
    column_mapping = {
        "codice_istat": "codice_istat",
        "matched_name": "nome",
        "matched_kind": "kind",
        "typing_errors": "errors",
        "lat": "point.lat",
        "lon": "point.lon",
    }
    match_columns = [
        when(~col("ambiguous"), col(column)).alias(name)
        for name, column in column_mapping.items()
    ]
    return best_matches.select(
        "name", "province", outcome.alias("outcome"), *match_columns
    )
