"""Fuzzy matching of input (`typed`) strings against reference (`known`) strings by edit distance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nullif,
    overlay,
    reverse,
    sequence,
    split,
    substr,
    substring,
    when,
    xxhash64,
    zip_with,
)

from civic_metrics.operators.columns import compute_once
from civic_metrics.operators.joins import join_dimension

# Strings up to this length get one gap per character. Longer ones get wider gaps, which keeps the cost
# linear in their length without missing any matches.
MAX_GAPS = 256

# Reference strings up to SHORT_TEXT long are split into single characters, and longer ones into SEGMENTS segments.
# Both strategies find every match.
SHORT_TEXT, SEGMENTS = 24, 12

# Characters consumed in each string by a substitution, a deletion, an insertion and a transposition.
EDIT_SPANS = ((1, 1), (1, 0), (0, 1), (2, 2))


def one_edit_pairs(
    typed: DataFrame,
    known: DataFrame,
    typed_col: str,
    known_col: str,
    within: Sequence[str] = (),
    swaps: bool = False,
) -> DataFrame:
    """Return all pairs of input and reference strings that differ by one insertion, deletion or substitution.

    With `swaps`, an adjacent transposition also counts as one edit. The result has the columns of both
    DataFrames, which may share only those in `within`. Input strings may repeat; reference strings should be unique.

    Matching strings are identical before and after the edit, so each string gets one blocking key per position,
    built from the surrounding prefix and suffix. Only strings with a shared key and equal `within` columns are
    compared. A common prefix alone, such as "comune di", does not produce candidate pairs.
    """
    typed_length = F.length(typed_col)
    candidate_lengths = explode(
        sequence(greatest(typed_length - 1, lit(0)), typed_length + 1)
    )
    probe_keys = _gap_keys(
        typed.select(typed_col, *within).distinct(),
        typed_col,
        candidate_lengths,
        within,
        int(swaps),
    )
    index_keys = _gap_keys(known, known_col, F.length(known_col), within, int(swaps))
    candidates = _candidate_pairs(probe_keys, index_keys, within)
    candidates = _join_rows_by_hash(
        _join_rows_by_hash(candidates, typed, typed_col, within),
        known,
        known_col,
        within,
    )
    with_first_diff = compute_once(
        candidates, _place=_first_difference(typed_col, known_col)
    )
    return with_first_diff.where(
        _is_one_edit(typed_col, known_col, col("_place"), swaps)
    ).drop("_place")


def similar_pairs(
    typed: DataFrame,
    known: DataFrame,
    typed_col: str,
    known_col: str,
    max_distance: Column | int = 2,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return distinct string pairs with equal `within` columns that are at most `max_distance` (1 or 2) edits apart.

    `errors` is the Damerau-Levenshtein distance: the minimum number of successive insertions, deletions,
    substitutions and adjacent transpositions. `max_distance` may depend on the `within` columns.

    Two edits affect at most two segments, so blocking keys are built by removing each pair of segments. Strings are
    compared only if they share a key, and thus most of their characters; a common prefix is not enough.
    """
    threshold = lit(max_distance)
    typed = typed.select(typed_col, *within).distinct()
    known = known.select(known_col, *within).distinct()

    def build_blocking_keys(
        rows: DataFrame, text: str, max_length_diff: int
    ) -> DataFrame:
        short_text_keys = _deletion_keys(
            rows.where(F.length(text) <= SHORT_TEXT + max_length_diff),
            text,
            threshold,
            within,
        )
        return short_text_keys.union(
            _segment_keys(
                rows.where(F.length(text) > SHORT_TEXT - max_length_diff),
                text,
                max_length_diff,
                within,
            )
        )

    candidates = _candidate_pairs(
        build_blocking_keys(typed, typed_col, 2),
        build_blocking_keys(known, known_col, 0),
        within,
    )
    pairs = _join_rows_by_hash(
        _join_rows_by_hash(candidates, typed, typed_col, within),
        known,
        known_col,
        within,
    )
    scored_pairs = _with_edit_distance(pairs, typed_col, known_col)
    return scored_pairs.where(col("errors") <= threshold).select(
        typed_col, known_col, *within, "errors"
    )


def _candidate_pairs(
    probe_keys: DataFrame, index_keys: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Return the distinct pairs of string hashes that share a blocking key.

    The planner estimates exploded keys to be as small as their source strings and would collect them on the driver
    for a broadcast. A sort-merge join holds neither side in memory.
    """
    return (
        probe_keys.join(index_keys.hint("merge"), ["_key", *within])
        .drop("_key")
        .distinct()
    )


def _join_rows_by_hash(
    pairs: DataFrame, rows: DataFrame, text: str, within: Sequence[str]
) -> DataFrame:
    """Join `rows` back on the hash of `text`. Each string has many keys, so only its hash is shuffled with them."""
    hashed_df = rows.withColumn(f"_{text}", xxhash64(text))
    return join_dimension(pairs, hashed_df, [f"_{text}", *within], "inner").drop(
        f"_{text}"
    )


def _deletion_keys(
    rows: DataFrame, text: str, max_deletions: Column, within: Sequence[str]
) -> DataFrame:
    """Generate a blocking key for every variant of `text` with up to `max_deletions` characters deleted."""
    initial_cols = {"_remains": col(text), "_place": F.length(text) + 1}
    variants = rows.dropna(subset=text).withColumns(
        {f"_{text}": xxhash64(text), **initial_cols}
    )
    position = col("_place")
    for num_deletions in (1, 2):
        # Delete from right to left so each combination is generated once. Position 0 means no deletion.
        max_position = when(
            (max_deletions >= num_deletions) & (position > 0),
            least(position - 1, F.length("_remains")),
        ).otherwise(0)
        variant = when(
            position > 0, overlay("_remains", lit(""), position, 1)
        ).otherwise(col("_remains"))
        variants = variants.withColumn(
            "_place", explode(sequence(lit(0), max_position))
        ).withColumn("_remains", variant)
    return variants.select(xxhash64("_remains").alias("_key"), *within, f"_{text}")


def _segment_keys(
    rows: DataFrame, text: str, max_length_diff: int, within: Sequence[str]
) -> DataFrame:
    """Generate blocking keys for `text` by omitting each segment pair, for reference lengths within `max_length_diff`.

    Each gap is one character wider than its segment to allow a transposition across the boundary. An edit inside a
    gap may `shift` the remaining characters.
    """
    known_length, first_segment, second_segment, shift = (
        col(name) for name in ("_length", "_first", "_second", "_shift")
    )
    text_length = F.length(text)
    length_diff = F.length(text) - known_length

    def segment_offset(segment: Column) -> Column:
        return floor(segment.cast("long") * known_length / SEGMENTS).cast("int")

    ranges = {
        "_length": (
            greatest(text_length - max_length_diff, lit(SHORT_TEXT + 1)),
            text_length + max_length_diff,
        ),
        "_shift": (
            greatest(length_diff - 1, lit(-max_length_diff // 2)),
            least(length_diff + 1, lit(max_length_diff // 2)),
        ),
        "_first": (lit(0), lit(SEGMENTS - 2)),
        "_second": (first_segment + 1, lit(SEGMENTS - 1)),
    }
    rows = rows.withColumn(f"_{text}", xxhash64(text))
    for name, (low, high) in ranges.items():
        rows = rows.withColumn(name, explode(sequence(low, high)))
    middle = substring(
        text,
        segment_offset(first_segment + 1) + 2 + shift,
        segment_offset(second_segment) - segment_offset(first_segment + 1) - 1,
    )
    key_parts = (
        F.left(text, segment_offset(first_segment)),
        middle,
        F.right(text, known_length - segment_offset(second_segment + 1) - 1),
    )
    return rows.select(
        xxhash64(known_length, first_segment, second_segment, *key_parts).alias("_key"),
        *within,
        f"_{text}",
    )


def _with_edit_distance(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Add `errors`, the edit distance between two strings, or null if it exceeds 2. Runs in linear time.

    After stripping the common prefix and suffix, the strings differ at both ends. A two-edit alignment therefore has
    one edit at each end and a single run of matching characters between them.
    """
    trimmed_df = pairs.withColumns({"_one": col(left), "_other": col(right)})
    names = ("_one", "_other")
    for _end in range(2):
        trimmed_df = compute_once(trimmed_df, _place=_first_difference(*names))
        trimmed_df = trimmed_df.withColumns(
            {name: reverse(substr(name, "_place")) for name in names}
        ).drop("_place")

    def build_transposition_sql(side: str) -> str:
        return f"{side}(_one, 2) = reverse({side}(_other, 2))"

    def matches_edits(start_edit: tuple[int, int], end_edit: tuple[int, int]) -> Column:
        spans = [
            (name, f"length({name}) - {skip + trim}", skip)
            for name, skip, trim in zip(names, start_edit, end_edit)
        ]
        middles_equal = " = ".join(
            f"substr({name}, {skip + 1}, {length_sql})"
            for name, length_sql, skip in spans
        )
        transposition_checks = [
            build_transposition_sql(side)
            for side, edit in (("left", start_edit), ("right", end_edit))
            if edit == (2, 2)
        ]
        return expr(
            " AND ".join(
                [
                    *(f"{length_sql} >= 0" for _, length_sql, _ in spans),
                    *transposition_checks,
                    middles_equal,
                ]
            )
        )

    is_one_edit = reduce(or_, [matches_edits(edit, (0, 0)) for edit in EDIT_SPANS])
    is_two_edits = reduce(
        or_, [matches_edits(*edits) for edits in product(EDIT_SPANS, repeat=2)]
    )
    # Two adjacent characters may also be transposed and then have a third inserted between them, or the reverse.
    is_split_transposition = expr(
        "sort_array(array(length(_one), length(_other))) = array(2, 3)"
        " AND left(_one, 1) = right(_other, 1) AND right(_one, 1) = left(_other, 1)"
    )
    return compute_once(
        trimmed_df,
        errors=when(col(left) == col(right), 0)
        .when(is_one_edit, 1)
        .when(is_two_edits | is_split_transposition, 2),
    )


def _first_difference(left: str, right: str) -> Column:
    """Return the first 1-based position at which two strings differ, or null if they are equal."""
    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda x, y: x.eqNullSafe(y)
    )
    return nullif(array_position(char_matches, False), lit(0)).cast("int")


def _is_one_edit(left: str, right: str, place: Column, swaps: bool) -> Column:
    """Check if one edit at `place` makes the strings equal. Spark's levenshtein is quadratic even with a threshold."""

    def suffix(text: str, offset: int) -> Column:
        return substr(text, place + offset)

    is_single_char_edit = (
        (suffix(left, 1) == suffix(right, 1))
        | (suffix(left, 0) == suffix(right, 1))
        | (suffix(left, 1) == suffix(right, 0))
    )
    is_transposition = concat(
        reverse(substring(left, place, 2)), suffix(left, 2)
    ) == suffix(right, 0)
    return is_single_char_edit | is_transposition if swaps else is_single_char_edit


def _gap_keys(
    rows: DataFrame,
    text: str,
    known_length: Column,
    within: Sequence[str],
    overlap: int,
) -> DataFrame:
    """Generate blocking keys from the prefix and suffix of `text` around each gap, for references of `known_length`."""
    length = col("_length").cast("long")
    gap_index = col("_gap")
    num_gaps = greatest(least(length, lit(MAX_GAPS)), lit(1))
    prefix = F.left(text, floor(gap_index * length / num_gaps).cast("int"))
    suffix = F.right(
        text,
        (length - floor((gap_index + 1) * length / num_gaps) - overlap).cast("int"),
    )
    return (
        rows.withColumn(f"_{text}", xxhash64(text))
        .withColumn("_length", known_length)
        .withColumn("_gap", explode(sequence(lit(0), num_gaps - 1)))
        .select(
            xxhash64(length, gap_index, prefix, suffix).alias("_key"),
            *within,
            f"_{text}",
        )
    )
