"""String cleaning and normalization for names, addresses and codes."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    map_from_arrays,
    octet_length,
    regexp_replace,
    right,
    translate,
    trim,
    try_element_at,
    when,
)

from civic_metrics.functions import ColumnOrName, as_column

UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
UUID_LENGTH = 36

# Accented letters from the languages used in Italian place names, and their ASCII equivalents.
ACCENTED_LETTERS = "àáâäãèéêëìíîïòóôöõùúûüçčñšž"
UNACCENTED_LETTERS = "aaaaaeeeeiiiiooooouuuuccnsz"


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether `text` is null or empty. Never returns null."""
    return or_empty(text) == ""


def decode(code: ColumnOrName, labels: Mapping) -> Column:
    """Look up the label for `code` in a small mapping. Returns null for a null or unknown code."""
    return try_element_at(
        map_from_arrays(lit(list(labels)), lit(list(labels.values()))), code
    )


def ends_in_uuid(text: ColumnOrName) -> Column:
    """Check whether `text` ends with a dot followed by a lowercase UUID."""
    return right(text, lit(UUID_LENGTH + 1)).rlike(rf"^\.{UUID_PATTERN}")


def split_uuid_suffix(text: ColumnOrName) -> tuple[Column, Column]:
    """Split `<stem>.<uuid>` into stem and UUID. Text without the suffix is returned unchanged, with a null UUID."""
    text, has_suffix = as_column(text), ends_in_uuid(text)
    stem = when(has_suffix, left(text, length(text) - (UUID_LENGTH + 1))).otherwise(
        text
    )
    return stem, when(has_suffix, right(text, lit(UUID_LENGTH)))


def normalize_name(text: ColumnOrName) -> Column:
    """Lowercase and trim `text` and collapse repeated spaces. Accents are preserved."""
    return trim(regexp_replace(lower(text), " {2,}", " "))


def strip_bracketed_text(text: ColumnOrName) -> Column:
    """Replace each parenthesized substring with a space."""
    return regexp_replace(text, r"\([^()]*\)", " ")


def normalize_nfd(text: ColumnOrName) -> Column:
    """Normalize `text` to Unicode NFD, with accents as combining marks. Uses Arrow since Spark has no built-in."""

    @arrow_udf("string")
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, form="NFD")

    return decompose(make_valid_utf8(text))


def plain_words(text: ColumnOrName) -> Column:
    """Normalize `text` to lowercase words separated by single spaces, without accents or punctuation."""
    lowercased = lower(text)
    unaccented = regexp_replace(
        translate(lowercased, ACCENTED_LETTERS, UNACCENTED_LETTERS), r"\p{M}", ""
    )
    is_ascii = octet_length(text) == length(text)
    return trim(
        regexp_replace(
            when(is_ascii, lowercased).otherwise(unaccented), r"[^\p{L}\p{N}]+", " "
        )
    )
