"""Text statistics used by the quality rules. Words are delimited by ASCII whitespace and lines by line feeds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from civic_metrics.llm.arrays import (
    RaggedArray,
    code_points,
    dense_ids,
    map_characters,
    dictionary_encode_lists,
    is_duplicate,
    split_words,
    struct_array,
)
from civic_metrics.llm.frames import text_udf

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8

MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that are among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of REPEAT_WORDS that the text has more than once, the first included",
    "n_lines": "lines with a word",
    "n_dup_words": "words that equal an earlier word",
    "n_capitals": "upper-case characters",
    "n_non_letters": "characters in words that are not letters",
}


def measure_text(text_col: str) -> Column:
    """Return a struct of the exact `MEASURES` for the full text in `text_col`. Null text yields all zeros."""
    return text_udf(_compute_measures, ", ".join(f"{name} long" for name in MEASURES))(
        text_col
    )


def _compute_measures(texts: pa.Array) -> pa.Array:
    words, vocabulary = split_words(texts)
    characters = code_points(vocabulary)
    lines, distinct_lines = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    lines = lines.where(
        (pc.binary_length(pc.ascii_trim_whitespace(distinct_lines)).to_numpy() > 0)[
            lines.values
        ]
    )

    def count_characters(predicate) -> np.ndarray:
        return words.sums(
            characters.sums(map_characters(characters.values, predicate))[words.values]
        )

    return struct_array(
        n_words=words.lengths,
        word_chars=words.sums(characters.lengths[words.values]),
        n_symbols=count_characters(lambda character: character in SYMBOLS),
        n_dup_lines=lines.sums(is_duplicate(_per_text_keys(lines))),
        n_repeat_words=words.sums(_in_repeated_run(words)),
        n_lines=lines.lengths,
        n_dup_words=words.sums(is_duplicate(_per_text_keys(words))),
        n_capitals=count_characters(str.isupper),
        n_non_letters=count_characters(lambda character: not character.isalpha()),
    )


def _per_text_keys(segments: RaggedArray) -> np.ndarray:
    """Build composite keys that match only for identical segments (words or lines) of the same text."""
    return segments.owners * len(segments.values) + segments.values


def _in_repeated_run(words: RaggedArray) -> np.ndarray:
    """Flag the words covered by a repeated n-gram. N-gram ids are built from shorter n-grams by prefix doubling."""
    ngram_ids = dense_ids(_per_text_keys(words))
    ngram_size = 1
    while ngram_size < REPEAT_WORDS:
        step = min(ngram_size, REPEAT_WORDS - ngram_size)
        ngram_ids = dense_ids(ngram_ids[:-step] * len(words.values) + ngram_ids[step:])
        ngram_size = ngram_size + step
    # An n-gram that spans a text boundary includes keys from both texts, so it is always unique.
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_covered = np.zeros(len(words.values), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return is_covered
