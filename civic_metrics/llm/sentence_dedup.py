"""Deduplicate passages by matching spans of consecutive sentences."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from civic_metrics.llm.arrays import RaggedArray, dense_ids, running_total, is_duplicate
from civic_metrics.llm.cuts import cuts_or_empty, merge_cut_ranges, remaining_bytes
from civic_metrics.llm.frames import annotate, map_texts, deduplicate_by_key, steps
from civic_metrics.operators.joins import join_dimension

# A sentence ends at a newline, at CJK terminal punctuation, or at [.!?] plus any closing marks followed by whitespace.
# Trailing whitespace is part of the sentence.
SENTENCE_END = re.compile(
    r"""(?:\n|。|！|？|\.["')\]]*\s|!["')\]]*\s|\?["')\]]*\s)\s*""".encode()
)


@dataclass(frozen=True)
class SpanRule:
    """Minimum length for a sentence span to count as a duplicate. Byte counts exclude whitespace.

    A span needs at least `sentences` sentences and `min_bytes` bytes, to avoid chance matches on one-word sentences.
    Spans of at least `long_bytes` may have fewer sentences, so that passages of long sentences are not missed.
    """

    sentences: int = 3
    min_bytes: int = 90
    long_bytes: int = 120

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.min_bytes <= self.long_bytes:
            raise ValueError(
                "A span needs at least one sentence, and 1 <= min_bytes <= long_bytes."
            )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove sentence spans that satisfy `rule` and also start earlier in the same text or occur at a lower `doc_id`.

    Spans are compared by 128-bit hash, ignoring whitespace and ASCII case, and are matched on the original input
    before any removal. Returns the documents with updated `text` and `removed`, the deleted UTF-8 byte ranges; other
    columns pass through. Null text stays null, and fully removed documents are kept with empty text. Rows with a null
    id are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_key(docs)
    schema = "high long, low long, doc_id long, start long, end long, again boolean"
    with steps(docs.sparkSession, "sentence-spans") as save:
        spans = save(
            map_texts(
                docs.select(col("doc_id").cast("long"), "text"),
                partial(_extract_spans, rule=rule),
                schema,
            )
        )
        hash_stats = spans.groupBy("high", "low").agg(
            F.min("doc_id").alias("owner"), count("*").alias("uses")
        )
        duplicate_spans = join_dimension(
            spans,
            hash_stats.where(col("uses") > 1).drop("uses"),
            ["high", "low"],
            "inner",
        )
        cut_ranges = merge_cut_ranges(
            duplicate_spans.where(col("again") | (col("doc_id") > col("owner")))
        )
    deduplicated_text = remaining_bytes("doc.text", "cuts").cast("string")
    return annotate(
        docs,
        cut_ranges,
        text=when(col("doc.text").isNotNull(), deduplicated_text),
        removed=cuts_or_empty(),
    )


def _find_sentence_ends(text: bytes) -> list[int]:
    """Return the end offset of each sentence in `text`. Leading whitespace is part of the first sentence."""
    content_start = len(text) - len(text.lstrip())
    content_end = len(text.rstrip())
    ends = [
        match.end()
        for match in SENTENCE_END.finditer(text, content_start, content_end)
        if match.end() < content_end
    ]
    return [*ends, len(text)] if content_end else []


def _shortest_runs(cumulative_bytes: np.ndarray, rule: SpanRule) -> np.ndarray:
    """Given cumulative sentence sizes, return the end of the shortest span from each sentence that satisfies `rule`."""
    min_sentences_end = np.arange(len(cumulative_bytes) - 1) + rule.sentences
    min_bytes_end = np.searchsorted(
        cumulative_bytes, cumulative_bytes[:-1] + rule.min_bytes
    )
    long_bytes_end = np.searchsorted(
        cumulative_bytes, cumulative_bytes[:-1] + rule.long_bytes
    )
    return np.minimum(np.maximum(min_sentences_end, min_bytes_end), long_bytes_end)


def _extract_spans(batch: pa.RecordBatch, rule: SpanRule) -> dict:
    """Extract and hash the shortest spans starting and ending at each sentence. Together they cover all longer spans."""
    texts = RaggedArray.of_bytes(batch["text"])
    sentence_ends = [_find_sentence_ends(text.tobytes()) for text in texts.rows()]
    sentences = RaggedArray.of_lengths(
        np.array([end for ends in sentence_ends for end in ends], int),
        list(map(len, sentence_ends)),
    )
    sentence_rows = sentences.owners
    boundaries = np.append(0, texts.offsets[sentence_rows] + sentences.values)
    is_non_whitespace = (texts.values != ord(" ")) & (
        (texts.values < ord("\t")) | (texts.values > ord("\r"))
    )
    cumulative_bytes = running_total(is_non_whitespace)[boundaries]

    n_sentences = len(sentence_rows)
    starts = np.append(
        np.arange(n_sentences),
        n_sentences
        - _shortest_runs(cumulative_bytes[-1] - cumulative_bytes[::-1], rule),
    )
    stops = np.append(
        _shortest_runs(cumulative_bytes, rule), n_sentences - np.arange(n_sentences)
    )
    in_bounds = (starts >= 0) & (stops <= n_sentences)
    starts, stops = np.divmod(
        np.unique(starts[in_bounds] * (n_sentences + 1) + stops[in_bounds]),
        n_sentences + 1,
    )
    in_same_doc = sentence_rows[starts] == sentence_rows[stops - 1]
    starts = starts[in_same_doc]
    stops = stops[in_same_doc]

    normalized_text = texts.values[is_non_whitespace].tobytes().lower()
    span_rows = sentence_rows[starts]
    byte_ranges = zip(
        cumulative_bytes[starts].tolist(), cumulative_bytes[stops].tolist()
    )
    digests = np.frombuffer(
        b"".join(
            xxhash.xxh3_128_digest(normalized_text[start:end])
            for start, end in byte_ranges
        ),
        "<i8",
    )
    high, low = digests[::2], digests[1::2]
    hash_ids = dense_ids(dense_ids(high) * len(span_rows) + dense_ids(low))
    return {
        "high": high,
        "low": low,
        "doc_id": batch["doc_id"].take(span_rows),
        "start": np.maximum(boundaries[starts] - texts.offsets[span_rows], 0),
        "end": boundaries[stops] - texts.offsets[span_rows],
        "again": is_duplicate(hash_ids * len(batch) + span_rows),
    }
