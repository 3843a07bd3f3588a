import random
import re

import pytest

from civic_metrics.llm import frames
from civic_metrics.llm.queries import sentence_dedup_report
from civic_metrics.llm.sentence_dedup import SpanRule, remove_repeated_sentences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_sample_texts,
    with_extra_columns,
)


def brute_force_sentence_dedup(
    texts: dict, rule: SpanRule = SpanRule(), max_sentences: int = 40
) -> dict:
    """Remove previously seen spans of up to `max_sentences` sentences that meet the rule's length thresholds."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        sentences = re.findall(
            r"""(?sa)\s*(?=\S).*?(?:[\n。！？]|[.!?]["')\]]*\s|\Z)\s*""", text or ""
        )
        normalized, removed_indices = [
            b"".join(sentence.encode().lower().split()) for sentence in sentences
        ], set()
        for start in range(len(sentences)):
            for stop in range(
                start + 1, min(start + max_sentences, len(sentences)) + 1
            ):
                span = b"".join(normalized[start:stop])
                if (
                    len(span) >= rule.long_bytes
                    or len(span) >= rule.min_bytes
                    and stop - start >= rule.sentences
                ):
                    removed_indices.update(
                        range(start, stop) if hash(span) in seen else ()
                    )
                    seen.add(hash(span))
        results[doc_id] = (
            "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in removed_indices
            )
            if removed_indices
            else text
        )
    return results


def collect_texts(docs) -> dict:
    return {doc_id: row.text for doc_id, row in collect_by_id(docs).items()}


def test_sample_matches_brute_force(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    rows = collect_by_id(sentence_dedup_report(spark, sample_dir))
    assert {
        doc_id: row.text for doc_id, row in rows.items()
    } == brute_force_sentence_dedup(texts)
    assert all(
        row.n_removed == len(texts[doc_id].encode()) - len(row.text.encode())
        for doc_id, row in rows.items()
    )


def test_removes_only_later_duplicates_with_enough_sentences(spark):
    texts = [
        "A b. C d. E f. G.",
        "New. a  B. c d.\nE f. Newer.",
        "A b. C d. Other.",
        "X. Y. Z. X. Y. Z. End.",
    ]
    result = collect_texts(
        remove_repeated_sentences(documents(spark, texts), SpanRule(3, 1, 1000))
    )
    assert result == {0: texts[0], 1: "New. Newer.", 2: texts[2], 3: "X. Y. Z. End."}


@pytest.mark.parametrize("rule", [SpanRule(3, 12, 20), SpanRule(1, 1, 1)])
def test_repetitive_texts_match_brute_force_without_broadcast(spark, monkeypatch, rule):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    rng = random.Random(1)
    parts = [
        "Yes. ",
        "YES.\n",
        'She said "no!" ',
        "A much longer one? ",
        "漢字。",
        "no stop\n\n",
        " ",
        "3.5 ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(200)),
        *EDGE_CASE_TEXTS,
    ]
    result = remove_repeated_sentences(documents(spark, texts), rule)
    assert collect_texts(result) == brute_force_sentence_dedup(
        dict(enumerate(texts)), rule
    )


def test_long_texts_duplicate_rows_and_column_name_collisions(spark):
    long_text = prose(1, 300_000)
    docs = documents(spark, [long_text, "Intro.\n" + long_text, None, "x" * 2_000_000])
    docs = with_extra_columns(docs.union(docs), "cuts", "doc", "removed", "start")
    rows = collect_by_id(remove_repeated_sentences(docs))
    assert [rows[doc_id].text for doc_id in range(4)] == [
        long_text,
        "Intro.\n",
        None,
        "x" * 2_000_000,
    ]
    assert (rows[1].removed, rows[2].removed, rows[1].cuts) == (
        [(7, len(long_text) + 7)],
        [],
        "cuts",
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_text(spark, texts):
    assert collect_texts(remove_repeated_sentences(documents(spark, texts))) == dict(
        enumerate(texts)
    )
