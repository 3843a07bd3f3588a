import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civic_metrics.llm.queries import substring_dedup_report
from civic_metrics.llm.suffix_dedup import remove_repeated_bytes
from civic_metrics.llm.suffix_sort import hash_base, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_sample_texts,
    with_extra_columns,
)


def brute_force_substring_dedup(texts: dict, min_length: int) -> dict:
    """Return the remaining bytes and removed byte ranges for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            remaining_bytes,
            [match.span() for match in re.finditer(b"x+", removal_mask)],
        )
    return results


def collect_results(docs) -> dict:
    return {
        doc_id: (row.kept, row.removed)
        for doc_id, row in collect_by_id(docs.drop("text")).items()
    }


@settings(deadline=None, database=None)
@given(st.text("\0ab", min_size=1, max_size=70), st.integers(0, 80), st.booleans())
def test_suffix_sort_matches_builtin_sort_despite_hash_collisions(
    text, depth, force_collisions
):
    data, starts = text.encode(), np.arange(len(text))
    # With base 1, the hash is the sum of the bytes, so anagrams collide.
    bases = [1, hash_base(0)] if force_collisions else None
    lengths = np.minimum(len(data) - starts, depth)
    order, lcp_lengths = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, lengths, np.array([len(data)]), bases
    )
    suffixes = [data[start : start + depth] for start in order]
    assert sorted(order) == list(starts) and suffixes == sorted(suffixes)
    assert list(lcp_lengths) == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]


def test_unresolved_hash_collision_raises():
    with pytest.raises(RuntimeError, match="collided"):
        sort_suffixes(
            np.frombuffer(b"abba", np.uint8),
            np.array([0, 2]),
            np.array([2, 2]),
            np.array([2]),
            [1],
        )


def test_sample_matches_brute_force(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    rows = collect_by_id(substring_dedup_report(spark, sample_dir))
    for doc_id, (remaining_bytes, spans) in brute_force_substring_dedup(
        texts, 100
    ).items():
        size = len(texts[doc_id].encode())
        assert rows[doc_id] == (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )


@pytest.mark.parametrize(
    ("length", "bucket_limit"), [(1, 2000), (13, 10_000), (13, 16)]
)
def test_repetitive_texts_match_brute_force_across_bucket_limits(
    spark, length, bucket_limit
):
    rng = random.Random(length)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aé", k=rng.randint(0, 60))) for _ in range(120)),
        "a" * 300,
    ]
    result = remove_repeated_bytes(documents(spark, texts), length, bucket_limit)
    assert collect_results(result) == brute_force_substring_dedup(
        dict(enumerate(texts)), length
    )


def test_shared_boilerplate_matches_brute_force(spark):
    line, passage = prose(0, 12)[:70], prose(1, 40)
    texts = [
        f"{prose(seed, 20)} {line} {prose(-seed, 9)} {passage[: 95 + seed]}"
        for seed in range(2, 150)
    ]
    result = remove_repeated_bytes(documents(spark, texts), bucket_limit=20)
    assert collect_results(result) == brute_force_substring_dedup(
        dict(enumerate(texts)), 100
    )


def test_long_texts_duplicate_rows_and_column_name_collisions(spark):
    long_text = prose(1, 40_000)
    texts = [
        long_text,
        long_text[65_500:65_600],
        long_text[:99],
        "x" * 200_000,
        "!" + long_text,
        None,
    ]
    docs = documents(spark, texts)
    result = remove_repeated_bytes(
        with_extra_columns(docs.union(docs), "kept", "start", "cuts", "anchor")
    )
    assert collect_results(result) == brute_force_substring_dedup(
        dict(enumerate(texts)), 100
    )
    assert result.select("start").first().start == "start"


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
