import random
from itertools import combinations

import numpy as np
import pytest

from civic_metrics.llm import near_dedup, parity_filter
from civic_metrics.llm.arrays import RaggedArray
from civic_metrics.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from civic_metrics.llm.parity_filter import (
    find_candidate_pairs,
    parity_sketches,
    filter_candidate_pairs,
)
from civic_metrics.llm.queries import near_duplicates
from civic_metrics.llm.superminhash import NUM_SLOTS, compute_signatures
from civic_metrics.llm.union_find import find_roots, group_links
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_sample_texts,
    with_extra_columns,
    split_words,
)


def brute_force_near_dedup(texts: dict, percent: int) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
    groups = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * min(len(left), len(right)) >= percent * max(
            len(left), len(right)
        ):
            if 100 * (overlap := len(left & right)) >= percent * (
                len(left) + len(right) - overlap
            ):
                low, high = sorted((groups[left_id], groups[right_id]))
                groups = {
                    doc_id: low if group == high else group
                    for doc_id, group in groups.items()
                }
    return {
        doc_id: (doc_id, len(shingles[doc_id]), group, group == doc_id)
        for doc_id, group in groups.items()
    }


def replace_random_words(words: list[str], num_edits: int, rng: random.Random) -> str:
    positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"w{rng.randrange(10**9)}" if i in positions else word
        for i, word in enumerate(words)
    )


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(
        2**64, size=(600, 100), dtype=np.uint64
    )
    left, right = (
        RaggedArray.of_lengths(part.ravel(), [75] * 600)
        for part in (elements[:, :75], elements[:, 25:])
    )
    estimates = (compute_signatures(left) == compute_signatures(right)).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / NUM_SLOTS


def test_union_find_follows_long_chains(spark):
    chain = np.random.default_rng(0).permutation(500)
    assert list(find_roots(chain[1:], chain[:-1], 502)) == [0] * 500 + [500, 501]
    edges_df = spark.createDataFrame(
        list(zip(chain[1:].tolist(), chain[:-1].tolist())), "a long, b long"
    )
    assert sorted(group_links(edges_df).collect()) == [
        (node, 0) for node in range(1, 500)
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    assert collect_by_id(near_duplicates(spark, sample_dir)) == brute_force_near_dedup(
        read_sample_texts(sample_dir), 85
    )


def test_handles_large_groups_near_threshold_and_shared_passage(spark):
    rng = random.Random(0)
    base_words = split_words(prose(0, 200))
    passage = prose(1, 150)
    texts = [
        replace_random_words(base_words, rng.randint(1, 9), rng) for _ in range(250)
    ]
    texts += [f"{prose(seed, rng.randint(5, 60))} {passage}" for seed in range(2, 150)]
    texts += [
        " ".join(split_words(prose(2, 400))[start : start + 100])
        for start in range(0, 300, 7)
    ]
    rng.shuffle(texts)
    assert collect_by_id(
        near_duplicate_groups(documents(spark, texts))
    ) == brute_force_near_dedup(dict(enumerate(texts)), 80)


def test_finds_duplicates_that_do_not_match_bucket_representatives(spark):
    rng = random.Random(0)
    base_words = split_words(prose(0, 200))
    texts = [f"{' '.join(base_words)} {prose(seed, 52)}" for seed in range(1, 80)]
    texts += [replace_random_words(base_words, 1, rng) for _ in range(2)]
    expected = brute_force_near_dedup(dict(enumerate(texts)), 80)
    assert [row[0] for row in expected.values() if not row[3]] == [80]
    assert collect_by_id(near_duplicate_groups(documents(spark, texts))) == expected


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs whose texts are fetched in each verification step."""
    pair_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    return pair_counts


def test_avoids_all_pairs_comparison_when_representative_does_not_match(
    spark, compared
):
    rng = random.Random(0)
    base_words = split_words(prose(0, 200))
    texts = [f"{' '.join(base_words)} {prose(seed, 52)}" for seed in range(1, 80)]
    texts += [replace_random_words(base_words, 1, rng) for _ in range(3000)]
    actual = collect_by_id(near_duplicate_groups(documents(spark, texts)))
    assert [actual[doc_id].component_id for doc_id in range(len(texts))] == [
        *range(79),
        *[79] * 3000,
    ]
    assert 0 < sum(compared[1:]) < 10 * len(texts)


def make_template_variants(count: int) -> list[str]:
    """Generate variants of a 1,200-word template, randomly picking one of two words at every 15th position."""
    rng = random.Random(0)
    words = [f"w{i}" for i in range(1200)]
    variants = (
        [word + rng.choice("ab") * (i % 15 == 7) for i, word in enumerate(words)]
        for _ in range(count)
    )
    return list(map(" ".join, variants))


def test_prunes_template_variant_pairs_without_losing_recall(spark, compared):
    texts = make_template_variants(300)
    expected = brute_force_near_dedup(dict(enumerate(texts)), 80)
    assert collect_by_id(near_duplicate_groups(documents(spark, texts))) == expected
    assert 10 < sum(not is_kept for *_, is_kept in expected.values()) < 200
    assert sum(compared) < 3 * len(texts)


def test_candidate_filter_keeps_all_similar_pairs_across_sketch_widths(spark):
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=80, dtype=np.uint64)
    sets = [hashes[rng.random(80) < 0.82] for _ in range(60)] + [
        hashes,
        hashes[:64],
        hashes[:1],
        hashes[:1],
    ]
    sketches = parity_sketches(
        RaggedArray.of_lengths(np.concatenate(sets), list(map(len, sets)))
    ).to_pylist()
    pairs = list(combinations(range(len(sets)), 2))
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if 5 * len({*sets[a]} & {*sets[b]}) >= 4 * len({*sets[a], *sets[b]})
    }
    assert any(len(sketches[a]) != len(sketches[b]) for a, b in similar_pairs)
    rows = [
        (doc_id, len(sets[doc_id]), sketch) for doc_id, sketch in enumerate(sketches)
    ]
    sketches_df = spark.createDataFrame(rows, "doc_id long, size long, sketch binary")
    candidates = set(
        filter_candidate_pairs(
            spark.createDataFrame(pairs, "left long, right long"), sketches_df, 80
        ).collect()
    )
    assert similar_pairs <= candidates and len(candidates) < len(pairs) / 3


def test_candidates_include_all_similar_cross_group_pairs_in_bucket(spark, monkeypatch):
    monkeypatch.setattr(parity_filter, "TILE_BYTES", 4000)
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=80, dtype=np.uint64)
    sets = [hashes[rng.random(80) < 0.82] for _ in range(120)]
    sketches = parity_sketches(
        RaggedArray.of_lengths(np.concatenate(sets), list(map(len, sets)))
    ).to_pylist()
    docs = [
        (doc_id, min(doc_id % 9, 5), len(sets[doc_id]), sketches[doc_id])
        for doc_id in range(120)
    ]
    rows = [(band, *doc) for doc in docs for band in (doc[0] % 2, 2 + doc[0] % 3)]
    bucket_pairs = {
        (a[1], b[1]) for a, b in combinations(rows, 2) if a[0] == b[0] and a[2] != b[2]
    }
    similar_pairs = {
        (a, b)
        for a, b in bucket_pairs
        if 5 * len({*sets[a]} & {*sets[b]}) >= 4 * len({*sets[a], *sets[b]})
    }
    members_df = spark.createDataFrame(
        rows, "band long, doc_id long, group long, size long, sketch binary"
    )
    candidates = {
        tuple(sorted(row[:2])) for row in find_candidate_pairs(members_df, 80).collect()
    }
    assert (
        similar_pairs
        and similar_pairs <= candidates < bucket_pairs
        and len(candidates) < len(bucket_pairs) / 3
    )


def test_handles_edge_cases_and_pair_exactly_at_threshold(spark):
    words = split_words(prose(5, 24))
    long_text = prose(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b",
        "a b a",
        long_text,
        long_text + " more",
    ]
    texts += [" ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    docs = documents(spark, texts)
    docs = with_extra_columns(docs.union(docs), "kept", "root", "doc", "sketch")
    expected = brute_force_near_dedup(dict(enumerate(texts)), 85)
    assert [expected[doc_id][2] for doc_id in (23, 24, 25)] == [23, 23, 25]
    assert collect_by_id(near_duplicate_groups(docs, SimilarityConfig(85))) == expected
    deduped_df = drop_near_duplicates(docs, SimilarityConfig(85))
    assert deduped_df.columns == docs.columns
    assert collect_by_id(deduped_df.drop("text")).keys() == {
        doc_id for doc_id, row in expected.items() if row[3]
    }


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
