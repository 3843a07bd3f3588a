import random

import numpy as np
import pytest

from civic_metrics.llm import synchronising_sets
from civic_metrics.llm.arrays import RaggedArray
from civic_metrics.llm.periodic_runs import collapse_periodic_runs
from civic_metrics.llm.queries import periodic_run_report
from civic_metrics.llm.synchronising_sets import find_runs, synchronising_positions
from civic_metrics.llm.tables import read_corpus_table
from tests.llm.by_hand import collapsed, run_report, find_periodic_runs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_sample_texts,
    with_extra_columns,
    split_words,
)


def make_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate nested repeats over a small alphabet, including lengths just below, at and above four periods."""
    if not depth:
        return [rng.randrange(3) for _ in range(rng.randint(1, 5))]
    parts = [
        make_nested_repeats(rng, rng.randrange(depth)) for _ in range(rng.randint(1, 3))
    ]
    unit = [symbol for part in parts for symbol in part]
    return (unit * 9)[
        : len(unit) * rng.choice([1, 3, 4, 4, 4, 8]) + rng.randint(-1, 2)
    ] or unit


def collect_runs(rows: list[list[int]]) -> list[tuple]:
    sequences = RaggedArray.of_lengths(
        np.array([symbol for row in rows for symbol in row], np.int32),
        list(map(len, rows)),
    )
    return list(zip(*(field.tolist() for field in find_runs(sequences))))


@pytest.mark.parametrize("seed", range(5))
def test_nested_and_overlapping_runs_match_brute_force(seed):
    rng = random.Random(seed)
    rows = [make_nested_repeats(rng, rng.randint(0, 4)) for _ in range(300)] + [
        [],
        [0],
        [],
        [0] * 500,
    ]
    assert collect_runs(rows) == [
        (i, *run) for i, row in enumerate(rows) for run in find_periodic_runs(row, 1)
    ]


def test_detects_every_period_at_four_repeats_but_not_fewer():
    periods = range(2, 270)
    for units in (
        [list(range(size)) for size in periods],
        [[0] * (size - 1) + [1] for size in periods],
    ):
        rows = [(unit * 4)[offset:] for unit in units for offset in (0, 1)]
        expected = [(2 * i, 0, 4 * period, period) for i, period in enumerate(periods)]
        assert [run for run in collect_runs(rows) if run[3] > 1] == expected


def test_synchronising_positions_satisfy_consistency_density_and_size_bounds():
    hashes = np.tile(
        np.random.default_rng(0).integers(2**63, size=5000, dtype=np.uint64), 2
    )
    positions = synchronising_positions(hashes, 32)
    assert list(positions[positions < 5000] + 5000) == list(
        positions[positions >= 5000]
    )
    assert np.diff(positions).max() <= 32
    assert len(positions) < 2.5 * len(hashes) / 32


def test_selects_only_boundaries_of_highly_periodic_region(monkeypatch):
    position_counts = []

    def positions_spy(hashes, scale):
        position_counts.append(len(positions := synchronising_positions(hashes, scale)))
        return positions

    monkeypatch.setattr(synchronising_sets, "synchronising_positions", positions_spy)
    assert collect_runs([[0, 1] * 50_000]) == [(0, 0, 100_000, 2)]
    assert len(position_counts) > 10 and max(position_counts) < 100


def test_sample_matches_brute_force(spark, sample_dir):
    expected = {
        doc_id: run_report(doc_id, text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    assert (
        collect_by_id(
            periodic_run_report(read_corpus_table(spark, sample_dir, "documents"))
        )
        == expected
    )


def test_collapses_runs_with_default_thresholds(spark):
    text = "so no no no no no no\tgo a b a b a b a b a\nend x x x x x"
    (row,) = collapse_periodic_runs(documents(spark, [text])).collect()
    assert (row.n_words, row.runs, row.collapsed) == (
        23,
        [(1, 6, 1), (8, 9, 2)],
        "so no go a b end x x x x x",
    )


def test_reports_first_run_when_lengths_tie(spark):
    texts = [
        "a b " * 4 + "c " * 8,
        "c " * 8 + "a b " * 4,
        ("a " * 6 + "b ") * 4,
        *EDGE_CASE_TEXTS,
    ]
    assert sorted(periodic_run_report(documents(spark, texts)).collect()) == list(
        map(run_report, range(99), texts)
    )


def test_handles_edge_cases_and_duplicate_rows_with_stricter_thresholds(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "é É " * 5,
        "é É " * 4,
        "a " * 8,
        "a " * 30,
        "x" * 2_000_000,
        (prose(1, 700) + "\n") * 6,
    ]
    docs = documents(spark, texts)
    result = collapse_periodic_runs(
        with_extra_columns(docs.union(docs), "runs", "found", "doc"),
        min_words=9,
        min_repeats=5,
    )
    rows = result.drop("text").collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        words = split_words(texts[row.doc_id])
        runs = find_periodic_runs(words, 9, 5)
        assert (row.n_words, row.runs, row.collapsed, row.found) == (
            len(words),
            runs,
            collapsed(words, runs),
            "found",
        )


def test_searches_very_long_texts_without_truncation(spark):
    unit = [f"w{i}" for i in range(70_001)]
    rows = collect_by_id(
        collapse_periodic_runs(
            documents(spark, [" ".join(["start", *unit * 4, "w0"]), "a " * 500_000])
        )
    )
    assert (rows[0].runs, rows[0].collapsed) == (
        [(1, 280_005, 70_001)],
        " ".join(["start", *unit]),
    )
    assert (rows[1].runs, rows[1].collapsed) == ([(0, 500_000, 1)], "a")


def test_handles_empty_table_and_rejects_low_min_repeats(spark):
    assert collapse_periodic_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="cannot all be found"):
        collapse_periodic_runs(documents(spark, []), min_repeats=3)
