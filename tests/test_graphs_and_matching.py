"""Test graph algorithms and fuzzy matching against brute-force reference implementations."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise, product
from random import Random
from unittest import mock

import pytest

from civic_metrics.operators import fuzzy, graphs
from civic_metrics.operators.fuzzy import one_edit_pairs
from civic_metrics.plans.catalogue.queries import (
    reuse_influence_rank,
    reuser_name_matching,
)
from civic_metrics.plans.code_hosting.queries import (
    contributor_alias_groups,
    contributor_people_by_month,
)
from civic_metrics.statements import load_statement
from tests.support import by_hand
from tests.support.tables import assert_same_rows, read_raw_rows, run_sql


def test_connected_components_handles_long_chains_hubs_and_self_loops(spark):
    shuffled_nodes = Random(1).sample(range(1000, 1200), 200)
    hub_edges = [(5000, leaf) for leaf in range(4900, 5100)]
    edges = [
        *pairwise(range(200)),
        *pairwise(shuffled_nodes),
        *hub_edges,
        (7000, 7000),
        (1, 0),
    ]
    components_df = graphs.connected_components(
        spark.createDataFrame([*edges, (8000, None)], "a LONG, b LONG")
    )
    assert_same_rows(
        components_df,
        [
            pair
            for pair in by_hand.find_component_roots(edges).items()
            if pair[0] != pair[1]
        ],
    )


@pytest.mark.parametrize(
    "links",
    [
        {(0, 1)},
        {(0, 1), (1, 0), (2, 0), (3, 4), (4, 5), (5, 3), (2, 6)},
        set(pairwise(range(30))),
    ],
    ids=["one link", "closed cycles", "chain"],
)
def test_pagerank_matches_linear_system_solution(spark, links):
    ranks_df = graphs.pagerank(spark.createDataFrame(links, "source LONG, target LONG"))
    assert_same_rows(ranks_df, by_hand.pagerank(links), tolerance=1e-6)


def test_pagerank_is_unchanged_when_hub_is_salted(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LANE_LINKS", 3)
    monkeypatch.setattr(graphs, "PARTITION_LINKS", 5)
    links = {(0, leaf) for leaf in range(1, 9)} | {
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 0),
        (5, 6),
        (9, 0),
    }
    ranks_df = graphs.pagerank(spark.createDataFrame(links, "source LONG, target LONG"))
    assert_same_rows(ranks_df, by_hand.pagerank(links), tolerance=1e-6)


def test_pagerank_converges_quickly_on_closed_cycles_with_high_damping(spark):
    links = {
        (0, 1),
        (1, 0),
        (2, 3),
        (3, 4),
        (4, 2),
        (5, 2),
        *((source, 0) for source in range(6, 20)),
    }
    with mock.patch.object(
        graphs, "_pagerank_steps", wraps=graphs._pagerank_steps
    ) as steps_spy:
        ranks_df = graphs.pagerank(
            spark.createDataFrame(links, "source LONG, target LONG"), damping=0.99
        )
    assert_same_rows(ranks_df, by_hand.pagerank(links, damping=0.99), tolerance=1e-6)
    assert steps_spy.call_count <= 4


def test_influence_rank(spark, any_dir):
    links = {
        (row["reuser"], row["publisher"])
        for row in run_sql(any_dir, load_statement("software_users"))
    }
    assert_same_rows(
        reuse_influence_rank(spark, any_dir), by_hand.pagerank(links), tolerance=1e-6
    )


def _expected_alias_groups(data_dir: str) -> list[tuple]:
    rows = read_raw_rows(data_dir, "code_activity")
    commits = [
        row
        for row in rows
        if row["kind"] == "commit" and (row["author_name"] or "").strip(" ")
    ]
    commit_counts = Counter(row["author_name"] for row in commits)
    commits_by_email = by_hand.group_by(
        commits, lambda row: (row["author_email"] or "").lower()
    )
    name_groups = [
        {row["author_name"] for row in group}
        for email, group in commits_by_email.items()
        if email
    ]
    roots = by_hand.find_component_roots(
        pair for group in name_groups for pair in product(group, repeat=2)
    )
    return [
        (
            name,
            person,
            len(aliases),
            commit_counts[name],
            sum(commit_counts[alias] for alias in aliases),
        )
        for person, aliases in by_hand.group_by(
            commit_counts, lambda name: roots.get(name, name)
        ).items()
        for name in aliases
    ]


def test_alias_groups(spark, any_dir):
    assert_same_rows(
        contributor_alias_groups(spark, any_dir), _expected_alias_groups(any_dir)
    )


def test_people_by_month(spark, any_dir):
    person_by_alias = dict(row[:2] for row in _expected_alias_groups(any_dir))
    commits = [
        row
        for row in run_sql(any_dir, load_statement("contributor_days"))
        if row["author_name"] in person_by_alias
    ]
    seen, expected = set(), []
    for month, rows in sorted(
        by_hand.group_by(commits, lambda row: row["day"].replace(day=1)).items()
    ):
        names = {row["author_name"] for row in rows}
        people = {person_by_alias[name] for name in names}
        expected.append((month, len(names), len(people), len(people - seen)))
        seen |= people
    assert_same_rows(contributor_people_by_month(spark, any_dir), expected)


@pytest.mark.parametrize("swaps", [False, True])
def test_one_edit_pairs_matches_brute_force(spark, monkeypatch, swaps):
    monkeypatch.setattr(fuzzy, "MAX_GAPS", 64)
    short_texts = [
        "".join(chars)
        for size in range(5)
        for chars in product("aè\N{GRINNING FACE}", repeat=size)
    ]
    base = "".join(Random(2).choices("abc", k=300))
    edits = product((0, 4, 5, 150, 299, 300), ("", "x"), (0, 1))
    long_texts = {
        base[:pos] + inserted + base[pos + num_deleted :]
        for pos, inserted, num_deleted in edits
    }
    texts = [
        *short_texts,
        *long_texts | set(sorted(by_hand.adjacent_transpositions(base))[::20]),
    ]
    input_df = spark.createDataFrame([(value,) for value in texts], "typed STRING")
    pairs_df = one_edit_pairs(
        input_df, input_df.toDF("known"), "typed", "known", swaps=swaps
    )
    expected = {pair for pair in product(texts, repeat=2) if by_hand.is_one_edit(*pair)}
    if swaps:
        expected |= {
            (text, other)
            for text in texts
            for other in by_hand.adjacent_transpositions(text).intersection(texts)
        }
    assert_same_rows(pairs_df, expected)


def test_one_edit_pairs_detects_edits_at_end_of_very_long_strings(spark):
    prefix = "".join(Random(2).choices("abè", k=200_000))
    input_df = spark.createDataFrame(
        [prefix + "yx", prefix + "xyz", prefix + "zz"], "STRING"
    ).toDF("typed")
    pairs_df = one_edit_pairs(
        input_df,
        spark.createDataFrame([prefix + "xy"], "STRING"),
        "typed",
        "value",
        swaps=True,
    )
    assert {row.typed.removeprefix(prefix) for row in pairs_df.collect()} == {
        "yx",
        "xyz",
    }


def test_reuser_name_matching(spark, any_dir):
    def normalize(name: str | None) -> str:
        return re.sub(" +", " ", (name or "").lower()).strip(" ")

    registry = {
        row["cod_amm"]: normalize(row["des_amm"])
        for row in run_sql(any_dir, load_statement("admin_registry_load"))
    }
    entries = run_sql(any_dir, load_statement("catalogue_entries"))
    expected = []
    for name, mentions in Counter(
        normalize(name) for entry in entries for name in entry["used_by"] or []
    ).items():
        exact_matches = [
            code for code, candidate in registry.items() if candidate == name
        ]
        codes = exact_matches or [
            code
            for code, candidate in registry.items()
            if candidate and by_hand.is_one_edit(name, candidate)
        ]
        if name:
            expected.append(
                (
                    name,
                    mentions,
                    min(codes, default=None),
                    int(not exact_matches) if codes else None,
                    len(codes),
                )
            )
    assert_same_rows(reuser_name_matching(spark, any_dir), expected)
