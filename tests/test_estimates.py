"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, length, lit, when

from civic_metrics.operators.sketches import (
    build_daily_sketches,
    estimate_distinct,
    find_frequent_items,
)
from civic_metrics.plans.campaign.queries import approx_rolling_visitors
from civic_metrics.plans.code_hosting.queries import (
    approx_contributors_by_period,
    approx_dominant_committers,
)
from civic_metrics.plans.identity.queries import approx_issuing_time_quantiles
from civic_metrics.statements import load_statement
from tests.support.by_hand import group_by
from tests.support.tables import read_raw_rows, run_sql


def close_to(expected: int):
    return pytest.approx(expected, rel=0.03, abs=1)


def test_contributors_by_period(spark, any_dir):
    authors_by_period = defaultdict(list)
    for commit in run_sql(any_dir, load_statement("contributor_days")):
        day = commit["day"].isoformat()
        for period in (
            ("day", day),
            ("month", day[:7]),
            ("year", day[:4]),
            ("all", "all"),
        ):
            authors_by_period[period].append(commit["author_name"])
    actual = {
        row[:2]: row[2:]
        for row in approx_contributors_by_period(spark, any_dir).collect()
    }
    assert actual == {
        period: (len(names), close_to(len(set(names))))
        for period, names in authors_by_period.items()
    }


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    events_df = spark.range(600_000).select(
        date_add(lit(date(2022, 1, 1)), (col("id") % 3).cast("int")).alias("day"),
        (col("id") % 400_000).alias("user"),
    )
    max_bytes, estimate = (
        build_daily_sketches(events_df, "user")
        .agg(F.max(length("sketch")), estimate_distinct())
        .first()
    )
    assert max_bytes < 17_000
    assert estimate == close_to(400_000)


def test_rolling_visitors(spark, any_dir):
    events = read_raw_rows(any_dir, "events")
    hits = [
        (row["ts"].date(), row["user_id"])
        for row in events
        if None not in (row["ts"], row["user_id"])
    ]

    def count_visitors(day: date, window_days: int) -> int:
        return len(
            {
                user_id
                for event_date, user_id in hits
                if 0 <= (day - event_date).days < window_days
            }
        )

    hits_by_day = Counter(day for day, _ in hits)
    actual = {
        row.day: row[1:] for row in approx_rolling_visitors(spark, any_dir).collect()
    }
    assert actual == {
        day: (
            hits_by_day[day],
            *[close_to(count_visitors(day, window_days)) for window_days in (1, 7, 28)],
        )
        for day in hits_by_day
    }


def test_issuing_time_quantiles(spark, any_dir):
    valid_rows = [
        row
        for row in read_raw_rows(any_dir, "issuance_details")
        if 0 < (row["tempi_medi"] or 0) < math.inf
    ]
    groups = group_by(valid_rows, lambda row: (row["uid"], row["modalita_rilascio"]))
    actual = {
        row[:2]: row for row in approx_issuing_time_quantiles(spark, any_dir).collect()
    }
    assert set(actual) == {key for key in groups if None not in key}
    for key, row in actual.items():
        hours = sorted(record["tempi_medi"] for record in groups[key])
        assert (row.measured, row.longest) == (len(hours), hours[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in hours
            assert bisect_right(hours, estimate) >= (quantile - 0.002) * len(hours) - 1
            assert bisect_left(hours, estimate) <= (quantile + 0.002) * len(hours) + 1


def test_dominant_committers(spark, any_dir):
    commits = [
        row
        for row in read_raw_rows(any_dir, "code_activity")
        if row["kind"] == "commit"
    ]
    exact_counts = Counter(
        pair
        for row in commits
        for pair in (("author", row["author_name"]), ("repo", row["repo"]))
    )
    actual = {
        row[:2]: row for row in approx_dominant_committers(spark, any_dir).collect()
    }
    assert {
        key
        for key, count in exact_counts.items()
        if key[1] is not None and count > 0.002 * len(commits)
    } <= set(actual)
    for key, row in actual.items():
        assert row.name is not None and exact_counts[key] >= 0.001 * len(commits)
        assert abs(row.commits - exact_counts[key]) <= 0.0005 * len(commits)
        assert row.total_commits == len(commits)


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    value = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 300 == 1, -2)
        .when(row_id % 3000 == 2, -3)
        .otherwise(row_id)
    )
    frequent_df = find_frequent_items(
        spark.range(900_000, numPartitions=6).select(value.alias("value")),
        0.0015,
        0.0004,
    )
    assert {row.item: row.estimate for row in frequent_df.collect()} == pytest.approx(
        {-1: 300_000, -2: 3000}, abs=360
    )
