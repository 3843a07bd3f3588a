"""Test the queries that read YAML registrations against plain-Python reference implementations."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from civic_metrics.plans.catalogue import queries
from civic_metrics.plans.catalogue.jobs import publish_onboarding_daily
from civic_metrics.plans.community.queries import community_monthly_overview
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.statements import load_statement
from civic_metrics.streaming.onboarding import stream_registrations
from civic_metrics.streaming.queries import stream_onboarding_by_region
from tests.support import by_hand
from tests.support.tables import assert_same_rows, run_sql, write_tables


def _load_regions(input_dir: str) -> dict[str, str]:
    return {
        row["cod_amm"]: row["regione"] or ""
        for row in run_sql(input_dir, load_statement("admin_registry_load"))
    }


def _load_publishers(input_dir: str, reused_only: bool = False) -> set[str]:
    entries = run_sql(input_dir, load_statement("catalogue_entries"))
    return {
        entry["publisher"] for entry in entries if entry["is_reused"] or not reused_only
    } - {None}


def test_daily_registrations(spark, any_dir):
    publishers = _load_publishers(any_dir)
    by_day = by_hand.group_by(by_hand.registrations(any_dir), lambda entry: entry[1])
    expected = [
        (day, len(rows), sum(code in publishers for code, _ in rows))
        for day, rows in by_day.items()
        if day
    ]
    assert_same_rows(queries.onboarding_daily_job(spark, any_dir), expected)


def test_funnel(spark, any_dir):
    regions = _load_regions(any_dir)
    publishers = _load_publishers(any_dir)
    reused = _load_publishers(any_dir, reused_only=True)
    registered = {code for code, _ in by_hand.registrations(any_dir)}
    expected = []
    for region, codes in by_hand.group_by(regions, regions.get).items():
        steps = (
            codes,
            registered,
            registered & publishers,
            registered & reused,
            publishers - registered,
        )
        expected.append(
            (region, *[len(set(codes).intersection(step)) for step in steps])
        )
    assert_same_rows(queries.onboarding_funnel_by_region(spark, any_dir), expected)


def test_streaming_registrations(spark, any_dir):
    regions = _load_regions(any_dir)
    counts = Counter(
        (day, regions.get(code, ""))
        for code, day in by_hand.registrations(any_dir)
        if day
    )
    assert_same_rows(
        stream_onboarding_by_region(spark, any_dir),
        [(*key, count) for key, count in counts.items()],
    )


def test_monthly_overview(spark, any_dir):
    def load_daily_counts(statement: str, column: str) -> dict[date, int]:
        return {
            row["day"]: row[column]
            for row in run_sql(any_dir, load_statement(statement))
        }

    series = {
        "commits": load_daily_counts("code_hosting_daily_job", "num_commits"),
        "pull_requests": load_daily_counts("code_hosting_daily_job", "num_pr"),
        "posts": load_daily_counts("forum_daily_job", "num_posts"),
        "messages": load_daily_counts("chat_daily_job", "num_messages"),
        "registrations": Counter(
            day for _, day in by_hand.registrations(any_dir) if day
        ),
        "releases": load_daily_counts("catalogue_daily_job", "num_softwares"),
    }
    expected = []
    for metric, daily_counts in series.items():
        monthly_counts = Counter()
        for day, count in daily_counts.items():
            monthly_counts[day.replace(day=1)] += count
        for month in (
            date(2017 + index // 12, index % 12 + 1, 1) for index in range(66)
        ):
            prior_year_count = (
                monthly_counts[month.replace(year=month.year - 1)]
                if month.year > 2017
                else 0
            )
            running_total = sum(
                count
                for other_month, count in monthly_counts.items()
                if other_month <= month
            )
            yoy_change = (
                (monthly_counts[month] - prior_year_count) / prior_year_count
                if prior_year_count
                else None
            )
            expected.append(
                (metric, month, monthly_counts[month], running_total, yoy_change)
            )
    assert_same_rows(community_monthly_overview(spark, any_dir), expected)


@pytest.mark.parametrize(
    ("job", "quarantine"),
    [
        (publish_onboarding_daily, "onboarding_files"),
        (stream_registrations, "live_onboarding_files"),
    ],
    ids=["batch", "stream"],
)
def test_deeply_nested_file_is_quarantined(
    spark, tmp_path, output_dir, job, quarantine
):
    # The first body is synthetic, deliberately malformed YAML.
    files = [
        {"file_id": 1, "body": "registrati: " + "[" * 60_000},
        {"file_id": 2, "body": "registrati: [{ipa: a}]"},
    ]
    input_dir = write_tables(
        tmp_path, onboarding_files=files, software_catalogue=[], admin_registry=[]
    )
    assert job(spark, input_dir, output_dir).count() == 1
    assert OutputFolder(spark, output_dir).quarantine(quarantine).read().select(
        "file_id"
    ).collect() == [(1,)]
