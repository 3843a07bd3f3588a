"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from civic_metrics import cli
from civic_metrics.query_index import all_queries
from tests.support.tables import as_tuples


def run(spark, *argv: str):
    args = cli.build_parser().parse_args(argv)
    return args.run(spark, args)


@pytest.mark.parametrize("job", cli.JOB_REGISTRY)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "output_dir" in capsys.readouterr().out


def test_parses_options_into_typed_values():
    parse_args = cli.build_parser().parse_args
    community_args = parse_args(
        ["community", "in", "out", "--since", "2021-01-12T00:30:00+01:00"]
    )
    assert community_args.since == datetime(2021, 1, 11, 23, 30)
    traffic_args = parse_args(
        [
            "web-traffic",
            "in",
            "out",
            "--site-starts",
            "a=2020-01-01",
            "--site-starts",
            "=2019-01-01",
        ]
    )
    assert traffic_args.site_starts == {"a": date(2020, 1, 1), "": date(2019, 1, 1)}
    with pytest.raises(SystemExit, match="2"):
        parse_args(["cards", "in", "out", "--headers", "no pair"])


def test_sql_reads_tables_published_by_job_and_query(spark, sample_dir, output_dir):
    for _ in range(3):
        run(
            spark,
            "community",
            sample_dir,
            output_dir,
            "--only",
            "code_hosting_daily",
            "--run-day",
            "2020-01-01",
        )
    run(
        spark,
        "query",
        "repository_leaderboard",
        sample_dir,
        output_dir,
        "--run-day",
        "2020-01-15",
    )
    latest_dates_sql = "SELECT (SELECT year(max(day)) FROM code_hosting_daily), max(month) FROM repository_leaderboard"
    assert as_tuples(run(spark, "sql", output_dir, latest_dates_sql)) == [
        (2019, date(2019, 12, 1))
    ]
    # Expect the oldest table version, its marker, and the two earlier CSV exports to be unused.
    assert run(spark, "unused", output_dir).count() == 4


def test_sql_reads_streaming_output(spark, any_dir, output_dir):
    finalized_df = run(
        spark,
        "stream-activity",
        any_dir,
        output_dir,
        "--complete-until",
        "2022-07-01T03:30:00Z",
    )
    assert as_tuples(
        run(spark, "sql", output_dir, "SELECT * FROM daily_activity")
    ) == as_tuples(finalized_df)


def test_copies_published_table_to_another_data_source(
    spark, sample_dir, output_dir, tmp_path
):
    published_df = run(spark, "skills", sample_dir, output_dir)
    run(
        spark,
        "copy",
        output_dir,
        "digital_skills",
        "orc",
        "--options",
        f"path={tmp_path}/copy",
    )
    assert as_tuples(spark.read.orc(f"{tmp_path}/copy")) == as_tuples(published_df)


def test_every_job_and_query_is_documented():
    root = Path(__file__).parents[1]
    readme, query_docs = (
        (root / name).read_text(encoding="utf-8")
        for name in ("README.md", "docs/queries.md")
    )
    assert [job for job in cli.JOB_REGISTRY if f"`{job}`" not in readme] == []
    assert [query for query in all_queries() if f"`{query}`" not in query_docs] == []
