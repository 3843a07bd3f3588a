"""Code-hosting jobs for full, time-bounded and incremental daily metrics, and related history tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_metrics.functions.dates import is_in_time_range
from civic_metrics.operators.ordering import keep_first
from civic_metrics.operators.sketches import build_daily_sketches
from civic_metrics.plans.code_hosting import activity
from civic_metrics.plans.code_hosting.contributors import get_authored_commits
from civic_metrics.sinks.files import write_metrics_csv
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sinks.tables import StoredTable
from civic_metrics.sources.metric_datasets import read_metrics_csv
from civic_metrics.sources.tables import read_table
from civic_metrics.storage import releasing_scratch

DAILY_TABLE = "code_hosting_daily"


def validate_run_mode(since: datetime | None, resume: bool) -> None:
    """Raise `ValueError` if both `since` and `resume` are set."""
    if since and resume:
        raise ValueError(
            "A run either starts at a given instant or resumes the history, not both."
        )


def publish_code_hosting_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_day: date,
    since: datetime | None = None,
    resume: bool = False,
) -> DataFrame:
    """Publish daily counts of members, repositories, forks, contributors, commits and pull requests.

    A full run overwrites the history. With `resume`, only newly completed days are appended. With `since`,
    the CSV covers records created from that timestamp onward, and the history is unchanged.
    """
    validate_run_mode(since, resume)
    output = OutputFolder(spark, output_dir)
    records = read_table(spark, input_dir, "code_activity")
    if resume:
        history = output.table(DAILY_TABLE, activity.DAILY_SCHEMA)
        append_completed_days(records, history, run_day)
        daily_metrics = history.read()
    elif since:
        metrics_since = activity.compute_daily_metrics(
            records, run_day, activity.created_since(since)
        )
        daily_metrics = output.publish(f"{DAILY_TABLE}_since", metrics_since)
    else:
        daily_metrics = output.publish(
            DAILY_TABLE, activity.compute_daily_metrics(records, run_day)
        )
    write_metrics_csv(daily_metrics, output.csv_path(DAILY_TABLE), ["day"])
    return daily_metrics


def append_completed_days(
    records: DataFrame, history: StoredTable, run_day: date, may_start: bool = False
) -> None:
    """Append metrics for days after the last stored day, as of `run_day`. Existing days are never updated.

    An empty history usually means a wrong path rather than a first run, so it raises unless `may_start` is set.
    """
    last_day = history.read().agg(F.max("day")).first()[0] if history.exists() else None
    if last_day is None and not may_start:
        raise ValueError(
            f"There is no history to resume at {history.path}; make a full run first."
        )
    fetched_records = records.where(
        is_in_time_range("fetched_at", None, run_day + timedelta(days=1))
    )
    history.append(
        activity.compute_daily_metrics(
            fetched_records,
            run_day,
            activity.created_after_day(last_day) if last_day else None,
        )
    )


@releasing_scratch
def adopt_csv_history(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Import a CSV-only daily code-hosting history so that incremental runs can resume from it.

    Duplicate days are resolved by keeping the first row.
    """
    history = OutputFolder(spark, output_dir).table(DAILY_TABLE)
    if history.exists():
        raise FileExistsError(f"There already is a history at {history.path}.")
    csv_rows = read_metrics_csv(
        spark, input_dir, f"{activity.DAILY_SCHEMA}, seq BIGINT"
    )
    return history.replace(
        keep_first(csv_rows.dropna(subset="day"), ["day"], "seq").drop("seq")
    )


def merge_commit_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_day: date,
    last_run_day: date | None = None,
    fetched_before: date | None = None,
) -> DataFrame:
    """Upsert daily counts into the stored commit history, including late-arriving commits.

    With `last_run_day`, only days affected since that run are recomputed. Only new or changed rows are
    written. `fetched_before` replays the run as of an earlier day. Returns the full history.
    """
    history = OutputFolder(spark, output_dir).keyed_table(
        "commit_history", activity.COMMIT_HISTORY_SCHEMA, ["day"]
    )
    if last_run_day and not history.exists():
        raise ValueError(
            f"There is no history to correct at {history.path}; make a full run first."
        )
    records = read_table(spark, input_dir, "code_activity").where(
        is_in_time_range("fetched_at", None, fetched_before)
    )
    recomputed = activity.commit_history(records, run_day, last_run_day)
    history.upsert(recomputed.join(history.read(), recomputed.columns, "left_anti"))
    return history.read()


def publish_contributor_sketches(
    spark: SparkSession, input_dir: str, output_dir: str, run_day: date
) -> DataFrame:
    """Publish compact daily sketches that can be merged to estimate distinct contributors for any period."""
    commits = get_authored_commits(
        read_table(spark, input_dir, "code_activity"), run_day
    )
    return OutputFolder(spark, output_dir).publish(
        "contributor_sketches", build_daily_sketches(commits, "author_name")
    )
