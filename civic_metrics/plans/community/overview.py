"""Cross-platform community metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    greatest,
    lag,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from civic_metrics.functions.numbers import total
from civic_metrics.operators.joins import create_values_df, union_all
from civic_metrics.operators.rejects import filter_accepted
from civic_metrics.operators.timeline import diff_daily_snapshots, add_running_totals
from civic_metrics.plans.catalogue import onboarding, software
from civic_metrics.plans.code_hosting.activity import compute_daily_counts
from civic_metrics.plans.community import chat, forum
from civic_metrics.sources.endpoints import CHAT_MEMBERS
from civic_metrics.sources.json_pages import explode_page_records

FIRST_MONTH = date(2017, 1, 1)

MEMBERSHIP_SCHEMA = "platform STRING, day DATE, listed BIGINT, members BIGINT, joined BIGINT, departed BIGINT"


def compute_membership_changes(activity: DataFrame, pages: DataFrame) -> DataFrame:
    """Count members per platform and snapshot day, and how many joined or left since the previous snapshot."""
    day = col("fetched_at").cast("date").alias("day")
    code_members = activity.where(col("kind") == "member").select(
        lit("code").alias("platform"),
        day,
        col("record_id").cast("string").alias("member"),
    )
    chat_members = explode_page_records(pages, CHAT_MEMBERS).select(
        lit("chat").alias("platform"), day, col("record.id").alias("member")
    )
    return diff_daily_snapshots(
        code_members.unionByName(chat_members), "platform", "member"
    )


def daily_activity(
    activity: DataFrame,
    pages: DataFrame,
    onboarding_files: DataFrame,
    catalogue: DataFrame,
    run_day: date,
) -> list[DataFrame]:
    """Return each platform's key daily metrics, using the same definitions as its daily job."""

    def select_metrics(df: DataFrame, **metrics: str) -> DataFrame:
        return df.dropna(subset="day").select(
            "day", *[col(source).alias(alias) for alias, source in metrics.items()]
        )

    chat_daily = chat.daily_metrics(
        filter_accepted(chat.count_channel_records(pages, run_day)), run_day
    )
    return [
        select_metrics(
            compute_daily_counts(activity, run_day),
            commits="num_commits",
            pull_requests="num_pr",
        ),
        select_metrics(forum.posts(pages).groupBy("day").count(), posts="count"),
        select_metrics(chat_daily, messages="num_messages"),
        select_metrics(
            filter_accepted(onboarding.registrations(onboarding_files))
            .groupBy("day")
            .count(),
            registrations="count",
        ),
        select_metrics(
            software.release_metrics(catalogue).by("day"), releases="num_softwares"
        ),
    ]


def build_monthly_overview(
    daily_tables: Sequence[DataFrame], run_day: date, first_month: date = FIRST_MONTH
) -> DataFrame:
    """Roll up daily tables to one row per metric and completed month, filling missing months with zero.

    `running_total` includes activity before `first_month`. `yearly_change` is the fractional year-over-year
    change, or null if the same month a year earlier is before `first_month` or has a value of 0.
    """
    start_month = lit(first_month)
    end_month = add_months(lit(run_day.replace(day=1)), -1)
    # Group all earlier days into one baseline month, which seeds the running total and is then dropped.
    baseline_month = add_months(start_month, -1)
    months = sequence(
        baseline_month, greatest(end_month, baseline_month), expr("INTERVAL 1 MONTH")
    )
    date_spine = create_values_df(daily_tables[0].sparkSession, "day", months)

    daily_metrics = union_all([*daily_tables, date_spine])
    metric_cols = [name for name in daily_metrics.columns if name != "day"]
    monthly_metrics = (
        daily_metrics.groupBy(
            greatest(trunc("day", "month"), baseline_month).alias("month")
        )
        .agg(*[total(name).alias(name) for name in metric_cols])
        .unpivot("month", metric_cols, "metric", "amount")
    )
    in_range_amount = when(col("month") >= start_month, col("amount"))
    prior_year_amount = lag(in_range_amount, 12).over(
        Window.partitionBy("metric").orderBy("month")
    )
    return (
        add_running_totals(
            monthly_metrics, "month", {"running_total": "amount"}, ["metric"]
        )
        .withColumn(
            "yearly_change",
            try_divide(col("amount") - prior_year_amount, prior_year_amount),
        )
        .where(col("month").between(start_month, end_month))
        .select("metric", "month", "amount", "running_total", "yearly_change")
    )
