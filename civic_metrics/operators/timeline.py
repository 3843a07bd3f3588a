"""Time series operators.

Window functions run on data already aggregated to one row per period, so window size depends on the
length of the history, not the data volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    lag,
    max_by,
    months_between,
    trunc,
    when,
)

from civic_metrics.functions.numbers import total


def add_running_totals(
    periods_df: DataFrame,
    order_col: str,
    totals: Mapping[str, str],
    series_cols: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums to a table with one row per series and period. `totals` maps output to input columns."""
    cumulative_window = (
        Window.partitionBy(*series_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return periods_df.withColumns(
        {name: F.sum(column).over(cumulative_window) for name, column in totals.items()}
    )


def add_snapshot_to_latest_day(
    daily_df: DataFrame, output_col: str, snapshot: Column
) -> DataFrame:
    """Add `output_col`, set to `snapshot` on the table's latest day (however old) and 0 on all other days.

    A snapshot taken today falls on an incomplete day, so it is attributed to the last complete day.
    """
    is_latest = col("day") == F.max("day").over(Window.partitionBy())
    return daily_df.withColumn(output_col, when(is_latest, snapshot).otherwise(0))


def count_first_and_last_seen(events_df: DataFrame, entity_col: str) -> DataFrame:
    """Count the entities `first_seen` and `last_seen` on each `day` with events. `entity_col` must be non-null."""
    # A single scan yields both each entity's date range and the list of days, which must appear even with zero counts.
    date_ranges_df = (
        events_df.select(entity_col, "day", col("day").alias("_seen"))
        .groupingSets([[entity_col], ["day"]], entity_col, "day")
        .agg(
            F.min("_seen").alias("first"),
            F.max("_seen").alias("last"),
            grouping("day").alias("entities"),
        )
    )
    boundaries_df = date_ranges_df.unpivot("entities", ["first", "last"], "end", "day")
    return boundaries_df.groupBy("day").agg(
        total("entities", where=col("end") == "first").alias("first_seen"),
        total("entities", where=col("end") == "last").alias("last_seen"),
    )


def build_retention_cohorts(events_df: DataFrame, entity_col: str) -> DataFrame:
    """Group entities into cohorts by the month of their first `day` and compute monthly active counts and retention."""
    monthly_active_df = events_df.select(
        entity_col, trunc("day", "month").alias("month")
    ).distinct()
    cohorts_df = monthly_active_df.withColumn(
        "cohort", F.min("month").over(Window.partitionBy(entity_col))
    )
    months_since = months_between("month", "cohort").cast("int").alias("months_since")
    return (
        cohorts_df.groupBy("cohort", months_since)
        .agg(count("*").alias("active"))
        # Every entity is active in its first month, so the maximum count is the cohort size.
        .withColumn("cohort_size", F.max("active").over(Window.partitionBy("cohort")))
        .withColumn("retention", col("active") / col("cohort_size"))
    )


def diff_daily_snapshots(
    snapshots_df: DataFrame, series_col: str, member_col: str
) -> DataFrame:
    """Compare each `day`'s full membership snapshot with the previous snapshot in the same series.

    Returns counts of rows (`listed`), distinct `members`, and members who `joined` and `departed`; the last two
    are null for the first snapshot. Avoids a self-join by using `lag` to find the day each member
    previously appeared.
    """
    member_days_df = snapshots_df.groupBy(series_col, member_col, "day").agg(
        count("*").alias("listed")
    )
    last_seen_day = lag("day").over(
        Window.partitionBy(series_col, member_col).orderBy("day")
    )
    transitions_df = (
        member_days_df.withColumn(
            "came_from", when(col(member_col).isNotNull(), last_seen_day)
        )
        .groupBy(series_col, "day", "came_from")
        .agg(F.sum("listed").alias("listed"), count(member_col).alias("known"))
    )
    daily_counts_df = transitions_df.groupBy(series_col, "day").agg(
        F.sum("listed").alias("listed"),
        F.sum("known").alias("members"),
        F.max("came_from").alias("latest_origin"),
        max_by("known", "came_from").alias("from_latest_origin"),
    )
    series_window = Window.partitionBy(series_col).orderBy("day")
    previous_day = lag("day").over(series_window)
    retained_count = when(
        col("latest_origin") == previous_day, col("from_latest_origin")
    ).when(previous_day.isNotNull(), 0)
    return daily_counts_df.select(
        series_col,
        "day",
        "listed",
        "members",
        (col("members") - retained_count).alias("joined"),
        (lag("members").over(series_window) - retained_count).alias("departed"),
    )
