"""Web traffic metrics, computed from the analytics service's daily reports or from raw hits."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    get,
    inline,
    lag,
    length,
    lit,
    max_by,
    struct,
    transform,
    try_element_at,
    when,
)

from civic_metrics.functions.arrays import array_sum
from civic_metrics.functions.dates import iso_day
from civic_metrics.functions.numbers import (
    exactly_rounded_percentage,
    or_zero,
    percentage,
    total,
    whole_number_or_zero,
)
from civic_metrics.operators.columns import compute_once
from civic_metrics.operators.sessions import aggregate_activity_buckets
from civic_metrics.operators.sketches import (
    build_daily_sketches,
    estimate_rolling_distinct,
)
from civic_metrics.operators.timeline import add_running_totals
from civic_metrics.plans.campaign.newsletter import LAUNCH_DAY
from civic_metrics.sources.endpoints import (
    TRAFFIC_ENDPOINTS,
    TRAFFIC_COUNTRIES,
    TRAFFIC_TOTALS,
)
from civic_metrics.sources.json_pages import parse_pages

CAMPAIGN_SITE_PREFIX = "campaign"

# First reporting date by site name prefix. The longest matching prefix applies.
SITE_START_DATES = {CAMPAIGN_SITE_PREFIX: LAUNCH_DAY, "": date(2017, 1, 1)}

# The columns of a totals report, in order, and the home country as spelled in the country report.
TOTALS_COLUMNS = ("unique_visits", "new_users", "sessions", "page_views")
HOME_COUNTRY = "Italy"

# Inactivity timeout: a longer gap between hits ends a visitor's session.
SESSION_GAP = timedelta(minutes=30)

ROLLING_WINDOW_DAYS = {"visitors_1d": 1, "visitors_7d": 7, "visitors_28d": 28}


def _site_start_date(start_dates: Mapping[str, date]) -> Column:
    prefixes = sorted(start_dates, key=len, reverse=True)
    return coalesce(
        *[
            when(col("site").startswith(prefix), lit(start_dates[prefix]))
            for prefix in prefixes
        ]
    )


def _parse_reports(
    pages: DataFrame, run_day: date, start_dates: Mapping[str, date]
) -> DataFrame:
    """Parse reports with their `site` and `day`. `day` is null outside the range [site start date, `run_day`)."""
    raw_day = coalesce(TRAFFIC_TOTALS.body["day"], TRAFFIC_COUNTRIES.body["day"])
    parsed_df = parse_pages(pages, *TRAFFIC_ENDPOINTS).withColumnRenamed(
        "parent", "site"
    )
    dated_df = compute_once(
        parsed_df, day=when(length(raw_day) == 10, iso_day(raw_day))
    )
    day = col("day")
    return dated_df.withColumn(
        "day", when((day >= _site_start_date(start_dates)) & (day < run_day), day)
    )


def compute_reported_traffic(
    pages: DataFrame, run_day: date, start_dates: Mapping[str, date] = SITE_START_DATES
) -> DataFrame:
    """Compute visits, sessions, page views and foreign and domestic visitor shares per site and completed day.

    If a report was fetched more than once, the latest page is used. Metrics of a missing report default to zero.
    """
    last_row = try_element_at(TRAFFIC_TOTALS.records, lit(-1))
    metrics_by_endpoint = {
        TRAFFIC_TOTALS: {
            name: whole_number_or_zero(get(last_row, i))
            for i, name in enumerate(TOTALS_COLUMNS)
        },
        TRAFFIC_COUNTRIES: {
            "home_users": _country_users(HOME_COUNTRY),
            "all_users": _country_users(),
        },
    }
    latest_metrics = [
        or_zero(
            max_by(metric, when(col("endpoint") == endpoint.name, col("page_id")))
        ).alias(name)
        for endpoint, metrics in metrics_by_endpoint.items()
        for name, metric in metrics.items()
    ]
    home_users = col("home_users")
    all_users = col("all_users")
    return (
        _parse_reports(pages, run_day, start_dates)
        .dropna(subset="day")
        .groupBy("site", "day")
        .agg(*latest_metrics)
        .select(
            "site",
            "day",
            *TOTALS_COLUMNS,
            or_zero(
                exactly_rounded_percentage(all_users - home_users, all_users)
            ).alias("ext_visits"),
            or_zero(exactly_rounded_percentage(home_users, all_users)).alias(
                "local_visits"
            ),
        )
    )


def _country_users(country: str | None = None) -> Column:
    """Sum a country report's users for one country or for all. Rows without exactly two cells are ignored."""

    def get_user_count(row: Column) -> Column:
        matches_country = get(row, 0) == country if country else lit(True)
        return when(
            (array_size(row) == 2) & matches_country, whole_number_or_zero(get(row, 1))
        )

    return array_sum(transform(TRAFFIC_COUNTRIES.records, get_user_count))


def find_report_gaps(
    pages: DataFrame, run_day: date, start_dates: Mapping[str, date] = SITE_START_DATES
) -> DataFrame:
    """Find the date ranges to backfill per site and `endpoint`: completed days with no parseable report."""
    partition_keys = ["site", "endpoint"]
    # Append the run day to both series of a site as a sentinel, to also detect trailing gaps and empty series.
    sentinels = [
        struct(lit(endpoint.name).alias("endpoint"), lit(run_day).alias("day"))
        for endpoint in TRAFFIC_ENDPOINTS
    ]
    with_sentinels = inline(array(struct("endpoint", "day"), *sentinels))
    days_df = (
        _parse_reports(pages, run_day, start_dates)
        .select("site", with_sentinels)
        .dropna()
        .distinct()
    )

    expected_day = date_add(
        lag("day").over(Window.partitionBy(*partition_keys).orderBy("day")), 1
    )
    first_missing = coalesce(expected_day, _site_start_date(start_dates))
    return days_df.select(
        *partition_keys,
        first_missing.alias("first_missing"),
        date_sub("day", 1).alias("last_missing"),
        datediff("day", first_missing).alias("days"),
    ).where(col("days") > 0)


def compute_signup_conversion(
    daily_signups: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Compute daily sign-up conversion across all campaign sites. `visitors` is null on days without a report."""
    campaign_traffic = traffic.where(col("site").startswith(CAMPAIGN_SITE_PREFIX))
    daily_visitors = campaign_traffic.groupBy("day").agg(
        F.sum("unique_visits").alias("visitors")
    )
    joined_df = daily_signups.join(daily_visitors, "day", "full").select(
        "day", or_zero("total_subscriber").alias("signups"), "visitors"
    )
    conversion_df = joined_df.withColumn(
        "signups_per_100_visitors", percentage("signups", "visitors")
    )
    return add_running_totals(conversion_df, "day", {"cumulative_signups": "signups"})


def hits(events: DataFrame) -> DataFrame:
    """Return the events with a non-null timestamp and user ID."""
    return events.where(col("ts").isNotNull() & col("user_id").isNotNull())


def page_view_count() -> Column:
    """Return an aggregate expression that counts page views."""
    return count_if(col("event_type") == "view")


def compute_traffic_from_hits(
    events: DataFrame, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count visitors, new visitors, sessions and page views per day. Sessions are attributed to their start date."""
    buckets_df = aggregate_activity_buckets(
        hits(events), "user_id", "ts", session_gap, page_views=page_view_count()
    )
    # The activity buckets are already partitioned by visitor, so this aggregation needs no shuffle.
    visits_df = buckets_df.groupBy("user_id", "day").agg(
        count_if("is_debut").alias("new_users"),
        count_if("starts_session").alias("sessions"),
        F.sum("page_views").alias("page_views"),
    )
    sum_exprs = [
        total(name).alias(name) for name in ("new_users", "sessions", "page_views")
    ]
    return visits_df.groupBy("day").agg(count("*").alias("unique_visits"), *sum_exprs)


def estimate_rolling_visitors(events: DataFrame) -> DataFrame:
    """Count hits and estimate distinct visitors over rolling 1, 7 and 28-day windows, for each day with hits."""
    sketches = build_daily_sketches(
        hits(events).withColumn("day", col("ts").cast("date")), "user_id"
    )
    return estimate_rolling_distinct(sketches, ROLLING_WINDOW_DAYS).withColumnRenamed(
        "events", "hits"
    )
