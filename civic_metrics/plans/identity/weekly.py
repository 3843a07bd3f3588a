"""Official weekly issuance counts, delivered in wide format with one column per identity provider."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, try_divide

from civic_metrics.functions import exact_column
from civic_metrics.functions.dates import LAST_WEEK, week_start
from civic_metrics.functions.numbers import growth_percent, total
from civic_metrics.operators.timeline import add_running_totals

# Two series are delivered: all identity holders, and holders aged 18.
OVERALL = "overall"
SERIES = (OVERALL, "eighteen")

# Providers shown on the dashboards, numbered by 1-based position. Unlisted providers only count toward the total.
PROVIDERS = tuple(f"idp_{number}" for number in range(1, 10))
UNLISTED_PROVIDERS = ("idp_10",)

BASE_YEAR = 2016


def filter_overall_series(weekly_df: DataFrame) -> DataFrame:
    """Filter to the overall series, which covers all identity holders."""
    return weekly_df.where(col("series") == OVERALL)


def unpivot_providers(
    weekly_df: DataFrame, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Unpivot the provider columns and add `week_start`. No rows are merged or dropped, so totals are preserved."""
    dated_df = weekly_df.withColumn("week_start", week_start("year", "week"))
    provider_cols = [exact_column(name) for name in providers]
    id_cols = [name for name in ("seq", "series") if name in weekly_df.columns]
    long_df = dated_df.unpivot(
        [*id_cols, "year", "week", "week_start"], provider_cols, "provider", "issued"
    )
    return long_df.select(*id_cols, "provider", "year", "week", "issued", "week_start")


def compute_yearly_shares(long_df: DataFrame) -> DataFrame:
    """Aggregate `unpivot_providers` output into each provider's `lines`, `issued` and `share` per series and year."""
    grouped = long_df.dropna(subset="year").groupBy("series", "year", "provider")
    totals_df = grouped.agg(count("*").alias("lines"), total("issued").alias("issued"))
    return totals_df.withColumn(
        "share",
        try_divide(
            "issued", F.sum("issued").over(Window.partitionBy("series", "year"))
        ),
    )


def growth(weekly_df: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Return one row with total issuance, base-year issuance and growth as a whole percentage (`crescita`)."""
    totals_df = filter_overall_series(weekly_df).agg(
        total("total").alias("total_issued"),
        total("total", where=col("year") == base_year).alias("base_issued"),
    )
    return totals_df.withColumn(
        "crescita", growth_percent("total_issued", "base_issued")
    )


def _sum_by_provider(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `issued` per key and provider. Aggregating before unpivoting limits the shuffle to one row per key."""
    wide_df = df.groupBy(*keys).agg(*[total(name).alias(name) for name in PROVIDERS])
    return wide_df.unpivot(list(keys), list(PROVIDERS), "provider", "issued")


def compute_official_counts(weekly_df: DataFrame) -> DataFrame:
    """Sum the overall series into `issued` per valid `year`, `week` and `provider` number."""
    valid_df = filter_overall_series(weekly_df).where(
        col("year").isNotNull() & col("week").between(0, LAST_WEEK)
    )
    provider_number = array_position(lit(list(PROVIDERS)), col("provider")).cast("int")
    return _sum_by_provider(valid_df, ["year", "week"]).withColumn(
        "provider", provider_number
    )


def compute_provider_trend(weekly_df: DataFrame) -> DataFrame:
    """Compute issuance, its running total and its share of the weekly total per series, week and provider."""
    dated_df = weekly_df.withColumn("week_start", week_start("year", "week")).dropna(
        subset="week_start"
    )
    counts_df = _sum_by_provider(dated_df, ["series", "week_start"])
    week_total = F.sum("issued").over(Window.partitionBy("series", "week_start"))
    shares_df = counts_df.withColumn("week_share", try_divide("issued", week_total))
    trend_df = add_running_totals(
        shares_df, "week_start", {"cumulative_issued": "issued"}, ["series", "provider"]
    )
    return trend_df.select(
        "series", "week_start", "provider", "issued", "cumulative_issued", "week_share"
    )
