"""Merged migration state per municipality, and the forecasts and audit findings derived from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    translate,
    try_divide,
    when,
)

from civic_metrics.functions.dates import is_overdue
from civic_metrics.functions.numbers import or_zero, total
from civic_metrics.operators.joins import merge_entity_sources
from civic_metrics.operators.timeline import add_running_totals
from civic_metrics.plans.migration.records import MIGRATED, PLAN, TRIAL

PLACE = ("nome", "provincia", "regione")

# Default vendor for municipalities missing from the plan, and message templates for audit findings.
UNKNOWN_VENDOR = "Fornitore non pervenuto"
MUNICIPALITY_LABEL = "%s, %s, %s (codice istat: %s)"
NO_VENDOR_MESSAGE = "Comune senza fornitore: %s"
LAST_DATE_MESSAGE = "Superata ultima data stimata per subentro (%s): %s"
PREFERRED_DATE_MESSAGE = "Superata data preferita stimata per subentro (%s): %s"


def build_municipality_state(reports: DataFrame) -> DataFrame:
    """Merge the output of `union_reports` into one row per municipality.

    Name and location come from the first record, with the feeds taking precedence over the plan. All other
    fields come from the latest record of their source, so corrections take effect.
    """
    plan_fields = [
        "lat",
        "lon",
        "fornitore",
        *[name for name in reports.columns if name.startswith("stima_")],
    ]
    merged = merge_entity_sources(
        reports,
        key="codice_istat",
        source="feed",
        shared=PLACE,
        fields={
            MIGRATED: {
                "data_subentro": "stage_date",
                "residents": "abitanti",
                "abroad": "abitanti_aire",
            },
            TRIAL: {"data_presubentro": "stage_date", "trial_residents": "abitanti"},
            PLAN: {name: name for name in plan_fields},
        },
    )
    return merged.select(
        "codice_istat",
        *PLACE,
        "lat",
        "lon",
        coalesce("fornitore", lit(UNKNOWN_VENDOR)).alias("fornitore"),
        col(f"in_{MIGRATED}").alias("in_subentro"),
        "data_subentro",
        or_zero("residents").alias("abitanti_subentro"),
        or_zero("abroad").alias("abitanti_subentro_aire"),
        col(f"in_{TRIAL}").alias("in_presubentro"),
        "data_presubentro",
        or_zero("trial_residents").alias("abitanti_presubentro"),
        "stima_prima_data_subentro",
        "stima_ultima_data_subentro",
        "stima_data_subentro_preferita",
        or_zero("stima_abitanti").alias("stima_abitanti"),
    )


def planned_date() -> Column:
    """Return the preferred migration date, falling back to the last day of the planned window."""
    return coalesce("stima_data_subentro_preferita", "stima_ultima_data_subentro")


def known_population() -> Column:
    """Return the population reported at migration, falling back to the trial count and then the estimate."""
    return (
        when(col("in_subentro"), col("abitanti_subentro"))
        .when(col("abitanti_presubentro") > 0, col("abitanti_presubentro"))
        .otherwise(col("stima_abitanti"))
    )


def _add_migration_day(state: DataFrame) -> DataFrame:
    """Add the actual or planned migration date as `day`, dropping unmigrated municipalities with no deadline."""
    is_migrated = col("in_subentro")
    day = when(is_migrated, col("data_subentro")).otherwise(planned_date())
    return state.where(
        is_migrated | col("stima_ultima_data_subentro").isNotNull()
    ).withColumn("day", day)


def build_forecast_points(state: DataFrame) -> DataFrame:
    """Return each municipality's actual or planned migration date and population for the rollout forecast."""
    return _add_migration_day(state).select(
        "codice_istat",
        *PLACE,
        col("day").alias("data_subentro"),
        known_population().alias("abitanti_subentro"),
    )


def compute_progress_curve(state: DataFrame) -> DataFrame:
    """Aggregate migrated and planned municipalities and their population by day, with national running totals."""
    points = _add_migration_day(state).dropna(subset="day")
    daily = points.groupBy("day").agg(
        count_if("in_subentro").alias("comuni_migrated"),
        count_if(~col("in_subentro")).alias("comuni_planned"),
        total(known_population()).alias("abitanti"),
        count("*").alias("comuni"),
    )
    curve = add_running_totals(
        daily, "day", {"cumulative_comuni": "comuni", "cumulative_abitanti": "abitanti"}
    )
    share = try_divide(
        "cumulative_abitanti", F.sum("abitanti").over(Window.partitionBy())
    )
    return curve.withColumn("cumulative_share", share).drop("comuni")


def audit(state: DataFrame, as_of: datetime) -> DataFrame:
    """Flag missing vendors and overdue migrations, returning one row per municipality and finding."""
    label = format_string(MUNICIPALITY_LABEL, *PLACE, "codice_istat")

    def flag_overdue(date_col: str, template: str) -> Column:
        date_str = translate(col(date_col).cast("string"), "-", "/")
        return when(
            ~col("in_subentro") & is_overdue(date_col, as_of),
            format_string(template, date_str, label),
        )

    findings = {
        "no_vendor": when(
            col("fornitore") == UNKNOWN_VENDOR, format_string(NO_VENDOR_MESSAGE, label)
        ),
        "last_date_overdue": flag_overdue(
            "stima_ultima_data_subentro", LAST_DATE_MESSAGE
        ),
        "preferred_date_overdue": flag_overdue(
            "stima_data_subentro_preferita", PREFERRED_DATE_MESSAGE
        ),
    }
    unpivoted = state.withColumns(findings).unpivot(
        "codice_istat", list(findings), "finding", "message"
    )
    return unpivoted.dropna(subset="message")
