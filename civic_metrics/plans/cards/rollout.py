"""Transforms for the rollout file: normally one row per municipality, with planned and actual installation dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, try_divide, when

from civic_metrics.functions.dates import day_first_date
from civic_metrics.functions.numbers import median_of_counts, or_zero, total
from civic_metrics.functions.text import is_blank
from civic_metrics.operators.columns import convert_columns

# The status of a municipality whose stations are installed, and the sentinel for dates that are not yet set.
INSTALLED = "Installato"
UNSET_DATE = date(1900, 1, 1)

DATE_COLUMNS = (
    "installazione_prevista_dal",
    "installazione_prevista_al",
    "data_prima_installazione",
    "data_ultima_installazione",
    "data_prima_attivazione",
    "data_prima_emissione",
)
ACTIVITY_COLUMNS = (
    "minuti_per_emissione",
    "carte_in_spedizione",
    "carte_emesse_3_mesi",
    "carte_emesse",
    "smart_card_attivate",
    "cittadini_registrati",
    "percentuale_emesse_3_mesi",
)


def is_installed() -> Column:
    """Return whether the municipality can issue cards."""
    return col("stato_comune") == INSTALLED


def clean_municipalities(rollout: DataFrame) -> DataFrame:
    """Parse dates and fill missing values. Unparseable dates and unknown populations remain null."""

    def parse_date_or_default(raw_date: Column) -> Column:
        return when(is_blank(raw_date), lit(UNSET_DATE)).otherwise(
            day_first_date(raw_date)
        )

    converters = dict.fromkeys(DATE_COLUMNS, parse_date_or_default) | dict.fromkeys(
        ACTIVITY_COLUMNS, or_zero
    )
    return convert_columns(rollout, converters)


def compute_installation_delays(rollout: DataFrame, run_day: date) -> DataFrame:
    """Compute delays against the deadline and the median days from installation to first card, per region."""
    dates_df = rollout.where(col("regione").isNotNull()).select(
        "regione",
        day_first_date("installazione_prevista_al").alias("deadline"),
        day_first_date("data_prima_installazione").alias("installed"),
        day_first_date("data_prima_emissione").alias("first_card"),
    )
    days_late = datediff("installed", "deadline")
    counts_by_wait = dates_df.groupBy(
        "regione", datediff("first_card", "installed").alias("wait")
    ).agg(
        count("*").alias("municipalities"),
        count("deadline").alias("scheduled"),
        count_if(days_late <= 0).alias("on_time"),
        count_if(days_late > 0).alias("late"),
        count_if(col("installed").isNull() & (col("deadline") < run_day)).alias(
            "overdue"
        ),
        total(days_late, where=days_late > 0).alias("days_late"),
    )
    return counts_by_wait.groupBy("regione").agg(
        *[
            F.sum(name).alias(name)
            for name in ("scheduled", "on_time", "late", "overdue")
        ],
        try_divide(F.sum("days_late"), F.sum("late")).alias("mean_days_late"),
        median_of_counts("wait", "municipalities").alias("median_days_to_first_card"),
    )
