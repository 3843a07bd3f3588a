"""Migration progress and punctuality metrics per software vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    max_by,
    min_by,
    when,
)

from civic_metrics.functions.numbers import median_of_counts, percentage, total


def compute_vendor_progress(state: DataFrame) -> DataFrame:
    """Aggregate each vendor's municipalities and population by migration stage, as counts and percentages.

    Each municipality is counted only in its most advanced stage, using the population reported at that stage.
    """
    is_migrated = col("in_subentro")
    is_in_trial = col("in_presubentro") & ~is_migrated
    is_inactive = ~is_migrated & ~is_in_trial
    municipalities = {
        "inattivi": count_if(is_inactive),
        "in_presubentro": count_if(is_in_trial),
        "subentrati": count_if(is_migrated),
    }
    population = {
        "inattiva": total("stima_abitanti", where=is_inactive),
        "in_presubentro": total("abitanti_presubentro", where=is_in_trial),
        "subentrata": total("abitanti_subentro", where=is_migrated),
    }
    percentages = [
        percentage(amount, sum(stage_totals.values())).alias(
            f"percentuale_{measure}_{stage}"
        )
        for measure, stage_totals in (
            ("comuni", municipalities),
            ("popolazione", population),
        )
        for stage, amount in stage_totals.items()
    ]
    return state.groupBy(col("fornitore").alias("nome")).agg(
        count("*").alias("totale_comuni"),
        municipalities["subentrati"].alias("comuni_subentrati"),
        municipalities["in_presubentro"].alias("comuni_in_presubentro"),
        sum(population.values()).alias("totale_popolazione"),
        population["subentrata"].alias("popolazione_subentrata"),
        population["in_presubentro"].alias("popolazione_in_presubentro"),
        *percentages,
    )


def compute_vendor_punctuality(state: DataFrame) -> DataFrame:
    """Summarise early, on-time and late migrations per vendor, measuring delay from the end of the planned window."""
    delay = datediff("data_subentro", "stima_ultima_data_subentro")
    is_late = delay > 0
    is_early = ~is_late & (col("data_subentro") < col("stima_prima_data_subentro"))
    with_dates = state.dropna(
        subset=[
            "data_subentro",
            "stima_prima_data_subentro",
            "stima_ultima_data_subentro",
        ]
    )
    by_delay = with_dates.groupBy("fornitore", delay.alias("delay")).agg(
        count("*").alias("comuni"),
        count_if(is_early).alias("early"),
        count_if(~is_early & ~is_late).alias("in_window"),
        count_if(is_late).alias("late"),
        total("abitanti_subentro", where=is_late).alias("abitanti_late"),
    )
    return by_delay.groupBy("fornitore").agg(
        *[F.sum(name).alias(name) for name in ("comuni", "early", "in_window", "late")],
        median_of_counts("delay", "comuni").alias("median_delay_days"),
        F.max("delay").alias("max_delay_days"),
        F.sum("abitanti_late").alias("abitanti_late"),
    )


def summarise_plan_revisions(plan_records: DataFrame) -> DataFrame:
    """Compare the original and latest deadlines in the output of `parse_plan_records`, grouped by current vendor.

    This exposes vendors that look punctual against the latest plan only because they keep postponing.
    """
    deadline = col("stima_ultima_data_subentro")
    deadline_seq = when(deadline.isNotNull(), col("seq"))
    municipalities = plan_records.groupBy("codice_istat").agg(
        max_by("fornitore", "seq").alias("fornitore"),
        datediff(max_by(deadline, deadline_seq), min_by(deadline, deadline_seq)).alias(
            "shift"
        ),
    )
    shift_days = col("shift")
    return municipalities.groupBy("fornitore").agg(
        count(shift_days).alias("comuni_planned"),
        count_if(shift_days > 0).alias("postponed"),
        count_if(shift_days < 0).alias("brought_forward"),
        avg(when(shift_days > 0, shift_days)).alias("mean_days_postponed"),
    )
