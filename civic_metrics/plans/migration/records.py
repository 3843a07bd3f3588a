"""Parse the two stage feeds and the migration plan into typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, when

from civic_metrics.functions.dates import day_first_date, italian_date
from civic_metrics.functions.numbers import decimal_number, whole_number_or_zero
from civic_metrics.functions.text import is_blank, or_empty
from civic_metrics.operators.columns import convert_columns
from civic_metrics.operators.joins import union_all
from civic_metrics.operators.rejects import REJECTED, filter_accepted, rejects
from civic_metrics.sources.xml_rows import cell, with_cells

MIGRATED = "migrated"
TRIAL = "trial"
PLAN = "plan"
MALFORMED, NO_CODE = "malformed", "no_code"


def parse_stage_records(
    feeds_df: DataFrame, stages: tuple[str, ...] = (MIGRATED, TRIAL)
) -> DataFrame:
    """Parse the given feeds, which use different cell names, into a common schema.

    Records that are malformed or have no ISTAT code are marked as `rejected`.
    """
    is_migrated = col("feed") == MIGRATED
    reject_reason = when(col("cells").isNull(), MALFORMED).when(
        cell("CODICEISTAT") == "", NO_CODE
    )
    raw_df = with_cells(feeds_df.where(col("feed").isin(*stages))).select(
        "seq",
        "feed",
        cell("CODICEISTAT").alias("codice_istat"),
        cell("DENOMINAZIONE").alias("nome"),
        cell("PROVINCIA").alias("provincia"),
        cell("REGIONE").alias("regione"),
        when(is_migrated, cell("DATA_SUBENTRO"))
        .otherwise(cell("DATASUBENTRO"))
        .alias("stage_date"),
        when(is_migrated, cell("NUMERO_ABITANTI"))
        .otherwise(cell("NUMEROABITANTI"))
        .alias("abitanti"),
        cell("NUMERO_SOGGETTI_AIRE").alias("abitanti_aire"),
        when(
            reject_reason.isNotNull(),
            _build_reject_struct(col("feed"), reject_reason, col("row_xml")),
        ).alias(REJECTED),
    )
    return convert_columns(
        raw_df,
        {
            "stage_date": italian_date,
            "abitanti": whole_number_or_zero,
            "abitanti_aire": whole_number_or_zero,
        },
    )


def parse_plan_records(plan_df: DataFrame) -> DataFrame:
    """Parse plan rows that have an ISTAT code. Text is not trimmed; unparseable values become null, or 0 for counts."""
    return plan_df.where(col("codice_istat") != "").select(
        "seq",
        "codice_istat",
        or_empty("nome_comune").alias("nome"),
        or_empty("provincia").alias("provincia"),
        or_empty("regione").alias("regione"),
        decimal_number("lat").alias("lat"),
        decimal_number("lon").alias("lon"),
        or_empty("fornitore").alias("fornitore"),
        day_first_date("prima_data_subentro").alias("stima_prima_data_subentro"),
        day_first_date("ultima_data_subentro").alias("stima_ultima_data_subentro"),
        day_first_date("data_subentro_preferita").alias(
            "stima_data_subentro_preferita"
        ),
        whole_number_or_zero("popolazione").alias("stima_abitanti"),
    )


def union_reports(records_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Parse the raw plan as the feed 'plan' and union it with the accepted rows from `parse_stage_records`."""
    return union_all(
        [
            filter_accepted(records_df),
            parse_plan_records(plan_df).withColumn("feed", lit(PLAN)),
        ]
    )


def union_rejects(records_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return the raw records that `union_reports` excludes, with the reject reason in `problem`."""
    missing_code_reject = _build_reject_struct(
        lit(PLAN), lit(NO_CODE), to_json(struct(*plan_df.columns))
    ).alias(REJECTED)
    return rejects(records_df).unionByName(
        rejects(plan_df.where(is_blank("codice_istat")).select(missing_code_reject))
    )


def _build_reject_struct(feed: Column, reject_reason: Column, record: Column) -> Column:
    return struct(
        feed.alias("feed"),
        "seq",
        reject_reason.alias("problem"),
        record.alias("record"),
    )
