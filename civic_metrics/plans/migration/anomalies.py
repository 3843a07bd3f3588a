"""Anomalies found in a municipality's personal records before migration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, try_divide, when

from civic_metrics.functions.numbers import whole_number
from civic_metrics.operators.ordering import keep_last, top_n_per_group
from civic_metrics.sources.xml_rows import cell, with_cells

ANOMALY_FEEDS = ("anomalies", "tax_anomalies")


def parse_anomaly_records(feeds_df: DataFrame) -> DataFrame:
    """Parse the well-formed records of both anomaly feeds. Empty counts become 0 and unparseable counts null."""

    def parse_count(name: str) -> Column:
        return when(cell(name) == "", 0).otherwise(whole_number(cell(name)))

    parsed_df = with_cells(feeds_df.where(col("feed").isin(*ANOMALY_FEEDS)))
    return parsed_df.where(col("cells").isNotNull()).select(
        "seq",
        "feed",
        cell("CODICEISTAT").alias("codice_istat"),
        cell("DENOMINAZIONE").alias("nome"),
        cell("REGIONE").alias("regione"),
        parse_count("NUMEROANOMALIE").alias("numero_anomalie"),
        parse_count("NUMEROABITANTIISTAT").alias("numero_abitanti"),
        parse_count("NUMEROSCHEDESOGGETTOINVIATE").alias("schede_inviate"),
    )


def find_highest_fault_rates(anomalies_df: DataFrame, size: int = 10) -> DataFrame:
    """Return the top `size` municipalities per feed and region, ranked by their latest anomalies per record sent."""
    valid_df = anomalies_df.where(col("codice_istat") != "").drop("numero_abitanti")
    latest_df = keep_last(valid_df, ["feed", "codice_istat"], "seq")
    rates_df = latest_df.withColumn(
        "anomaly_rate", try_divide("numero_anomalie", "schede_inviate")
    )
    order_by = [desc("anomaly_rate"), asc("codice_istat")]
    return top_n_per_group(
        rates_df.dropna(subset="anomaly_rate"), ["feed", "regione"], order_by, size
    ).select(
        "feed",
        "regione",
        "place",
        "codice_istat",
        "nome",
        "numero_anomalie",
        "schede_inviate",
        "anomaly_rate",
    )
