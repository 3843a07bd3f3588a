"""Parsing of spreadsheet ranges into rows of category, type and quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, when

from civic_metrics.sources.endpoints import SKILLS_SHEET
from civic_metrics.sources.json_pages import explode_page_records


def extract_quantities(pages: DataFrame) -> DataFrame:
    """Return rows whose third cell is an unsigned integer, which excludes headers, notes and incomplete rows."""
    category, kind, quantity = (get("record", index) for index in range(3))
    return (
        explode_page_records(pages, SKILLS_SHEET)
        .select(
            "page_id",
            (col("position") + 1).alias("row_no"),
            category.alias("categoria"),
            kind.alias("tipologia"),
            when(quantity.rlike(r"^\d+\z"), quantity.try_cast("long")).alias(
                "quantita"
            ),
        )
        .dropna(subset="quantita")
    )
