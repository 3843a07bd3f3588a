"""Data quality rules for the input tables."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    explode,
    lit,
    struct,
    to_json,
    when,
)

from civic_metrics.functions.dates import LAST_WEEK, day_first_date, parse_year_week
from civic_metrics.functions.numbers import or_zero
from civic_metrics.functions.text import ends_in_uuid, is_blank
from civic_metrics.plans.cards.rollout import DATE_COLUMNS
from civic_metrics.plans.catalogue.software import release_day
from civic_metrics.plans.identity.sample import CODE_LISTS
from civic_metrics.plans.identity.weekly import PROVIDERS, UNLISTED_PROVIDERS


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def build_expectations() -> dict[str, dict[str, Column]]:
    """Return the predicates that valid rows must satisfy, keyed by table and rule name. A null result is a failure."""
    _, week = parse_year_week("num_settimana")
    return {
        "issuance_weekly": {
            "total_mismatch": or_zero("total")
            == sum(map(or_zero, PROVIDERS + UNLISTED_PROVIDERS))
        },
        "issuance_details": {
            "bad_week": week <= LAST_WEEK,
            "unknown_code": _all(
                col(name).isin(*codes) for name, codes in CODE_LISTS.items()
            ),
        },
        "card_rollout": {
            "no_region": ~is_blank("regione"),
            "bad_date": _all(
                is_blank(name) | day_first_date(name).isNotNull()
                for name in DATE_COLUMNS
            ),
        },
        "subscribers": {"no_uuid": ends_in_uuid("address")},
        "software_catalogue": {
            "bad_release_date": release_day().isNotNull(),
            "empty_vitality": ~array_size("vitality_data_chart").eqNullSafe(0),
        },
    }


def find_failing_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per input row and failed `rule`, with the input row serialised as JSON in `record`."""
    failed_rules = array(
        *[when(~predicate.eqNullSafe(True), name) for name, predicate in rules.items()]
    )
    failures = df.withColumn("rule", explode(failed_rules)).where(
        col("rule").isNotNull()
    )
    return failures.select("rule", to_json(struct(*df.columns)).alias("record"))


def count_checked_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the number of rows checked by each `rule`."""
    count_df = df.agg(count("*").alias("checked"))
    return count_df.select(explode(lit(list(rules))).alias("rule"), "checked")
