"""Newsletter sign-ups. Each is stored as `<email address>.<uuid>`, so the same address can appear multiple times."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, replace

from civic_metrics.functions.dates import iso_day_or_default
from civic_metrics.functions.text import split_uuid_suffix
from civic_metrics.operators.columns import flatten_struct
from civic_metrics.operators.metrics import MetricSource
from civic_metrics.operators.ordering import keep_first

# Campaign launch date, used as the default when a sign-up has no timestamp.
LAUNCH_DAY = date(2021, 11, 15)

# Metric names mapped to the sign-up form's values for a subscriber's role and the type of organisation they represent.
ROLES = {
    "group_by_pa_employee": "dipendente-administration",
    "group_by_pa_executive": "dirigente-administration",
    "group_by_pa_it_executive": "dirigente-it-administration",
    "group_by_pa_other": "other",
}
AUDIENCES = {
    "group_by_representative_pa": "public-administration",
    "group_by_representative_supplier": "fornitore-it",
    "group_by_representative_other": "other",
}


def signups(subscribers_df: DataFrame) -> DataFrame:
    """Return flattened active sign-ups, with `uuid` split from the address and line feeds removed from the message."""
    address, uuid = split_uuid_suffix("address")
    active_df = subscribers_df.where("subscribed").select(
        address.alias("address"), uuid.alias("uuid"), "seq", "vars"
    )
    return flatten_struct(active_df).withColumn(
        "vars_message", replace("vars_message", lit("\n"))
    )


def signup_day() -> Column:
    """Return the date of a `signups` row in the subscriber's time zone, or null if the timestamp cannot be parsed."""
    return iso_day_or_default("vars_timestamp", LAUNCH_DAY)


def deduplicate_subscribers(subscribers_df: DataFrame) -> DataFrame:
    """Return the first sign-up per email address, with the address's sign-up count in `signups`."""
    return keep_first(signups(subscribers_df), ["address"], "seq", signups=count("*"))


def count_daily_signups(subscribers_df: DataFrame) -> DataFrame:
    """Count new email addresses per day by role and audience. Unrecognised answers count only toward the total."""
    responses_df = signups(subscribers_df).select(
        "address",
        "seq",
        signup_day().alias("day"),
        "vars_ente_select",
        "vars_representative",
    )
    metrics = {"total_subscriber": count("*")}
    for response_col, choices in (
        ("vars_ente_select", ROLES),
        ("vars_representative", AUDIENCES),
    ):
        metrics |= {
            name: count_if(col(response_col) == choice)
            for name, choice in choices.items()
        }
    return MetricSource(
        keep_first(responses_df, ["address"], "seq"), "day", metrics
    ).by("day")
