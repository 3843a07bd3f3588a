"""Nightly release that atomically replaces the identity, card, skills, newsletter and community tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from civic_metrics.execution import run_concurrently
from civic_metrics.functions import exact_column
from civic_metrics.functions.numbers import or_zero
from civic_metrics.operators.joins import union_all
from civic_metrics.plans.campaign.newsletter import count_daily_signups
from civic_metrics.plans.cards.coverage import (
    compute_national_coverage,
    compute_regional_coverage,
)
from civic_metrics.plans.cards.rollout import clean_municipalities
from civic_metrics.plans.catalogue import onboarding, software
from civic_metrics.plans.code_hosting import activity
from civic_metrics.plans.community import chat, forum
from civic_metrics.plans.identity.sample import compute_breakdowns, decode_details
from civic_metrics.plans.identity.weekly import unpivot_providers, growth
from civic_metrics.plans.skills.sheet import extract_quantities
from civic_metrics.sinks.output import OutputFolder, Release
from civic_metrics.sources.tables import read_table

Inputs = Mapping[str, DataFrame]

INPUT_TABLES = (
    "admin_registry",
    "api_pages",
    "card_rollout",
    "code_activity",
    "issuance_details",
    "issuance_weekly",
    "onboarding_files",
    "software_catalogue",
    "subscribers",
)

# These integer columns are row positions rather than measures, so control totals exclude them.
POSITION_COLUMNS = ("seq", "page_id")


def publish_dashboard_release(
    spark: SparkSession, input_dir: str, output_dir: str, run_day: date
) -> DataFrame:
    """Publish the identity, card, skills, newsletter and community tables as one atomic release.

    Readers see the previous release until all seventeen new tables are written, so dashboards never mix data from
    two runs and an interrupted run needs no cleanup. Returns the control totals for each table.
    """
    output = OutputFolder(spark, output_dir)
    return compute_control_totals(
        output, publish_dashboards(read_inputs(spark, input_dir), output, run_day)
    )


def read_inputs(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Read the raw input tables for a release."""
    return {name: read_table(spark, input_dir, name) for name in INPUT_TABLES}


def publish_dashboards(
    inputs: Inputs, output: OutputFolder, run_day: date
) -> list[str]:
    """Build all subject areas concurrently, publish their tables atomically, and return the table names."""
    with output.release() as release:
        run_concurrently(
            output.spark,
            {
                name: partial(builder, release, inputs, run_day)
                for name, builder in SUBJECT_BUILDERS.items()
            },
        )
    return release.table_names


def compute_control_totals(
    output: OutputFolder, table_names: Iterable[str]
) -> DataFrame:
    """Return `table_name`, `row_count` and `total` (the sum of all count columns) per table, from one snapshot."""
    tables = output.published_tables()

    def summarise(name: str) -> DataFrame:
        df = tables[name].read()
        count_cols = [
            column
            for column, dtype in df.dtypes
            if dtype == "bigint" and column not in POSITION_COLUMNS
        ]
        total = sum(
            (
                or_zero(F.sum(exact_column(column).cast("decimal(20, 0)")))
                for column in count_cols
            ),
            lit(0),
        )
        agg_exprs = [count("*").alias("row_count"), total.cast("double").alias("total")]
        return df.agg(lit(name).alias("table_name"), *agg_exprs)

    return union_all(
        run_concurrently(
            output.spark, {name: partial(summarise, name) for name in table_names}
        ).values()
    )


def _add_identity(release: Release, inputs: Inputs, run_day: date) -> None:
    tables = {
        "identity_weekly_by_provider": unpivot_providers(inputs["issuance_weekly"]),
        "identity_growth": growth(inputs["issuance_weekly"]),
        "identity_details_decoded": decode_details(inputs["issuance_details"]),
    }
    staged_tables = release.add_all(tables)
    official_total = staged_tables["identity_growth"].select("total_issued").scalar()
    release.add(
        "identity_issuance_job",
        compute_breakdowns(staged_tables["identity_details_decoded"], official_total),
    )


def _add_cards(release: Release, inputs: Inputs, run_day: date) -> None:
    municipalities = release.add(
        "card_municipalities_clean", clean_municipalities(inputs["card_rollout"])
    )
    regions = release.add(
        "card_coverage_job", compute_regional_coverage(municipalities)
    )
    release.add("card_national_coverage", compute_national_coverage(regions))


def _add_skills(release: Release, inputs: Inputs, run_day: date) -> None:
    release.add("skills_sheet_job", extract_quantities(inputs["api_pages"]))


def _add_newsletter(release: Release, inputs: Inputs, run_day: date) -> None:
    release.add("newsletter_daily_job", count_daily_signups(inputs["subscribers"]))


def _add_code_hosting(release: Release, inputs: Inputs, run_day: date) -> None:
    release.add(
        "code_hosting_daily_job",
        activity.compute_daily_metrics(inputs["code_activity"], run_day),
    )


def _add_chat(release: Release, inputs: Inputs, run_day: date) -> None:
    with release.output.sifting(
        "chat_pages", chat.count_channel_records(inputs["api_pages"], run_day)
    ) as counts_df:
        release.add("chat_daily_job", chat.daily_metrics(counts_df, run_day))


def _add_forum(release: Release, inputs: Inputs, run_day: date) -> None:
    with release.output.sifting(
        "forum_pages", forum.compute_daily_counts(inputs["api_pages"])
    ) as daily_df:
        release.add("forum_daily_job", daily_df)


def _add_onboarding(release: Release, inputs: Inputs, run_day: date) -> None:
    counts_df = onboarding.count_registrations(
        onboarding.registrations(inputs["onboarding_files"])
    )
    with release.output.sifting("onboarding_files", counts_df) as valid_df:
        release.add(
            "onboarding_daily_job",
            onboarding.count_daily_registrations(
                valid_df, inputs["software_catalogue"]
            ),
        )


def _add_catalogue(release: Release, inputs: Inputs, run_day: date) -> None:
    tables = software.build_dashboard_tables(
        inputs["software_catalogue"], inputs["admin_registry"]
    )
    release.add_all({f"{name}_job": df for name, df in tables.items()})


# Each builder adds its tables to a release. Tables are named after the queries that return the same rows.
SUBJECT_BUILDERS: dict[str, Callable[[Release, Inputs, date], None]] = {
    "identity": _add_identity,
    "cards": _add_cards,
    "code_hosting": _add_code_hosting,
    "chat": _add_chat,
    "forum": _add_forum,
    "onboarding": _add_onboarding,
    "catalogue": _add_catalogue,
    "newsletter": _add_newsletter,
    "skills": _add_skills,
}
