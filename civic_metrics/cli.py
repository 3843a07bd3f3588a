"""Command-line interface with one subcommand per job, plus utilities for working with the results."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from civic_metrics.functions.dates import as_utc
from civic_metrics.ingest.jobs import (
    ingest_landed_files,
    load_landed_pages,
    load_xml_documents,
)
from civic_metrics.plans.campaign import jobs as campaign
from civic_metrics.plans.cards import jobs as cards
from civic_metrics.plans.catalogue import jobs as catalogue
from civic_metrics.plans.code_hosting import jobs as code_hosting
from civic_metrics.plans.community import jobs as community
from civic_metrics.plans.community.refresh import load_metric_folder, refresh_community
from civic_metrics.plans.dashboards.jobs import publish_dashboard_release
from civic_metrics.plans.identity import jobs as identity
from civic_metrics.plans.migration import jobs as migration
from civic_metrics.plans.quality import jobs as quality
from civic_metrics.plans.skills import jobs as skills
from civic_metrics.query_index import all_queries
from civic_metrics.session import get_session
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.streaming.code_hosting import (
    stream_activity_counts,
    stream_contributor_counts,
)
from civic_metrics.streaming.forum import stream_engagement
from civic_metrics.streaming.migration import stream_stages
from civic_metrics.streaming.newsletter import stream_signups
from civic_metrics.streaming.onboarding import stream_registrations
from civic_metrics.streaming.web_sessions import stream_sessions

# Every job takes a SparkSession and input and output directories. Any remaining parameters become CLI options.
JOB_REGISTRY: dict[str, Callable[..., DataFrame]] = {
    "ingest": ingest_landed_files,
    "load-pages": load_landed_pages,
    "load-xml": load_xml_documents,
    "input-quality": quality.report_input_quality,
    "page-audit": quality.audit_api_pages,
    "release": publish_dashboard_release,
    "identity": identity.publish_identity_issuance,
    "identity-weekly": identity.publish_weekly_issuance,
    "identity-audit": identity.audit_weekly_issuance,
    "cards": cards.publish_card_coverage,
    "migration": migration.publish_migration_status,
    "migration-export": migration.export_migration_state,
    "migration-plan": migration.deliver_migration_plan,
    "coordinate-cache": migration.refresh_coordinate_cache,
    "community": refresh_community,
    "load-datasets": load_metric_folder,
    "adopt-history": code_hosting.adopt_csv_history,
    "commit-history": code_hosting.merge_commit_history,
    "contributor-sketches": code_hosting.publish_contributor_sketches,
    "forum-posts": community.merge_forum_posts,
    "membership": community.record_membership,
    "registry": catalogue.publish_administrations,
    "registry-delivery": catalogue.publish_registry_delivery,
    "registry-history": catalogue.publish_administration_history,
    "catalogue": catalogue.publish_catalogue_delivery,
    "flat-catalogue": catalogue.publish_flat_catalogue,
    "newsletter": campaign.publish_newsletter_daily,
    "web-traffic": campaign.publish_web_traffic,
    "skills": skills.publish_skills_sheet,
    "stream-activity": stream_activity_counts,
    "stream-contributors": stream_contributor_counts,
    "stream-sessions": stream_sessions,
    "stream-signups": stream_signups,
    "stream-forum": stream_engagement,
    "stream-migration": stream_stages,
    "stream-onboarding": stream_registrations,
}


def _parse_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text.replace("Z", "+00:00")))


class _KeyValueAction(argparse.Action):
    """Collect repeated `NAME=VALUE` arguments into a dict, converting each value with `const`."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        try:
            name, value = values.split("=", 1)
            setattr(
                namespace,
                self.dest,
                {**getattr(namespace, self.dest, {}), name: self.const(value)},
            )
        except ValueError:
            parser.error(f"{option_string} expects {self.metavar}, not {values!r}")


def _option_specs() -> dict[str, dict[str, Any]]:
    now = as_utc(datetime.now(timezone.utc))
    date_spec = {"type": date.fromisoformat, "metavar": "DAY"}
    timestamp_spec = {"type": _parse_timestamp, "metavar": "TIME"}
    return {
        "run_day": {
            **date_spec,
            "default": now.date(),
            "help": "the first day that is not finished (default: today, UTC)",
        },
        "run_time": {
            **timestamp_spec,
            "default": now,
            "help": "the time to audit against (default: now)",
        },
        "since": {
            **timestamp_spec,
            "help": "count code-hosting records from this ISO 8601 time on",
        },
        "resume": {
            "action": "store_true",
            "help": "add only newly finished days to the code-hosting history",
        },
        "replace": {
            "action": "store_true",
            "help": "make the tables hold only what the landing folder holds now",
        },
        "load_run": {
            "type": int,
            "required": True,
            "metavar": "N",
            "help": "the number that marks this run's pages",
        },
        "dry_run": {
            "action": "store_true",
            "help": "export the tables as JSON, without look-ups or publishing",
        },
        "providers": {
            "nargs": "+",
            "metavar": "HEADER",
            "help": "the columns of the listed identity providers",
        },
        "registry_dir": {
            "required": True,
            "metavar": "FOLDER",
            "help": "the folder of raw tables with the registry",
        },
        "catalogue_dir": {
            "required": True,
            "metavar": "FOLDER",
            "help": "the folder of raw tables with the catalogue",
        },
        "only": {"metavar": "NAME", "help": "handle only this dataset or table"},
        "last_run_day": {
            **date_spec,
            "help": "the run day of the previous run; recounts only what has changed since",
        },
        "fetched_from": {
            **date_spec,
            "help": "read only what was fetched on or after this day",
        },
        "fetched_before": {
            **date_spec,
            "help": "read only what was fetched before this day",
        },
        "headers": {
            "action": _KeyValueAction,
            "const": str,
            "metavar": "COLUMN=HEADER",
            "help": "a column's name in the file",
        },
        "site_starts": {
            "action": _KeyValueAction,
            "const": date.fromisoformat,
            "metavar": "PREFIX=DAY",
            "help": "the first reported day of the sites whose name begins so",
        },
        "prefix": {"required": True, "help": "what the names of the tables begin with"},
        "delimiter": {"help": "what joins the parts of a nested field's name"},
        "complete_until": {
            **timestamp_spec,
            "help": "state that everything up to this time has landed, closing windows",
        },
        "files_per_batch": {
            "type": int,
            "metavar": "N",
            "help": "work through a backlog in micro-batches of N files",
        },
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="civic-metrics", description="Compute public-service indicators on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="print the first N rows of the result",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    option_specs = _option_specs()

    def add_command(name: str, summary: str) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )

    def add_options(subparser: argparse.ArgumentParser, names: Sequence[str]) -> None:
        for name in names:
            subparser.add_argument(f"--{name.replace('_', '-')}", **option_specs[name])

    for name, job in JOB_REGISTRY.items():
        subparser = add_command(name, inspect.getdoc(job).splitlines()[0])
        subparser.set_defaults(run=partial(_call_with_arguments, job))
        subparser.add_argument("input_dir")
        subparser.add_argument("output_dir")
        add_options(subparser, list(inspect.signature(job).parameters)[3:])

    query_parser = add_command(
        "query",
        "Run a ready-made query and, given an output folder, publish it under its name.",
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("input_dir")
    query_parser.add_argument("output_dir", nargs="?", default=None)
    add_options(query_parser, ["run_day", "run_time"])

    sql_parser = add_command(
        "sql", "Run Spark SQL over the tables published in an output folder."
    )
    sql_parser.set_defaults(run=_run_sql)
    sql_parser.add_argument("output_dir")
    sql_parser.add_argument("statement")

    copy_parser = add_command(
        "copy",
        "Copy a published table to any Spark data source, such as a dashboard's database.",
    )
    copy_parser.set_defaults(run=_copy_table)
    for argument in ("output_dir", "table", "format"):
        copy_parser.add_argument(argument)
    copy_parser.add_argument(
        "--mode",
        default="errorifexists",
        help="Spark's save mode (default: %(default)s)",
    )
    copy_parser.add_argument(
        "--options",
        action=_KeyValueAction,
        const=str,
        default={},
        metavar="KEY=VALUE",
        help="a source's option",
    )

    unused_parser = add_command(
        "unused", "List the old table versions that no reader needs any more."
    )
    unused_parser.set_defaults(run=_list_unused_paths)
    unused_parser.add_argument("output_dir")
    return parser


def _call_with_arguments(
    function: Callable[..., DataFrame],
    spark: SparkSession,
    arguments: argparse.Namespace,
) -> DataFrame:
    parameters = inspect.signature(function).parameters
    return function(
        spark,
        **{
            name: value for name, value in vars(arguments).items() if name in parameters
        },
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    result_df = _call_with_arguments(all_queries()[arguments.name], spark, arguments)
    return (
        OutputFolder(spark, arguments.output_dir).publish(arguments.name, result_df)
        if arguments.output_dir
        else result_df
    )


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    OutputFolder(spark, arguments.output_dir).register_views()
    return spark.sql(arguments.statement)


def _copy_table(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    df = OutputFolder(spark, arguments.output_dir).read(arguments.table)
    df.write.format(arguments.format).options(**arguments.options).mode(
        arguments.mode
    ).save()
    return df


def _list_unused_paths(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return spark.createDataFrame(
        OutputFolder(spark, arguments.output_dir).unused_paths(), "STRING"
    ).toDF("path")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command and print the first rows of the result."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = arguments.run(get_session(arguments.master), arguments)
    if arguments.show:
        result_df.show(arguments.show, truncate=False)
