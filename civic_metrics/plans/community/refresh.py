"""Jobs that refresh the community datasets nightly and load CSV datasets as typed tables."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from civic_metrics.execution import run_concurrently
from civic_metrics.operators.column_types import describe_columns, infer_column_types
from civic_metrics.operators.joins import union_all
from civic_metrics.plans.catalogue import jobs as catalogue
from civic_metrics.plans.code_hosting.jobs import (
    publish_code_hosting_daily,
    validate_run_mode,
)
from civic_metrics.plans.community.jobs import publish_chat_daily, publish_forum_daily
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.delimited import read_string_columns
from civic_metrics.sources.metric_datasets import describe_dataset, find_datasets
from civic_metrics.storage import releasing_scratch


def refresh_community(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_day: date,
    only: str | None = None,
    since: datetime | None = None,
    resume: bool = False,
) -> DataFrame:
    """Refresh all eight community datasets, or the one named by `only`, as sorted CSV and published tables.

    `since` and `resume` apply to code hosting. Datasets are refreshed concurrently, and a failure in one
    does not block the others. Returns a summary of each dataset, read back from its CSV output.
    """
    validate_run_mode(since, resume)
    jobs = {
        "code_hosting_daily": partial(
            publish_code_hosting_daily, run_day=run_day, since=since, resume=resume
        ),
        "chat_daily": partial(publish_chat_daily, run_day=run_day),
        "forum_daily": publish_forum_daily,
        "onboarding_daily": catalogue.publish_onboarding_daily,
        "catalogue_daily": catalogue.publish_catalogue_daily,
        "catalogue_regions": catalogue.publish_catalogue_regions,
        "catalogue_categories": catalogue.publish_catalogue_categories,
        "catalogue_audiences": catalogue.publish_catalogue_audiences,
    }
    if only is not None and only not in jobs:
        raise ValueError(f"There is no dataset {only!r}; choose one of {sorted(jobs)}.")

    def refresh_dataset(name: str) -> DataFrame:
        jobs[name](spark, input_dir, output_dir)
        summary_df = describe_dataset(
            spark, OutputFolder(spark, output_dir).csv_path(name)
        )
        return summary_df.select(lit(name).alias("dataset"), "*")

    names = [only] if only else jobs
    return union_all(
        run_concurrently(
            spark, {name: partial(refresh_dataset, name) for name in names}
        ).values()
    )


@releasing_scratch
def load_metric_folder(
    spark: SparkSession, input_dir: str, output_dir: str, prefix: str
) -> DataFrame:
    """Publish every CSV dataset in a directory as the table `<prefix><lower-cased name>`, with inferred types.

    Returns one row per published column, with its data type, value count and sum.
    """
    datasets = find_datasets(spark, input_dir)
    if not datasets:
        raise FileNotFoundError(f"There is no CSV dataset in {input_dir}.")

    with OutputFolder(spark, output_dir).release() as release:

        def load_dataset(name: str) -> DataFrame:
            table_df = release.add(
                prefix + name,
                infer_column_types(read_string_columns(spark, datasets[name])),
            )
            return describe_columns(table_df).select(
                lit(prefix + name).alias("table_name"), "*"
            )

        return union_all(
            run_concurrently(
                spark, {name: partial(load_dataset, name) for name in datasets}
            ).values()
        )
