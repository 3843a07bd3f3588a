"""Jobs that validate the input and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from civic_metrics.execution import cached
from civic_metrics.operators.joins import union_all
from civic_metrics.operators.metrics import align_metrics
from civic_metrics.operators.rejects import REJECTED, rejects
from civic_metrics.plans.quality.rules import (
    build_expectations,
    find_failing_rows,
    count_checked_rows,
)
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.endpoints import ALL_ENDPOINTS
from civic_metrics.sources.json_pages import (
    MALFORMED,
    retry_info_for_statuses,
    parse_pages,
)
from civic_metrics.sources.tables import read_table


def report_input_quality(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish checked and failed row counts per rule, and copy failing rows to quarantine with the rule name."""
    output = OutputFolder(spark, output_dir)
    checks = [
        (name, read_table(spark, input_dir, name), rules)
        for name, rules in build_expectations().items()
    ]
    failures = union_all(
        find_failing_rows(df, rules).withColumn("table", lit(name))
        for name, df, rules in checks
    )
    failed_counts = (
        output.set_aside("input_rows", failures)
        .read()
        .groupBy("rule")
        .agg(count("*").alias("failed"))
    )
    checked_counts = union_all(count_checked_rows(df, rules) for _, df, rules in checks)
    return output.publish(
        "input_quality", align_metrics("rule", [checked_counts, failed_counts])
    )


def audit_api_pages(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Publish the status and record count of every landed page, and quarantine malformed pages for retry."""
    output = OutputFolder(spark, output_dir)
    parsed = parse_pages(
        read_table(spark, input_dir, "api_pages"), *ALL_ENDPOINTS, keep_undeclared=True
    )
    audit_df = parsed.select(
        "page_id",
        "endpoint",
        "status",
        "records",
        retry_info_for_statuses(MALFORMED).alias(REJECTED),
    )
    with cached(audit_df):
        output.set_aside("api_pages", rejects(audit_df))
        return output.publish("api_page_audit", audit_df.drop(REJECTED))
