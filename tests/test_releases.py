"""Test jobs that publish multiple tables atomically. All names in the input files are synthetic."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from civic_metrics.defaults import RUN_DAY
from civic_metrics.plans.catalogue.jobs import publish_registry_delivery
from civic_metrics.plans.dashboards.jobs import (
    publish_dashboard_release,
    read_inputs,
    publish_dashboards,
)
from civic_metrics.plans.identity.jobs import (
    audit_weekly_issuance,
    publish_weekly_issuance,
)
from civic_metrics.plans.identity.sample import compute_breakdowns
from civic_metrics.query_index import all_queries
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.statements import load_statement
from tests.support.crashes import crash_at
from tests.support.tables import (
    as_tuples,
    assert_same_rows,
    run_sql,
    list_scratch_names,
    write_files,
    write_tables,
)

HEADER = "\N{BYTE ORDER MARK}cod_amm\tdes_amm\tComune\tProvincia\tRegione\ttipologia\n"


def get_published_files(output: OutputFolder) -> dict[str, list[str]]:
    return {
        name: sorted(table.read().inputFiles())
        for name, table in output.published_tables().items()
    }


def test_release_matches_queries_and_survives_interrupted_publish(
    spark, sample_dir, empty_dir, output_dir
):
    output = OutputFolder(spark, output_dir)
    control_totals = publish_dashboard_release(
        spark, sample_dir, output_dir, RUN_DAY
    ).collect()
    official_total = lit(output.read("identity_growth").first().total_issued)
    expected_dfs = {
        "card_coverage_job": all_queries()["card_regional_coverage"](spark, sample_dir),
        "onboarding_daily_job": all_queries()["onboarding_daily_job"](
            spark, sample_dir
        ),
        "identity_issuance_job": compute_breakdowns(
            output.read("identity_details_decoded"), official_total
        ),
    }
    assert len(control_totals) == 17
    for name, row_count, total in control_totals:
        df = output.read(name)
        assert_same_rows(
            df,
            (
                expected_dfs[name]
                if name in expected_dfs
                else run_sql(sample_dir, load_statement(name))
            ),
        )
        count_columns = [
            column
            for column, dtype in df.drop("seq", "page_id").dtypes
            if dtype == "bigint"
        ]
        rows = df.collect()
        assert (row_count, total) == (
            len(rows),
            sum(row[column] or 0 for row in rows for column in count_columns),
        )

    files_before = get_published_files(output)
    with crash_at("commit", "card_national_coverage", after=True):
        publish_dashboards(read_inputs(spark, empty_dir), output, RUN_DAY)
    assert get_published_files(output) == files_before
    assert {
        row.total
        for row in publish_dashboard_release(
            spark, empty_dir, output_dir, RUN_DAY
        ).collect()
    } == {0}
    assert output.read("identity_details_decoded").collect() == []


def test_registry_is_reloaded_even_if_size_and_mtime_are_unchanged(
    spark, tmp_path, output_dir
):
    entry = {
        "seq": 1,
        "slug": "kit",
        "publiccode": {"it": {"riuso": {"codice_ipa": "C_1"}}},
    }
    catalogue = write_tables(tmp_path, software_catalogue=[entry])
    output = OutputFolder(spark, output_dir)

    def publish_registry(*lines: str) -> list:
        path = Path(
            write_files(tmp_path, {"registry.tsv": HEADER + "\n".join(lines)}),
            "registry.tsv",
        )
        os.utime(path, (10**9, 10**9))
        return as_tuples(
            publish_registry_delivery(spark, str(path), output_dir, catalogue).where(
                "num_pas > 0"
            )
        )

    lazio = 'c_1\t"Vela\t\tRM\tLazio'
    umbria = "C_1\tVela\t\tPG\tUmbria\tComuni"
    scratch = list_scratch_names(spark)
    assert publish_registry(lazio, umbria, "c_2") == [("Umbria", 1, 1)]
    assert publish_registry("c_2", umbria, lazio) == [("Lazio", 1, 1)]
    with crash_at("commit", "catalogue_regions"):
        publish_registry("c_2")
    expected_registry = [
        ("c_1", '"Vela', "", "RM", "Lazio", None, 2),
        ("c_2", *[None] * 5, 1),
    ]
    assert (
        as_tuples(output.read("administrations").drop("last_seq")) == expected_registry
    )
    assert publish_registry() == output.read("administrations").collect() == []
    assert list_scratch_names(spark) == scratch


def test_providers_are_matched_by_their_exact_headers(spark, tmp_path, output_dir):
    def write_inputs(**files: str) -> str:
        return write_files(
            tmp_path,
            {
                f"issuance_{name.replace('_', '.tsv/')}": text
                for name, text in files.items()
            },
        )

    mixed_case_tsv = "Alfa\tyear\tweek\tALFA\tBeta\ttotal\n999\t2020\t1\t5\t\t7\n"
    providers = ["ALFA", "Beta"]
    landing_dir = write_inputs(overall_1=mixed_case_tsv, eighteen_1=mixed_case_tsv)
    shares = publish_weekly_issuance(spark, landing_dir, output_dir, providers)
    assert as_tuples(shares.select("provider", "issued").distinct()) == [
        ("ALFA", 5),
        ("Beta", 0),
    ]

    write_inputs(
        overall_2="total\tBETA\tweek\tyear\tALFA\n1\t3\t2\t2020\t-1\n",
        eighteen_1="year\tweek\ttotal\tNew\n",
    )
    with pytest.raises(ValueError, match="no column '(Beta|ALFA)'"):
        publish_weekly_issuance(spark, landing_dir, output_dir, providers)
    expected_audit = [
        ("eighteen", "ALFA", "absent", None, None, 0, 0),
        ("eighteen", "Beta", "absent", None, None, 0, 0),
        ("eighteen", "New", "ignored", None, 0, 0, 0),
        ("overall", "ALFA", "loaded", None, 4, 2, 4),
        ("overall", "Alfa", "ignored", "ALFA", 999, 0, 0),
        ("overall", "BETA", "ignored", "Beta", 3, 0, 0),
        ("overall", "Beta", "loaded", None, 0, 1, 0),
    ]
    assert_same_rows(
        audit_weekly_issuance(spark, landing_dir, output_dir, providers), expected_audit
    )
    with pytest.raises(ValueError, match="no column 'week'"):
        audit_weekly_issuance(
            spark, write_inputs(eighteen_1="year\ttotal\n"), output_dir, providers
        )
    assert_same_rows(
        OutputFolder(spark, output_dir).read("provider_header_audit"), expected_audit
    )
