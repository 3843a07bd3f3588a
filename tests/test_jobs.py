"""Test batch job outputs, including idempotent reruns and crash recovery."""

from __future__ import annotations

import csv
import json
from collections import Counter
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from civic_metrics.defaults import RUN_DAY, RUN_TIME
from civic_metrics.plans.campaign.jobs import publish_web_traffic
from civic_metrics.plans.cards.jobs import publish_card_coverage
from civic_metrics.plans.catalogue.jobs import (
    publish_administration_history,
    publish_catalogue_delivery,
    publish_flat_catalogue,
)
from civic_metrics.plans.code_hosting import jobs as code_hosting
from civic_metrics.plans.community import jobs as community
from civic_metrics.plans.community.refresh import load_metric_folder, refresh_community
from civic_metrics.plans.identity.jobs import (
    publish_identity_issuance,
    publish_weekly_issuance,
)
from civic_metrics.plans.migration import jobs as migration
from civic_metrics.plans.migration import queries as migration_queries
from civic_metrics.plans.quality.jobs import audit_api_pages, report_input_quality
from civic_metrics.sinks.files import write_delimited
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources.tables import read_table
from civic_metrics.statements import load_statement
from tests.support import by_hand
from tests.support.crashes import crash_at
from tests.support.tables import (
    as_tuples,
    assert_same_rows,
    read_raw_rows,
    run_sql,
    write_files,
    write_tables,
)

NEW_YEAR = date(2022, 1, 1)


@pytest.fixture
def output(spark, output_dir):
    return OutputFolder(spark, output_dir)


def published(output: OutputFolder) -> dict[str, list[tuple]]:
    return {
        name: as_tuples(table.read())
        for name, table in output.published_tables().items()
    }


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, load_statement(name))


def read_csv_records(csv_dir: str) -> list[list[str]]:
    part_files = sorted(Path(csv_dir).glob("*.csv"))
    return [
        record
        for part in part_files
        for record in list(csv.reader(part.open(newline="", encoding="utf-8")))[1:]
    ]


def test_card_job_publishes_three_tables_atomically(
    spark, awkward_dir, sample_dir, tmp_path, output
):
    def land_and_publish(data_dir: str) -> None:
        write_delimited(
            read_table(spark, data_dir, "card_rollout"),
            f"{tmp_path}/card_rollout.tsv",
            "\t",
        )
        publish_card_coverage(spark, str(tmp_path), output.root)

    land_and_publish(sample_dir)
    tables_before = published(output)
    with crash_at("stage", "card_nation"):
        land_and_publish(awkward_dir)
    assert published(output) == tables_before

    land_and_publish(awkward_dir)
    statements = (
        "card_municipalities_clean",
        "card_national_coverage",
        "card_regional_coverage",
    )
    for rows, statement in zip(published(output).values(), statements, strict=True):
        assert_same_rows(rows, run_reference_sql(awkward_dir, statement))


def test_identity_job_publishes_seven_tables(spark, tmp_path, output):
    def make_weekly_tsv(*records: tuple) -> str:
        header = [
            "total",
            "week",
            "year",
            "First Provider",
            *[f"idp_{number}" for number in range(2, 10)],
        ]
        # Attribute each weekly total entirely to the first provider.
        rows = [(total, week, year, total, *[0] * 8) for total, week, year in records]
        return "\n".join("\t".join(map(str, row)) for row in [header, *rows])

    details = "UID NUM_SETTIMANA FASCIA_ETA SESSO MODALITA_RILASCIO ID_RILASCIATE COMUNE ID_RICHIESTE ID_LAVORAZIONE "
    details += "RICHIESTE_CANCELLATE ID_CANCELLATE TEMPI_MEDI NOTE\n1 2019_01 1 1 3 1 007\n1 2019_01 9  3 3 007\n"
    files = {
        "issuance_overall.tsv": make_weekly_tsv((6, 43, 2016), (4, 1, 2019)),
        "issuance_eighteen.tsv": make_weekly_tsv((99, 1, 2019)),
        "issuance_details.tsv": details.replace(" ", "\t"),
    }
    run_job = partial(
        publish_identity_issuance, spark, write_files(tmp_path, files), output.root
    )
    with pytest.raises(ValueError, match="no column 'idp_1'"):
        run_job()

    expected = [
        ("fascia_eta", 1, "18-24", 1, 2.5),
        ("fascia_eta", 9, "18-24", 3, 7.5),
        ("modalita_rilascio", 3, "Offline", 4, 10.0),
        ("sesso", 1, "Maschile", 1, 10.0),
    ]
    assert_same_rows(run_job(headers={"idp_1": "First Provider"}), expected)
    tables = published(output)
    assert len(tables) == 7 and tables["identity_growth"] == [(10, 6, 66)]
    assert [
        len(tables[f"identity_{name}"])
        for name in ("weekly_overall", "weekly_eighteen", "details")
    ] == [18, 9, 2]
    assert tables["identity_weekly_eighteen"][0][1:] == (
        "eighteen",
        "idp_1",
        2019,
        1,
        99,
        date(2019, 1, 7),
    )
    run_job(headers={"idp_1": "First Provider"})
    assert published(output) == tables


def test_migration_job_matches_query_results_and_is_idempotent(
    spark, awkward_dir, output, caplog
):
    migration.publish_migration_status(spark, awkward_dir, output.root, RUN_TIME)
    tables = published(output)
    query_by_table = {
        "migration_vendors": migration_queries.migration_vendor_progress,
        "migration_forecast": migration_queries.migration_forecast_points,
        "migration_audit": migration_queries.migration_audit,
        "coordinate_cache": migration_queries.coordinate_cache_upsert,
    }
    for name, query in query_by_table.items():
        assert_same_rows(tables[name], query(spark, awkward_dir).drop("outcome"))
    map_rows = tables["migration_map_subentro"] + tables["migration_map_presubentro"]
    assert_same_rows(
        map_rows,
        migration_queries.migration_geolocation(spark, awkward_dir).drop("located_by"),
    )
    assert f"{len(tables['migration_audit'])} findings" in caplog.text

    fields_by_seq = {
        seq: fields for seq, _, fields in by_hand.parse_feed_records(awkward_dir)
    }
    plan_rows = read_raw_rows(awkward_dir, "migration_plan")
    expected_rejects = [
        ("plan", row["seq"], "no_code") for row in plan_rows if not row["codice_istat"]
    ]
    expected_rejects += [
        (
            row["feed"],
            row["seq"],
            "no_code" if row["seq"] in fields_by_seq else "malformed",
        )
        for row in read_raw_rows(awkward_dir, "migration_feeds")
        if row["feed"] in ("migrated", "trial")
        and not fields_by_seq.get(row["seq"], {}).get("CODICEISTAT")
    ]
    assert_same_rows(
        output.quarantine("migration_records").read().drop("record"), expected_rejects
    )
    migration.publish_migration_status(spark, awkward_dir, output.root, RUN_TIME)
    assert published(output) == tables


def test_persisted_coordinate_cache_avoids_repeat_lookups(spark, awkward_dir, output):
    first_run_df = migration.refresh_coordinate_cache(spark, awkward_dir, output.root)
    second_run_df = migration.refresh_coordinate_cache(spark, awkward_dir, output.root)
    assert first_run_df.where(col("outcome") == "inserted").count() > 0
    assert_same_rows(second_run_df, first_run_df.withColumn("outcome", lit("kept")))
    assert output.read(migration.CACHE_TABLE).columns == ["lookup_key", "lat", "lon"]


def test_exports_are_idempotent_and_publish_no_tables(spark, awkward_dir, output):
    for _ in range(2):
        migration.deliver_migration_plan(spark, awkward_dir, output.root)
        migration.publish_migration_status(
            spark, awkward_dir, output.root, RUN_TIME, dry_run=True
        )
        documents_df = migration.export_migration_state(spark, awkward_dir, output.root)
    plan_rows = [
        [str(value or "") for value in row.values()]
        for row in read_raw_rows(awkward_dir, "migration_plan")
    ]
    assert_same_rows(
        read_csv_records(output.export_path("migration_plan.csv")), plan_rows
    )
    assert documents_df.count() == documents_df.distinct().count()
    assert published(output) == {}


def test_resume_requires_history_and_cannot_be_combined_with_since(
    spark, awkward_dir, empty_dir, output
):
    run_job = partial(
        code_hosting.publish_code_hosting_daily,
        spark,
        output_dir=output.root,
        run_day=RUN_DAY,
    )
    with pytest.raises(ValueError, match="no history"):
        run_job(awkward_dir, resume=True)
    run_job(empty_dir)
    with pytest.raises(ValueError, match="no history"):
        run_job(awkward_dir, resume=True)
    with pytest.raises(ValueError, match="not both"):
        run_job(awkward_dir, resume=True, since=datetime(2021, 1, 1))


def test_resumed_runs_are_crash_safe_idempotent_and_append_only(
    spark, sample_dir, output
):
    history = output.table(code_hosting.DAILY_TABLE)
    code_hosting.append_completed_days(
        read_table(spark, sample_dir, "code_activity"), history, date(2022, 5, 1), True
    )
    initial_files = set(history.read().inputFiles())
    for run_day in (date(2022, 6, 1), RUN_DAY):
        resume = partial(
            code_hosting.publish_code_hosting_daily,
            spark,
            sample_dir,
            output.root,
            run_day,
            resume=True,
        )
        with crash_at("commit", code_hosting.DAILY_TABLE):
            resume()
        resume()
        resume()
    expected = run_reference_sql(sample_dir, "code_hosting_incremental_job")
    assert_same_rows(history.read(), expected)
    assert initial_files < set(history.read().inputFiles())
    assert len(read_csv_records(output.csv_path(code_hosting.DAILY_TABLE))) == len(
        expected
    )


def test_runs_resume_from_imported_csv_history(spark, sample_dir, tmp_path, output):
    header = (
        "timestamp,num_members,num_repos,num_forks,num_contribs,num_commits,num_pr\n"
    )
    files = {
        "old.csv": header
        + "2022-06-28T00:00:00Z,9,1,2,3,4,5\n2022-06-28T00:00:00Z,0,1,2,0,0,5\n"
    }
    import_history = partial(
        code_hosting.adopt_csv_history,
        spark,
        write_files(tmp_path / "in", files),
        output.root,
    )
    import_history()
    resumed_df = code_hosting.publish_code_hosting_daily(
        spark, sample_dir, output.root, RUN_DAY, resume=True
    )
    new_rows = [
        row
        for row in run_reference_sql(sample_dir, "code_hosting_daily_job")
        if row["day"] > date(2022, 6, 28)
    ]
    assert_same_rows(resumed_df, [(date(2022, 6, 28), 9, 1, 2, 3, 4, 5), *new_rows])
    with pytest.raises(FileExistsError):
        import_history()


def test_backfill_writes_only_changed_days_and_is_idempotent(spark, sample_dir, output):
    merge = partial(code_hosting.merge_commit_history, spark, sample_dir, output.root)
    with pytest.raises(ValueError, match="no history"):
        merge(RUN_DAY, last_run_day=NEW_YEAR)
    initial_df = merge(NEW_YEAR, fetched_before=NEW_YEAR)
    with crash_at("commit", "commit_history"):
        merge(RUN_DAY, last_run_day=NEW_YEAR)
    assert published(output) == {"commit_history": as_tuples(initial_df)}

    expected = run_reference_sql(sample_dir, "code_hosting_backfill_merge")
    for _ in range(2):
        merged_df = merge(RUN_DAY, last_run_day=NEW_YEAR)
        assert_same_rows(merged_df, [tuple(row.values())[:3] for row in expected])
        written_df = spark.read.parquet(
            *set(merged_df.inputFiles()) - set(initial_df.inputFiles())
        )
        assert written_df.count() == sum(
            row["outcome"] != "unchanged" for row in expected
        )


def test_forum_post_merge_is_order_independent_and_crash_safe(
    spark, awkward_dir, output
):
    merge = partial(community.merge_forum_posts, spark, awkward_dir, output.root)
    later_batch = as_tuples(merge(fetched_from=NEW_YEAR))
    with crash_at("commit", "forum_posts"):
        merge(fetched_before=NEW_YEAR)
    assert published(output) == {"forum_posts": later_batch}
    for date_range in ({"fetched_before": NEW_YEAR}, {"fetched_from": NEW_YEAR}):
        assert_same_rows(
            merge(**date_range), run_reference_sql(awkward_dir, "forum_posts_merge")
        )


def test_membership_history_retains_records_no_longer_in_source(
    spark, sample_dir, tmp_path, output
):
    def read_2021_rows(table: str) -> list[dict]:
        return [
            row
            for row in read_raw_rows(sample_dir, table)
            if row["fetched_at"].year == 2021
        ]

    early_dir = write_tables(
        tmp_path,
        **{table: read_2021_rows(table) for table in ("code_activity", "api_pages")},
    )
    community.record_membership(spark, early_dir, output.root)
    expected = run_reference_sql(sample_dir, "membership_history")
    assert_same_rows(
        community.record_membership(spark, sample_dir, output.root, date(2021, 12, 1)),
        expected,
    )
    assert_same_rows(
        community.record_membership(spark, early_dir, output.root), expected
    )


def test_refresh_writes_eight_sorted_datasets(spark, any_dir, output):
    report = refresh_community(spark, any_dir, output.root, RUN_DAY).collect()
    tables = output.published_tables()
    assert len(report) == 8 and {row.dataset for row in report} == set(tables)
    for row in report:
        df = tables[row.dataset].read()
        keys = sorted(
            f"{key}T00:00:00Z" if isinstance(key, date) else key
            for key, *_ in df.collect()
        )
        assert [
            record[0] for record in read_csv_records(output.csv_path(row.dataset))
        ] == keys
        header = ",".join("timestamp" if name == "day" else name for name in df.columns)
        assert row[1:] == (
            header,
            len(keys),
            min(keys, default=None),
            max(keys, default=None),
        )
    assert_same_rows(refresh_community(spark, any_dir, output.root, RUN_DAY), report)


def test_single_dataset_refresh_quarantines_failed_pages(
    spark, awkward_dir, output, caplog
):
    with pytest.raises(ValueError, match="no dataset"):
        refresh_community(spark, awkward_dir, output.root, RUN_DAY, only="blog")
    refresh_community(spark, awkward_dir, output.root, RUN_DAY, only="forum_daily")
    failed_pages = [
        (page["page_id"],)
        for page in run_reference_sql(awkward_dir, "api_page_audit")
        if page["endpoint"].startswith("forum")
        and page["status"] in ("malformed", "no_list")
    ]
    assert list(output.published_tables()) == ["forum_daily"]
    assert_same_rows(
        output.quarantine("forum_pages").read().select("page_id"), failed_pages
    )
    assert f"Set {len(failed_pages)} unusable" in caplog.text


def test_folder_load_infers_one_type_per_column(spark, tmp_path, output):
    files = {
        "Mixed.csv": "at,flag,n,a.b,code,none\n2022-03-13T02:30:00Z,True,007,1,1,\n,False,-2,2.5e0,x,\n",
        "notes.txt": "not a dataset",
    }
    report_df = load_metric_folder(
        spark, write_files(tmp_path / "in", files), output.root, "site_"
    )
    columns = [
        ("at", "timestamp", 1, None),
        ("flag", "boolean", 2, None),
        ("n", "bigint", 2, 5.0),
    ]
    columns += [
        ("a.b", "double", 2, 3.5),
        ("code", "string", 2, None),
        ("none", "string", 0, None),
    ]
    assert_same_rows(
        report_df,
        [
            ("site_mixed", name, dtype, 2, non_nulls, total)
            for name, dtype, non_nulls, total in columns
        ],
    )
    rows = [
        (datetime(2022, 3, 13, 2, 30), True, 7, 1.0, "1", None),
        (None, False, -2, 2.5, "x", None),
    ]
    assert published(output) == {"site_mixed": as_tuples(rows)}


def test_flat_catalogue_supports_custom_delimiter(spark, tmp_path, output):
    files = {
        "1.yml": "- {seq: 1, slug: no, publiccode: {categories: []}}\n",
        "2.yml": "- seq: 2\n  slug: 007\n",
    }
    flat_df = publish_flat_catalogue(
        spark, write_files(tmp_path / "in", files), output.root, delimiter="."
    )
    assert as_tuples(flat_df.select("seq", "slug", "`publiccode.categories`")) == [
        (1, "no", []),
        (2, "007", None),
    ]


def test_traffic_job_uses_date_range_parameters(spark, sample_dir, output):
    start, end = date(2020, 1, 1), date(2020, 7, 1)
    traffic_df = publish_web_traffic(
        spark, sample_dir, output.root, end, {"portal": start}
    )
    all_days = run_reference_sql(sample_dir, "web_traffic_report_job")
    assert_same_rows(traffic_df, [row for row in all_days if start <= row["day"] < end])


def test_quality_jobs_quarantine_all_reported_failures(spark, awkward_dir, output):
    report = report_input_quality(spark, awkward_dir, output.root).collect()
    rejects = output.quarantine("input_rows").read().collect()
    assert Counter(row.rule for row in rejects) == {
        row.rule: row.failed for row in report
    }
    assert all(
        json.loads(row.record)["vitality_data_chart"] == []
        for row in rejects
        if row.rule == "empty_vitality"
    )

    status_by_page = dict(
        audit_api_pages(spark, awkward_dir, output.root)
        .select("page_id", "status")
        .collect()
    )
    pages = read_raw_rows(awkward_dir, "api_pages")
    expected = [
        (page["page_id"], page["body"])
        for page in pages
        if status_by_page[page["page_id"]] == "malformed"
    ]
    assert_same_rows(
        output.quarantine("api_pages").read().select("page_id", "body"), expected
    )


def test_weekly_issuance_uses_column_headers_as_provider_names(spark, tmp_path, output):
    files = {
        "issuance_overall.tsv": "year\tweek\tFirst S.p.A.\tSecond\tOther\ttotal\n2019\t1\t3\t1\t9\t13\n2019\t60\t3\n",
        "issuance_eighteen.tsv": "total\tSecond\tFirst S.p.A.\tweek\tyear\n0\t-2\t2\t1\t2020\n5\t5\t0\t1\t\n",
    }
    shares_df = publish_weekly_issuance(
        spark, write_files(tmp_path, files), output.root, ["First S.p.A.", "Second"]
    )
    assert as_tuples(shares_df) == [
        ("eighteen", 2020, "First S.p.A.", 1, 2, None),
        ("eighteen", 2020, "Second", 1, -2, None),
        ("overall", 2019, "First S.p.A.", 2, 6, 6 / 7),
        ("overall", 2019, "Second", 2, 1, 1 / 7),
    ]
    assert published(output)["provider_weeks_overall"][0] == (
        "overall",
        "First S.p.A.",
        2019,
        1,
        3,
        date(2019, 1, 7),
    )


def test_registry_history_accepts_any_column_order_and_rejects_missing_columns(
    spark, tmp_path, output
):
    files = {
        "1.txt": 'cod_amm\tdes_amm\tComune\tProvincia\tRegione\ttipologia\nC_1\t"Old\nc_1\t"Old\n\tNameless\n',
        "2.txt": 'tipologia\tRegione\tProvincia\tComune\tdes_amm\tcod_amm\n\tLazio\t\t\tNew \tc_1\n\t\t\t\t"Old\tc_1\n',
    }
    assert as_tuples(
        publish_administration_history(
            spark, write_files(tmp_path / "in", files), output.root
        )
    ) == [
        ("c_1", 1, '"Old', "", "", "", "", 2, 6),
        ("c_1", 2, "New ", "", "", "Lazio", "", 6, 7),
        ("c_1", 3, '"Old', "", "", "", "", 7, None),
    ]
    with pytest.raises(ValueError, match="no column 'des_amm'"):
        publish_administration_history(
            spark, write_files(tmp_path / "in", {"3.txt": "cod_amm\n"}), output.root
        )


def test_catalogue_delivery_replaces_previous_snapshot_atomically(
    spark, tmp_path, empty_dir, output
):
    def land_and_publish(*slugs: str) -> None:
        details = "publiccode: {releaseDate: 2022-01-01, categories: [x]}"
        text = "".join(f"- slug: {slug}\n  {details}\n" for slug in slugs)
        publish_catalogue_delivery(
            spark,
            write_files(tmp_path / "in", {"all.yml": text}),
            output.root,
            empty_dir,
        )

    land_and_publish("withdrawn", "kept")
    tables_before = published(output)
    with pytest.raises(Exception, match="No readable list"):
        land_and_publish("[")
    assert published(output) == tables_before and len(tables_before) == 5
    land_and_publish("kept")
    assert as_tuples(output.read("catalogue_categories")) == [("kept_1", "x")]
    assert as_tuples(output.read("catalogue_daily").select("day", "num_softwares")) == [
        (NEW_YEAR, 1)
    ]
