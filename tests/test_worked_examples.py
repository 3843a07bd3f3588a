"""Check each query that has a SQL equivalent against hand-computed results on the minimal test tables."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from civic_metrics.query_index import all_queries
from tests.support.miniature import SIGNUP_TIMESTAMP, UUID, make_minimal_tables
from tests.support.tables import assert_same_rows, write_tables
from tests.test_statements import QUERIES_WITH_SQL

# For these long or wide results, compare only a subset of rows or columns.
ROW_FILTERS = {
    "api_page_audit": "page_id > 9",
    "catalogue_regions_job": "regione IN ('Lazio', 'Umbria')",
    "column_type_inference": "column_name IN ('codice_istat', 'lat', 'lon', 'created_at')",
    "identity_breakdown_cube": "uid = 'all' AND sesso = '2' AND modalita_rilascio = 'all'",
    "identity_provider_trend": "provider = 'idp_1'",
    "identity_sample_reconciliation": "official > 0",
    "identity_weekly_by_provider": "provider = 'idp_1'",
    "web_traffic_report_gaps": "endpoint = 'traffic_totals'",
}
SELECTED_COLUMNS = {
    "card_municipalities_clean": [
        "codice_istat",
        "installazione_prevista_al",
        "data_prima_attivazione",
        "carte_emesse",
    ],
    "identity_breakdown_cube": ["fascia_eta", "sample_issued", "totale"],
    "identity_details_decoded": [
        "week_start",
        "fascia_eta_desc",
        "sesso_desc",
        "modalita_rilascio_desc",
    ],
}

EXPECTED = {
    "admin_registry_load": [
        ("a", "Alpha", "Roma", "RM", "Lazio", "x", 3, 2),
        ("b", "Beta", *[None] * 4, 4, 1),
    ],
    "api_page_audit": [
        (10, "skills_sheet", "ok", 3),
        (11, "forum_topics", "malformed", 0),
    ],
    "card_coverage_rollup": [
        ("province", "Lazio", "RM", 1, 1, 300, 300, 60, 100.0, 20.0),
        ("province", "Lazio", "VT", 1, 0, 100, 0, 0, 0.0, 0.0),
        ("province", "Molise", "CB", 1, 0, 50, 0, 5, 0.0, 10.0),
        ("region", "Lazio", "", 2, 1, 400, 300, 60, 75.0, 15.0),
        ("region", "Molise", "", 1, 0, 50, 0, 5, 0.0, 10.0),
        ("nation", "", "", 3, 1, 450, 300, 65, 200 / 3, 130 / 9),
    ],
    "card_installation_delays": [
        ("Lazio", 2, 0, 1, 1, 10.0, 4.0),
        ("Molise", 0, 0, 0, 0, None, None),
    ],
    "card_municipalities_clean": [
        ("001", "2020-03-01", "1900-01-01", 60),
        ("002", "2020-03-01", None, 0),
        ("003", "1900-01-01", "1900-01-01", 5),
    ],
    "card_national_coverage": [(400, 300, 60, 75.0, 25.0, 15.0, 85.0)],
    "card_regional_coverage": [
        ("Lazio", 400, 300, 60, 75.0, 25.0, 15.0, 85.0, 20.0, 80.0)
    ],
    "catalogue_adoption_curve": [
        ("2021-01-01", 1, 1, 0, 1, 1, 0),
        ("2021-02-01", 1, 0, 2, 2, 1, 2),
    ],
    "catalogue_audiences_job": [("app_1", "gov"), ("kit_1", "gov"), ("kit_2", "gov")],
    "catalogue_categories_job": [("app_1", "x"), ("kit_1", "x"), ("kit_2", "y")],
    "catalogue_category_audience_matrix": [("x", "gov", 2, 1, 1, 25.0)],
    "catalogue_daily_job": [
        ("2021-01-01", 0, 1, 1, 0, 0.0, 0),
        ("2021-02-01", 1, 2, 2, 2, 35.0, 2),
    ],
    "catalogue_regions_job": [("Lazio", 1, 3), ("Umbria", 0, 0)],
    "catalogue_reuse_shares": [(3, 3, 2, 1.0, 2 / 3)],
    "chat_channel_activity": [("c", 1, 1, 2, "1970-01-02", True)],
    "chat_daily_job": [
        ("1970-01-01", 0, 1, 0, 0),
        ("1970-01-02", 0, 0, 1, 2),
        ("2022-07-01", 2, 0, 0, 0),
    ],
    "code_hosting_arrival_lateness": [
        ("2021-01-01", "repo", 0, 1, 0, None, None),
        ("2021-01-01", "commit", 0, 1, 1, 365.0, 365),
        ("2021-01-01", "issue", 0, 1, 0, None, None),
        ("2022-06-01", "commit", 0, 1, 0, None, None),
    ],
    "code_hosting_backfill_merge": [
        ("2021-01-11", 2, 2, 1, "updated"),
        ("2022-06-30", 1, 1, None, "inserted"),
    ],
    "code_hosting_daily_job": [
        ("2021-01-11", 0, 1, 0, 2, 3, 1),
        ("2022-06-30", 2, 0, 0, 1, 1, 0),
    ],
    "code_hosting_incremental_job": [
        ("2021-01-11", 0, 1, 0, 2, 3, 1),
        ("2022-06-30", 2, 0, 0, 1, 1, 0),
    ],
    "code_hosting_since_job": [
        ("2021-01-11", 0, 0, 0, 0, 0, 1),
        ("2022-06-30", 2, 0, 0, 1, 1, 0),
    ],
    "column_type_inference": [
        ("migration_plan", "codice_istat", 0, 0, 2, 0, 0, 0, "bigint"),
        ("migration_plan", "lat", 0, 0, 1, 1, 0, 0, "double"),
        ("migration_plan", "lon", 2, 0, 0, 0, 0, 0, "string"),
        ("code_activity", "created_at", 3, 0, 0, 0, 7, 0, "timestamp"),
    ],
    "contributor_first_last_seen": [("2021-01-11", 2, 1, 2), ("2022-06-30", 0, 1, 2)],
    "contributor_retention_cohorts": [
        ("2021-01-01", 0, 2, 2, 1.0),
        ("2021-01-01", 17, 1, 2, 0.5),
    ],
    "forum_author_cohorts": [
        ("2021-01-01", 0, 1, 1, 1.0),
        ("2021-01-01", 1, 1, 1, 1.0),
    ],
    "forum_daily_job": [
        ("2021-01-11", 1, 0, 40, 0, 2, 4, 13),
        ("2021-02-01", 0, 0, 0, 0, 1, 0, 0),
        ("2022-06-30", 0, 1, 0, 0, 0, 0, 0),
    ],
    "forum_posts_merge": [(1, 3, 9, "2021-01-11", 8, 3), (2, 3, 9, "2021-02-01", 0, 0)],
    "identity_breakdown_cube": [("all", 4, 5.0), ("9", 2, 2.5), ("missing", 2, 2.5)],
    "identity_details_decoded": [
        ("2016-01-04", "18-24", "Femminile", "Offline"),
        ("2019-01-07", None, "Femminile", "Offline"),
    ],
    "identity_growth": [(5, 3, 66)],
    "identity_provider_trend": [
        ("overall", "2016-01-04", "idp_1", 3, 3, 1.0),
        ("overall", "2019-01-07", "idp_1", 1, 4, 0.5),
    ],
    "identity_sample_raking": [(2016, 1, 1, 2, 2.4, 1.2), (2019, 1, 1, 2, 1.6, 0.8)],
    "identity_sample_reconciliation": [
        (2016, 1, 1, 3, 2, 2 / 3, "ok"),
        (2019, 1, 1, 1, 2, 2.0, "sample_exceeds"),
        (2019, 1, 2, 1, None, None, "no_sample"),
    ],
    "identity_weekly_by_provider": [
        (1, "overall", "idp_1", 2016, 1, 3, "2016-01-04"),
        (2, "overall", "idp_1", 2019, 1, 1, "2019-01-07"),
        (3, "eighteen", "idp_1", 2019, 60, 7, None),
    ],
    "input_quality_report": [
        ("total_mismatch", 3, 1),
        ("bad_week", 2, 0),
        ("unknown_code", 2, 1),
        ("no_region", 3, 0),
        ("bad_date", 3, 1),
        ("no_uuid", 4, 3),
        ("bad_release_date", 4, 1),
        ("empty_vitality", 4, 1),
    ],
    "membership_history": [
        ("code", "2022-06-01", 1, 1, None, None),
        ("code", "2022-07-01", 2, 2, 1, 0),
        ("chat", "2022-07-01", 2, 1, None, None),
    ],
    "migration_plan_revisions": [("Acme", 1, 1, 0, 10.0)],
    "municipality_metric_table": [
        ("001", 4, 2, 1, 300, 60, 2),
        ("002", 0, 0, 0, 100, 0, 0),
        ("003", 0, 0, 0, 50, 5, 0),
        ("Z001", 0, 2, 1, 0, 0, 0),
    ],
    "newsletter_daily_job": [
        ("2021-11-15", 1, 0, 0, 0, 0, 0, 0, 0),
        ("2021-11-16", 1, 0, 0, 0, 1, 0, 1, 0),
    ],
    "newsletter_subscribers_clean": [
        (
            "a@x.example",
            UUID,
            1,
            SIGNUP_TIMESTAMP,
            "other",
            "fornitore-it",
            "hithere",
            2,
        ),
        ("b@x.example", None, 3, None, None, None, None, 1),
    ],
    "newsletter_traffic_conversion": [
        ("2021-11-15", 1, None, None, 1),
        ("2021-11-16", 1, 50, 2.0, 2),
    ],
    "province_digital_uptake": [
        ("RM", 300, 2.5, 2.5 / 3, 20.0),
        ("VT", 100, 0.0, 0.0, 0.0),
        ("CB", 50, 0.0, 0.0, 10.0),
    ],
    "repository_bus_factor": [("kit", 2, 2, 0.5, 2), ("app", 1, 1, 1.0, 1)],
    "repository_leaderboard": [
        ("2021-01-01", 1, "kit", 2, 2, 0, 1),
        ("2022-06-01", 1, "app", 1, 1, 0, 0),
    ],
    "reuse_flows_between_regions": [("Lazio", "", 1, 1, 1)],
    "skills_sheet_job": [(10, 2, "a", "b", 7)],
    "snapshot_publish_recovery": [
        (1, "kit", 1),
        (2, "kit", 1),
        (3, "kit", 3),
        (3, "app", 1),
    ],
    "stream_daily_activity": [("2021-01-11", 1, 0, 1, 1), ("2022-06-30", 0, 0, 1, 0)],
    "stream_daily_contributors": [("2021-01-11", 1, 1), ("2022-06-30", 1, 1)],
    "stream_forum_engagement": [("2021-01-11", 1, 3, 8), ("2021-02-01", 1, 0, 0)],
    "stream_newsletter_signups": [
        ("2021-11-15", "unlisted", 1),
        ("2021-11-16", "fornitore-it", 1),
    ],
    "stream_web_sessions": [
        (1, "2024-01-01 23:45:00", "2024-01-02 00:15:00", 2, 1),
        (1, "2024-01-02 00:46:00", "2024-01-02 00:46:00", 1, 1),
    ],
    "web_traffic_from_hits": [("2024-01-01", 1, 1, 1, 1), ("2024-01-02", 1, 0, 1, 1)],
    "web_traffic_report_gaps": [
        ("campaign-1", "traffic_totals", "2021-11-15", "2021-11-15", 1),
        ("campaign-1", "traffic_totals", "2021-11-17", "2022-06-30", 226),
    ],
    "web_traffic_report_job": [
        ("campaign-1", "2021-11-16", 50, 20, 60, 0, 33.33, 66.67)
    ],
}


@pytest.fixture(scope="module")
def miniature_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("miniature"), **make_minimal_tables())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_hand_computed_result(spark, miniature_dir, name):
    df = (
        all_queries()[name](spark, miniature_dir)
        .where(ROW_FILTERS.get(name, "true"))
        .select(SELECTED_COLUMNS.get(name, "*"))
    )
    datetime_casts = {
        column: col(column).cast("string")
        for column, dtype in df.dtypes
        if dtype in ("date", "timestamp_ntz")
    }
    assert_same_rows(df.withColumns(datetime_casts), EXPECTED[name])
