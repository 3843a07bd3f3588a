"""Minimal raw tables whose expected results can be computed by hand. All content is synthetic test data."""

from __future__ import annotations

import json
from datetime import datetime

UUID = "00000000-0000-4000-8000-00000000000a"
SIGNUP_TIMESTAMP = "2021-11-16T00:30:00+01:00"
NEXT_NIGHT = datetime(2021, 1, 12, 3)
LAST_NIGHT = datetime(2022, 7, 1, 3)


def _rows(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by column name. Omitted trailing columns are written as null."""
    return [dict(zip(columns.split(), row)) for row in rows]


def _make_software_entry(
    release_date: str, used_by: list, categories: list, audiences: list, ipa_code: str
) -> dict:
    labels = {"categories": categories, "intended_audience": {"scope": audiences}}
    return {
        "release_date": release_date,
        "used_by": used_by,
        "it": {"riuso": {"codice_ipa": ipa_code}},
        **labels,
    }


def _make_pages() -> list[dict]:
    post = {"id": 1, "user_id": 9, "created_at": "2021-01-11T08:00:00Z"}
    refetched_post = post | {
        "reads": 8,
        "actions_summary": [{"id": 2, "count": 3}, {"id": 4, "count": 7}],
    }
    bodies = [
        (
            "forum_users",
            None,
            [{"created_at": "2021-01-11", "last_seen_at": "2022-06-30"}],
        ),
        (
            "forum_posts",
            None,
            {"latest_posts": [post | {"reads": 5, "actions_summary": [{"id": 2}]}]},
        ),
        (
            "forum_posts",
            None,
            {
                "latest_posts": [
                    refetched_post,
                    post | {"id": 2, "created_at": "2021-02-01"},
                ]
            },
        ),
        (
            "forum_pageviews",
            "main",
            {"report": {"data": [{"x": "2021-01-11", "y": 40}]}},
        ),
        ("chat_members", None, {"members": [{"id": "u"}, {"id": "u"}]}),
        (
            "chat_channels",
            None,
            {"channels": [{"id": "c", "created": 0}, {"id": "d", "is_archived": True}]},
        ),
        (
            "chat_messages",
            "c",
            {"messages": [{"ts": "86400.5", "user": "u", "replies": ["v", "w"]}]},
        ),
        (
            "traffic_totals",
            "campaign-1",
            {"day": "2021-11-16", "rows": [["1"], ["50", "20", "60", "x"]]},
        ),
        (
            "traffic_countries",
            "campaign-1",
            {"day": "2021-11-16", "rows": [["Italy", "2"], ["France", "1"]]},
        ),
        (
            "skills_sheet",
            "main",
            {"values": [["head", "head", "head"], ["a", "b", "007"], ["a", "c", "-1"]]},
        ),
    ]
    pages = [
        (
            page_id,
            endpoint,
            parent,
            NEXT_NIGHT if page_id < 3 else LAST_NIGHT,
            json.dumps(body),
        )
        for page_id, (endpoint, parent, body) in enumerate(bodies, start=1)
    ]
    truncated_page = (11, "forum_topics", None, LAST_NIGHT, '{"report":')
    return _rows("page_id endpoint parent fetched_at body", *pages, truncated_page)


def make_minimal_tables() -> dict[str, list[dict]]:
    """Return a few rows for each raw table read by the SQL statements."""
    form_fields = {
        "timestamp": SIGNUP_TIMESTAMP,
        "ente_select": "other",
        "representative": "fornitore-it",
        "message": "hi\nthere",
    }
    return {
        "admin_registry": _rows(
            "seq raw_line",
            (1, "\N{BYTE ORDER MARK}cod_amm\tdes_amm"),
            (2, "A\tOld\tRoma\tRM\tUmbria\tx"),
            (3, "a\tAlpha\tRoma\tRM\tLazio\tx"),
            (4, "b\tBeta"),
        ),
        "api_pages": _make_pages(),
        "card_rollout": _rows(
            """codice_istat regione provincia popolazione carte_emesse stato_comune installazione_prevista_al
            data_prima_attivazione data_prima_installazione data_prima_emissione""",
            (
                "001",
                "Lazio",
                "RM",
                300,
                60,
                "Installato",
                "1/3/2020",
                None,
                "11/3/2020",
                "15/3/2020",
            ),
            ("002", "Lazio", "VT", 100, None, "Pianificato", "1/3/2020", "31/2/2020"),
            ("003", "Molise", "CB", 50, 5),
        ),
        "code_activity": _rows(
            "record_id kind fetched_at repo created_at author_name pull_request",
            (1, "repo", NEXT_NIGHT, "kit", "2021-01-11T09:00:00Z"),
            (2, "commit", NEXT_NIGHT, "kit", "2021-01-11T15:00:00Z", "Ada"),
            (2, "commit", datetime(2022, 2, 1), "kit", "2021-01-11T15:00:00Z", "Ada"),
            (3, "commit", datetime(2022, 1, 11), "kit", "2021-01-11T16:00:00Z", "Bo"),
            (
                4,
                "issue",
                NEXT_NIGHT,
                "kit",
                "2021-01-11T13:00:00Z",
                None,
                {"state": None},
            ),
            (5, "issue", NEXT_NIGHT, "kit", "2021-01-11T13:00:00Z"),
            (6, "commit", LAST_NIGHT, "app", "2022-06-30T10:00:00Z", "Ada"),
            (7, "member", datetime(2022, 6, 1)),
            (7, "member", LAST_NIGHT),
            (8, "member", LAST_NIGHT),
        ),
        "events": _rows(
            "user_id ts event_type",
            (1, datetime(2024, 1, 1, 23, 45), "view"),
            (1, datetime(2024, 1, 2, 0, 15), "click"),
            (1, datetime(2024, 1, 2, 0, 46), "view"),
        ),
        "issuance_details": _rows(
            "uid num_settimana comune sesso modalita_rilascio id_rilasciate fascia_eta id_richieste",
            (1, "2016_1", "001", 2, 3, 2, 9, 4),
            (1, "2019_01", "Z001", 2, 3, 2),
        ),
        "issuance_weekly": _rows(
            "seq series year week total idp_1 idp_2",
            (1, "overall", 2016, 1, 3, 3),
            (2, "overall", 2019, 1, 2, 1, 1),
            (3, "eighteen", 2019, 60, 9, 7),
        ),
        "migration_plan": _rows(
            "seq codice_istat fornitore ultima_data_subentro lat",
            (1, "001", "Acme", "1/1/2020", "41.5"),
            (2, "001", "Acme", "11/1/2020", "42"),
        ),
        "software_catalogue": _rows(
            "seq slug publiccode vitality_data_chart",
            (
                1,
                "kit",
                _make_software_entry("2021-02-01", ["Beta"], ["x", "y"], ["gov"], "A"),
                [10.0, 30.0],
            ),
            (
                2,
                "app",
                _make_software_entry("2021-01-01T10:00:00Z", [], ["x"], ["gov"], "a"),
                [],
            ),
            (
                3,
                "kit",
                _make_software_entry(
                    "2021-02-01", ["BETA", "Nobody"], ["x"], ["gov", "gov"], "a"
                ),
                [50.0],
            ),
            (4, "odd", {"release_date": "soon"}),
        ),
        "subscribers": _rows(
            "seq address subscribed vars",
            (1, f"a@x.example.{UUID}", True, form_fields),
            (2, "a@x.example", True),
            (3, "b@x.example", True),
            (4, "c@x.example", False),
        ),
    }
