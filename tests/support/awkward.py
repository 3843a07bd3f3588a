"""Small raw tables with many nulls, duplicates, skewed keys and near-duplicate values.

All names, addresses, messages and corrupted documents are synthetic test data.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timedelta
from random import Random

from civic_metrics.plans.cards.rollout import ACTIVITY_COLUMNS, DATE_COLUMNS

TIMESTAMPS = [
    *[
        "2021-01-11T11:59:59Z",
        "2021-01-11T12:00:00Z",
        "2021-01-11",
        "2021-01-12T00:00:00.000Z",
        "1970-01-01T00:00:00Z",
    ],
    *[
        "2021-12-31T23:30:00-02:00",
        "2022-01-01T00:30:00+01:00",
        "2022-04-30T10:00:00Z",
        "2022-05-01T01:00:00Z",
    ],
    *[
        "2022-05-28T09:00:00Z",
        "2022-06-29T09:00:00Z",
        "2022-06-30T23:59:59Z",
        "2022-07-01T00:00:00Z",
        "2031-01-01",
    ],
    *[
        "2020-02-29",
        "2021-02-29T00:00:00Z",
        "2021-1-5",
        " 2021-01-05",
        "2021",
        "20210105",
        "ieri",
        "",
        None,
    ],
]
ARRIVAL_TIMES = [
    datetime.fromisoformat(text)
    for text in [
        *[
            "2021-01-11T13:00:00",
            "2021-01-12T03:29:59",
            "2021-01-12T03:30:00",
            "2021-12-31T23:59:59",
        ],
        *[
            "2022-01-01T00:00:00",
            "2022-05-01T03:00:00",
            "2022-05-02T00:00:00",
            "2022-06-01T23:59:59",
        ],
        *[
            "2022-06-29T00:00:00",
            "2022-07-01T00:00:00",
            "2022-07-01T03:29:59",
            "2022-07-03T00:00:00",
        ],
    ]
]
DATES = [
    *[
        "5/3/2018",
        "05/03/2018",
        "29/2/2020",
        "1/7/2021",
        "19/6/2022",
        "26/6/2022",
        "27/6/2022",
        "1/7/2022",
        "9/9/2024",
    ],
    *[
        "31/2/2019",
        "2019-03-05",
        " 5/3/2018",
        "5/3/2018\n",
        "5/3/18",
        "5-MAG-18",
        "",
        None,
    ],
]
FEED_DATES = [*DATES, "05-DIC-21", "1-GEN-22", "31-FEB-20", "5-mag-18", "5-MAY-18"]
COUNTS = [
    "0",
    "7",
    "007",
    "1200",
    "1200",
    "9" * 12,
    "9" * 19,
    "-3",
    "+3",
    "1.5",
    " 12",
    "n.d.",
    "١٢",
    "",
    None,
]
NUMBERS = [0, 1, 3, 8, 40, 1000, -2, None]
REGIONS = [
    "Lazio",
    "Lazio",
    "LAZIO",
    "Lazio ",
    "Molise",
    "TRENTINO-ALTO ADIGE/SÜDTIROL",
    "Estero",
    "",
    None,
]
PLACES = [
    "Vela",
    "VELA",
    "Città Ròsa",
    'Ca\' "Nova", Alta',
    "Due\nRighe",
    "A&B",
    "",
    None,
]
PROVINCES = ["NA", "RM", "", None]
MUNICIPALITIES = [
    *[f"{number:06d}" for number in range(60)],
    *["000001"] * 30,
    "000002 ",
    "",
    None,
]
CODES = [
    *[f"c_{number}" for number in range(12)],
    *["c_0"] * 6,
    "C_1",
    "c_2 ",
    "zz",
    "",
    None,
]
NAMES = [
    *[
        "Comune di Vela",
        "COMUNE DI VELA",
        " Comune  di Vela ",
        "Comune di Vella",
        "Comune di Vel",
        "Comune di Mela",
    ],
    *[
        "Città di Ròsa",
        "CITTÀ DI RÒSA",
        "Citta\N{COMBINING GRAVE ACCENT} di Ròsa",
        'Istituto "Aa"',
        "x",
        "xy",
        " ",
        "",
    ],
]
LABELS = [
    "tax",
    "Tax",
    "health",
    'a, "b"',
    "two\nlines",
    "007",
    "no",
    "2020-01-01",
    "null",
    "\x85",
    "",
    None,
]
MEMBERS = ["U1", "u1", "U2", "U3", "U4", "", None]
CHANNELS = ["C1", "C2", "C3", "C9", None]
SITES = ["portal", "campaign-1", "campaign-2", None]
MALFORMED_PAGES = [
    None,
    "",
    "<html>busy</html>",
    '{"errors":["slow down"]}',
    "null",
    "5",
    "[]",
    "{}",
    "{'a':1}",
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every raw table, keyed by table name."""
    random = Random(seed)
    table_specs = {
        "admin_registry": (_make_registry_line, 40),
        "api_pages": (_make_page, 500),
        "card_rollout": (_make_rollout_row, 300),
        "code_activity": (_make_activity_record, 900),
        "events": (_make_web_event, 300),
        "geo_lookup": (_make_geo_lookup_row, 120),
        "issuance_details": (_make_detail_row, 400),
        "issuance_weekly": (_make_weekly_line, 150),
        "migration_feeds": (_make_feed_record, 260),
        "migration_plan": (_make_plan_row, 120),
        "onboarding_files": (_make_onboarding_file, 30),
        "software_catalogue": (_make_software_entry, 200),
        "subscribers": (_make_subscriber, 300),
    }
    tables = {}
    for name, (make_row, row_count) in table_specs.items():
        # Positions are non-contiguous and independent of row order.
        tables[name] = [
            make_row(random, position)
            for position in random.sample(range(1, 3 * row_count), row_count)
        ]
    for name in ("card_rollout", "code_activity", "events", "issuance_details"):
        tables[name] += tables[name][:20]
    return tables


def _random_list_or_none(
    random: Random, values: list, max_length: int = 4
) -> list | None:
    return (
        None
        if random.random() < 0.15
        else random.choices(values, k=random.randint(0, max_length))
    )


def _randomly_null(random: Random, value: object) -> object:
    return None if random.random() < 0.1 else value


def _drop_random_fields(random: Random, **fields: object) -> dict:
    return {name: value for name, value in fields.items() if random.random() < 0.9}


def _make_activity_record(random: Random, position: int) -> dict:
    author_id = random.randint(0, 40)
    return {
        "record_id": position % 150,
        "kind": random.choice(
            ["commit"] * 5
            + ["repo", "fork", "issue", "issue", "member", "member", "Commit"]
        ),
        "repo": random.choice(
            [*[f"repo-{number}" for number in range(14)], *["hot"] * 8, "Hot", "", None]
        ),
        "created_at": random.choice(TIMESTAMPS),
        "author_name": random.choice(
            [f"Name {author_id}"] * 8 + ["bot"] * 4 + ["Èva", "èva", " ", "", None]
        ),
        "author_email": random.choice(
            [
                f"p{author_id // 3}@mail.example",
                f"P{author_id}@Mail.example",
                *[None, ""] * 6,
            ]
        ),
        "pull_request": random.choice([None, {"state": "open"}, {"state": None}]),
        "fetched_at": random.choice(ARRIVAL_TIMES),
    }


def _make_page(random: Random, position: int) -> dict:
    pick = random.choice

    def make_records(factory) -> list | None:
        return _randomly_null(
            random,
            [_randomly_null(random, factory()) for _ in range(random.randint(0, 5))],
        )

    def make_post() -> dict:
        actions = make_records(
            lambda: _drop_random_fields(
                random, id=pick([2, 2, 3, None]), count=pick([0, 4, None])
            )
        )
        fields = {
            "id": pick([*range(25), None]),
            "user_id": pick(NUMBERS),
            "created_at": pick(TIMESTAMPS),
        }
        return _drop_random_fields(
            random,
            **fields,
            reads=pick(NUMBERS),
            actions_summary=actions,
            raw='say "]}"',
        )

    def make_message() -> dict:
        timestamp = pick(
            [
                "1569801599.999999",
                "1569801600.000200",
                "0",
                "9999999999",
                "12345678901",
                "-5",
                "1.",
                "",
                None,
            ]
        )
        return _drop_random_fields(
            random, ts=timestamp, replies=_random_list_or_none(random, ["U1", None])
        )

    def make_channel() -> dict:
        created = pick([0, -1, 1569801600, None])
        return _drop_random_fields(
            random,
            id=pick(["C1", "C2", None]),
            created=created,
            is_archived=pick([True, False, None]),
        )

    days = [
        "2016-12-31",
        "2017-01-01",
        "2021-11-14",
        "2021-11-15",
        "2022-06-30",
        "2022-07-01",
        "2022-06-30T00",
        None,
    ]
    report = {
        "report": _randomly_null(
            random,
            {
                "data": make_records(
                    lambda: _drop_random_fields(
                        random, x=pick(TIMESTAMPS), y=pick(NUMBERS)
                    )
                )
            },
        )
    }
    countries = make_records(
        lambda: [pick(["Italy", "italy", "Ostrel", None]), pick(COUNTS), "x"][
            : pick([1, 2, 2, 2, 3])
        ]
    )
    bodies = {
        "forum_users": make_records(
            lambda: _drop_random_fields(
                random, created_at=pick(TIMESTAMPS), last_seen_at=pick(TIMESTAMPS)
            )
        ),
        "forum_posts": {"latest_posts": make_records(make_post)},
        "forum_pageviews": report,
        "forum_topics": report,
        "chat_members": {
            "members": make_records(
                lambda: _drop_random_fields(random, id=pick(MEMBERS))
            )
        },
        "chat_channels": {
            "channels": [
                *(make_records(make_channel) or []),
                {"id": "C3", "is_archived": True},
            ]
        },
        "chat_messages": {"messages": make_records(make_message)},
        "traffic_totals": _drop_random_fields(
            random,
            day=pick(days),
            rows=make_records(lambda: _random_list_or_none(random, COUNTS, 5)),
        ),
        "traffic_countries": _drop_random_fields(
            random, day=pick(days), rows=countries
        ),
        "skills_sheet": {
            "values": pick(
                [make_records(lambda: _random_list_or_none(random, COUNTS, 5))] * 5
                + ["none", {"a": []}]
            )
        },
        "something_else": {"rows": [1]},
    }
    endpoint = pick(list(bodies))
    text = json.dumps(bodies[endpoint], indent=pick([None, 1]))
    malformed_body = pick(
        [
            *MALFORMED_PAGES,
            text[:-1],
            text[: len(text) // 2],
            text + text,
            text + "]",
            text + " x",
        ]
    )
    parents = CHANNELS if endpoint == "chat_messages" else SITES
    return {
        "page_id": position,
        "endpoint": endpoint,
        "parent": pick(parents),
        "fetched_at": pick(ARRIVAL_TIMES),
        "body": malformed_body if random.random() < 0.2 else text,
    }


def _make_subscriber(random: Random, position: int) -> dict:
    pick = random.choice
    signup_id = str(uuid.UUID(int=random.getrandbits(128)))
    user_email = f"p{random.randint(0, 90)}@mail.example"
    email = pick(
        [user_email] * 4 + ["test@form.example"] * 2 + [" Test@form.example", ""]
    )
    form_fields = {
        "timestamp": pick(TIMESTAMPS),
        "ente_select": pick(
            [
                "dipendente-administration",
                "dirigente-it-administration",
                "other",
                "Other",
                None,
            ]
        ),
        "representative": pick(
            ["public-administration", "fornitore-it", "other", "", None]
        ),
        "message": pick(["one\r\ntwo\n", "", None]),
    }
    suffix = pick(
        [f".{signup_id}"] * 6
        + [
            f".{signup_id.upper()}",
            f".{signup_id}\n",
            f".{signup_id}.{signup_id}",
            signup_id,
            "",
        ]
    )
    subscribed = pick([True] * 6 + [False, None])
    return {
        "seq": position,
        "address": email + suffix,
        "subscribed": subscribed,
        "vars": _randomly_null(random, form_fields),
    }


def _make_software_entry(random: Random, position: int) -> dict:
    publiccode = {
        "release_date": random.choice(TIMESTAMPS),
        "used_by": _random_list_or_none(
            random,
            [*NAMES, "Comune di Pela", "omune di Vel", "y", "Comune di Vlea", None],
            6,
        ),
        "categories": _random_list_or_none(random, LABELS, 12),
        "intended_audience": _randomly_null(
            random, {"scope": _random_list_or_none(random, LABELS)}
        ),
        "it": _randomly_null(
            random,
            {"riuso": _randomly_null(random, {"codice_ipa": random.choice(CODES)})},
        ),
    }
    return {
        "seq": position,
        "slug": random.choice(
            [f"app-{random.randint(0, 90)}"] * 6 + ["hot"] * 3 + ["Hot", "hot_1", ""]
        ),
        "vitality_data_chart": _random_list_or_none(
            random, [0.0, 12.5, 100.0, 1e-7, None]
        ),
        "publiccode": _randomly_null(random, publiccode),
    }


def _make_registry_line(random: Random, position: int) -> dict:
    pick = random.choice
    fields = [
        pick(CODES) or "",
        pick(NAMES),
        '"Vela',
        "NA",
        pick(REGIONS) or "",
        "Comuni",
        "extra",
    ]
    header = (
        "\N{BYTE ORDER MARK}Cod_amm\tdes_amm\tComune\tProvincia\tRegione\ttipologia"
    )
    return {
        "seq": position,
        "raw_line": pick(
            ["\t".join(fields[: pick([1, 4, 6, 6, 6, 6, 7])])] * 12 + [header, ""]
        ),
    }


def _make_onboarding_file(random: Random, position: int) -> dict:
    def make_entry() -> str:
        fields = _drop_random_fields(
            random, ipa=random.choice(CODES[6:]), timestamp=random.choice(TIMESTAMPS)
        ) | {"url": "u"}
        block_yaml = "\n    ".join(
            f"{name}: {'~' if value is None else value}"
            for name, value in fields.items()
        )
        return f"  - {random.choice([json.dumps(fields), block_yaml])}\n"

    body = "registrati:\n" + "".join(make_entry() for _ in range(random.randint(0, 4)))
    malformed_bodies = [
        None,
        "",
        "- a\n",
        "registrati: 3\n",
        "other: []\n",
        body + "  - {ipa: 'c_",
        body + "---\n" + body,
    ]
    return {
        "file_id": position,
        "body": random.choice(malformed_bodies) if random.random() < 0.3 else body,
    }


def _make_weekly_line(random: Random, position: int) -> dict:
    counts = {f"idp_{number}": random.choice(NUMBERS) for number in range(1, 11)}
    return counts | {
        "seq": position,
        "series": random.choice(
            ["overall", "overall", "overall", "eighteen", "Overall"]
        ),
        "year": random.choice([2016, 2018, 2018, 2019, 2019, 2022, 1899, 3000, None]),
        "week": random.choice([0, 1, 1, 5, 53, 54, -1, None]),
        "total": random.choice([sum(filter(None, counts.values()))] * 3 + [5, None]),
    }


def _make_detail_row(random: Random, _: int) -> dict:
    pick = random.choice
    weeks = [
        "2018_0",
        "2018_1",
        "2018_01",
        "2018_53",
        "2019_00",
        "2019_5",
        "1899_1",
        "2017_9",
        "2019_54",
        "2019_005",
    ]
    codes = {
        name: pick([1, 1, 2, 3, 9, 0, -1, 99, None])
        for name in ("fascia_eta", "sesso", "modalita_rilascio")
    }
    return codes | {
        "uid": pick([1, 1, 2, 9, 10, 0, None]),
        "num_settimana": pick([*weeks, "2019_5\n", "2019-5", "", None]),
        "comune": pick([*MUNICIPALITIES, "Z100"]),
        "id_richieste": pick(NUMBERS),
        "id_rilasciate": pick(NUMBERS),
        "tempi_medi": pick(
            [round(random.uniform(1, 90), 1)] * 5
            + [0.0, -1.0, float("nan"), float("inf"), None]
        ),
        "note": pick(['tab\tand "quote"', "two\r\nlines\\", "", None]),
    }


def _make_rollout_row(random: Random, _: int) -> dict:
    pick = random.choice
    region = pick(REGIONS)
    return {
        **{name: pick(DATES) for name in DATE_COLUMNS},
        **{name: pick(NUMBERS) for name in (*ACTIVITY_COLUMNS, "popolazione")},
        "codice_istat": pick(MUNICIPALITIES),
        "regione": region,
        "provincia": pick(PROVINCES),
        "stato_comune": pick(
            ["installato", "Installato ", None]
            + ["Installato"] * (0 if region == "Molise" else 5)
        ),
    }


def _make_feed_record(random: Random, position: int) -> dict:
    pick = random.choice

    def make_element(name: str, value: str | None) -> str:
        if value is None:
            return ""
        escaped = value.replace("&", "&amp;").replace("à", "&#224;")
        text = pick(
            [
                escaped,
                f"\n\t{escaped} ",
                f"<![CDATA[{value}]]>",
                f"{escaped}<b>nested</b>tail",
            ]
        )
        return pick(
            [
                f"<{name}>{text}</{name}>",
                f'<C NAME="{name}">{text}</C>',
                f"<{name} NAME=''>{text}</{name}>",
            ]
        )

    count_fields = [
        "NUMERO_ABITANTI",
        "NUMEROABITANTI",
        "NUMERO_SOGGETTI_AIRE",
        "NUMEROANOMALIE",
        "NUMEROABITANTIISTAT",
    ]
    field_choices = [
        *[
            ("CODICEISTAT", MUNICIPALITIES),
            ("DENOMINAZIONE", PLACES),
            ("PROVINCIA", PROVINCES),
        ],
        *[("REGIONE", REGIONS), ("REGIONE", ["Lazio", None])],
        *[("DATA_SUBENTRO", FEED_DATES), ("DATASUBENTRO", FEED_DATES)],
        *[(name, COUNTS) for name in (*count_fields, "NUMEROSCHEDESOGGETTOINVIATE")],
    ]
    xml = (
        "<ROW>"
        + "".join(make_element(name, pick(values)) for name, values in field_choices)
        + "</ROW>"
    )
    return {
        "seq": position,
        "feed": pick(
            [
                "migrated",
                "migrated",
                "migrated",
                "trial",
                "trial",
                "anomalies",
                "tax_anomalies",
                "plan",
            ]
        ),
        "row_xml": pick(
            [xml] * 25
            + [xml[:-6], xml + xml, "<ROW><A>&nbsp;</A></ROW>", "<ROW/>", "", None]
        ),
    }


def _make_plan_row(random: Random, position: int) -> dict:
    pick = random.choice
    coordinates = ["41.5", "41.5", "-3", ".5", "0", "0.0", "41,5", "NaN", "", None]
    return {
        **{
            name: pick(DATES)
            for name in (
                "prima_data_subentro",
                "ultima_data_subentro",
                "data_subentro_preferita",
            )
        },
        "seq": position,
        "codice_istat": pick(MUNICIPALITIES),
        "nome_comune": pick(PLACES),
        "provincia": pick(PROVINCES),
        "regione": pick(REGIONS),
        "lat": pick(coordinates),
        "lon": pick(coordinates),
        "fornitore": pick(
            ["Acme", "Acme", "Acme ", "Beta, srl", "Fornitore non pervenuto", "", None]
        ),
        "popolazione": pick(COUNTS),
    }


def _make_geo_lookup_row(random: Random, position: int) -> dict:
    pick = random.choice
    name, province, region = (
        pick(values) or "" for values in (PLACES[1:], PROVINCES, REGIONS[:3])
    )
    addresses = [
        f"{name} {province} {region}",
        f"{name} {province}",
        f"{name} Italy",
        name,
    ]
    origin, key = pick(
        [
            ("cache", f"{name}_{province}_{region}"),
            *[("gazetteer", address) for address in addresses],
        ]
    )
    coordinates = {
        name: pick([round(random.uniform(7, 45), 3)] * 6 + [0.0, None])
        for name in ("lat", "lon")
    }
    return {"seq": position, "origin": origin, "lookup_key": key, **coordinates}


def _make_web_event(random: Random, position: int) -> dict:
    pick = random.choice
    # Use 30-minute steps with one microsecond of jitter, spanning midnight and a daylight saving time transition.
    event_time = datetime(2024, 3, 9, 21) + timedelta(
        days=pick([0, 0, 1, 7, 28]),
        minutes=30 * random.randint(0, 14),
        microseconds=pick([0, 0, 1, -1]),
    )
    return {
        "event_id": position % 100,
        "ts": _randomly_null(random, event_time),
        "user_id": pick([0, 0, 0, 1, 2, 3, 4, -5, None]),
        "event_type": pick(["view", "View", "click", None]),
    }
