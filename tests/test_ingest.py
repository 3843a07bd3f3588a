"""Test ingestion of upstream file formats into raw tables. All names and addresses are synthetic."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timezone
from unittest import mock

import pytest

from civic_metrics.ingest.deliveries import RawTable
from civic_metrics.ingest.jobs import (
    ingest_landed_files,
    load_landed_pages,
    load_xml_documents,
)
from civic_metrics.plans.catalogue.registry import administrations
from civic_metrics.plans.code_hosting.queries import code_hosting_daily_job
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources import landed_files
from civic_metrics.sources.tables import read_table
from civic_metrics.streaming.migration import stream_stages
from civic_metrics.streaming.queries import stream_daily_activity
from tests.support.tables import assert_same_rows, list_scratch_names, write_files

FETCHED_AT = datetime(2022, 7, 1, 3, 0)
AUTHOR = {"name": "Èva", "email": "eva@mail.example", "date": "2022-06-30T10:00:00Z"}
COMMIT = {"sha": "ab12", "commit": {"author": AUTHOR}}
ISSUES = [
    {"id": 3, "created_at": "2022-06-29T10:00:00Z", "pull_request": {"url": "u"}},
    {"id": 4},
]
MEMBERS = [
    {
        "address": f"{name}@x.example",
        "subscribed": True,
        "vars": {"enteSelect": "other"},
    }
    for name in "ba"
]
WEEKLY_TSV = (
    "\t".join(["year", "week", *[f"idp_{n}" for n in range(1, 10)], "total"])
    + "\n2019"
    + "\t1" * 10
    + "\t9\n"
)
LANDED_FILES = {
    "admin_registry/2021.txt": "\N{BYTE ORDER MARK}cod_amm\tdes_amm\tComune\tProvincia\tRegione\ttipologia\nc_1\tOld\n",
    "admin_registry/2022.txt": 'nome\tRegione\tdes_amm\tcod_amm\tComune\tProvincia\ttipologia\nAda\tLazio\t"New\tc_1',
    "api_pages/forum_users/1.json": "[\n]",
    "api_pages/chat_messages/C 1/1.json": "<html>",
    "code_activity/repo/1.json": json.dumps(
        [{"id": 1, "name": "kit", "created_at": "2020-01-01T00:00:00Z"}]
    ),
    "code_activity/member/1.json": json.dumps([{"id": 2}], indent=1),
    "code_activity/commit/kit/1.json": json.dumps([COMMIT]),
    "code_activity/commit/kit/2.json": "[]",
    "code_activity/commit/kit/3.json": '{"message":"rate limit"}',
    "code_activity/issue/kit/1.json": json.dumps(ISSUES),
    "events.csv": "event_id,ts,user_id,event_type\n1,2024-03-10 02:30:00,7,view\n",
    "geo_lookup/cache/saved.json": '{"Vela_NA_Campania": [40.8, 14.2]}',
    "geo_lookup/gazetteer/places.csv": "lookup_key,lat,lon\nVela,1,2\nVela,3,4\n",
    "issuance_overall.tsv": WEEKLY_TSV,
    "issuance_eighteen.tsv": WEEKLY_TSV,
    "migration_feeds/trial/1.xml": "<ROWSET><ROW><A>1</A></ROW>\n</ROWSET>",
    "onboarding_files/list.yml": "registrati: []\n",
    "software_catalogue/all.yml": "- slug: b\n  publiccode: {it: {riuso: {codiceIPA: C_1}}}\n- slug: a\n",
    "subscribers/pages.jsonl": json.dumps({"items": MEMBERS})
    + "\n"
    + json.dumps({"items": MEMBERS[:1]})
    + "\n",
}


@pytest.fixture(scope="module")
def landed_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("landed")
    write_files(directory, LANDED_FILES)
    for name in LANDED_FILES:
        os.utime(
            directory / name, (FETCHED_AT.replace(tzinfo=timezone.utc).timestamp(),) * 2
        )
    return str(directory)


@pytest.fixture(scope="module")
def raw_dir(spark, landed_dir, tmp_path_factory):
    directory = str(tmp_path_factory.mktemp("raw"))
    row_counts = dict(ingest_landed_files(spark, landed_dir, directory).collect())
    assert (len(row_counts), row_counts["code_activity"]) == (10, 5)
    return directory


@pytest.mark.parametrize(
    ("table", "columns", "expected"),
    [
        (
            "admin_registry",
            ["raw_line"],
            [("c_1\tOld\t\t\t\t",), ('c_1\t"New\t\t\tLazio\t',)],
        ),
        (
            "software_catalogue",
            ["slug", "publiccode.it.riuso.codice_ipa"],
            [("b", "C_1"), ("a", None)],
        ),
        (
            "subscribers",
            ["address", "vars.ente_select"],
            [(f"{name}@x.example", "other") for name in "bab"],
        ),
        ("migration_feeds", ["feed", "row_xml"], [("trial", "<ROW><A>1</A></ROW>")]),
    ],
)
def test_ingest_preserves_record_order(spark, raw_dir, table, columns, expected):
    assert (
        read_table(spark, raw_dir, table).orderBy("seq").select(*columns).collect()
        == expected
    )


@pytest.mark.parametrize(
    ("table", "columns", "expected"),
    [
        (
            "api_pages",
            ["endpoint", "parent", "fetched_at", "body"],
            [
                ("forum_users", None, FETCHED_AT, "[\n]"),
                ("chat_messages", "C 1", FETCHED_AT, "<html>"),
            ],
        ),
        (
            "code_activity",
            [
                "kind",
                "repo",
                "left(created_at, 10)",
                "author_name",
                "pull_request IS NOT NULL",
                "record_id IS NULL",
            ],
            [
                ("repo", "kit", "2020-01-01", None, False, False),
                ("member", None, None, None, False, False),
                ("commit", "kit", "2022-06-30", "Èva", False, False),
                ("issue", "kit", "2022-06-29", None, True, False),
                ("issue", "kit", None, None, False, False),
            ],
        ),
        ("events", ["ts", "user_id"], [(datetime(2024, 3, 10, 2, 30), 7)]),
        (
            "geo_lookup",
            ["origin", "lat"],
            [("cache", 40.8), ("gazetteer", 1.0), ("gazetteer", 3.0)],
        ),
        (
            "issuance_weekly",
            ["series", "total", "idp_10"],
            [("overall", 9, None), ("eighteen", 9, None)],
        ),
        ("onboarding_files", ["body"], [("registrati: []\n",)]),
    ],
)
def test_ingest_maps_paths_and_fields_to_columns(
    spark, raw_dir, table, columns, expected
):
    assert_same_rows(read_table(spark, raw_dir, table).selectExpr(*columns), expected)


def test_batch_and_streaming_jobs_read_partitioned_tables(spark, raw_dir):
    daily_rows = [
        (date(2020, 1, 1), 0, 1, 0, 0, 0, 0),
        (date(2022, 6, 29), 0, 0, 0, 0, 0, 1),
    ]
    assert_same_rows(
        code_hosting_daily_job(spark, raw_dir),
        [*daily_rows, (date(2022, 6, 30), 1, 0, 0, 1, 1, 0)],
    )
    assert_same_rows(
        stream_daily_activity(spark, raw_dir), [(date(2022, 6, 30), 0, 0, 1, 0)]
    )


def test_non_array_page_is_quarantined(spark, raw_dir):
    quarantined_df = (
        OutputFolder(spark, raw_dir).quarantine("landed_code_activity").read()
    )
    assert_same_rows(
        quarantined_df, [("commit/kit/3.json", '{"message":"rate limit"}')]
    )


def test_ingest_raises_when_requested_table_is_missing(spark, landed_dir, raw_dir):
    with pytest.raises(FileNotFoundError):
        ingest_landed_files(spark, landed_dir, raw_dir, only="card_rollout")


def test_later_deliveries_override_earlier_ones_and_are_streamed_exactly_once(
    spark, tmp_path, output_dir
):
    def ingest_and_stream(day: str, *populations: int) -> list:
        rows = (
            f"<CODICEISTAT>001</CODICEISTAT><NUMEROABITANTI>{count}</NUMEROABITANTI>"
            for count in populations
        )
        files = {
            "migration_feeds/trial/feed.xml": "<SET>%s</SET>"
            % "".join(f"<ROW>{row}</ROW>" for row in rows)
        }
        ingest_landed_files(
            spark, write_files(tmp_path / day, files), f"{tmp_path}/raw"
        )
        return (
            stream_stages(spark, f"{tmp_path}/raw", output_dir)
            .select("abitanti", "records")
            .collect()
        )

    assert ingest_and_stream("2022-06-30", 10, 20, 30) == [(30, 3)]
    assert ingest_and_stream("2022-07-01", 5) == [(5, 4)]
    assert ingest_and_stream("2022-07-01", 5) == [(5, 4)]


def simulate_crash_before_commit():
    return mock.patch.object(
        RawTable, "commit", side_effect=RuntimeError("simulated crash")
    )


def test_incremental_ingest_loads_each_file_exactly_once_despite_crash(
    spark, tmp_path, output_dir
):
    def land_and_ingest(**bodies: str) -> list[str]:
        input_dir = write_files(
            tmp_path / "landed",
            {f"onboarding_files/{name}": body for name, body in bodies.items()},
        )
        for name in bodies:
            os.utime(
                f"{input_dir}/onboarding_files/{name}", (next(decreasing_mtimes),) * 2
            )
        ingest_landed_files(spark, input_dir, output_dir)
        return read_bodies()

    def read_bodies() -> list[str]:
        return [
            row.body
            for row in sorted(
                read_table(spark, output_dir, "onboarding_files").collect()
            )
        ]

    decreasing_mtimes = iter(range(10**9, 0, -1000))
    assert land_and_ingest(m="first") == ["first"]
    with simulate_crash_before_commit(), pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        land_and_ingest(a="second")
    assert read_bodies() == ["first"]
    assert land_and_ingest() == land_and_ingest(m="first") == ["first", "second"]
    assert land_and_ingest(m="third", z="first") == [
        "first",
        "second",
        "third",
        "first",
    ]


def test_catalogue_snapshot_replaces_previous_unless_malformed(
    spark, tmp_path, output_dir
):
    def land_and_ingest(day: str, **files: str) -> None:
        write_files(tmp_path / day / "software_catalogue", files)
        ingest_landed_files(spark, f"{tmp_path}/{day}", output_dir)

    def read_slugs() -> str:
        return "".join(
            row.slug
            for row in read_table(spark, output_dir, "software_catalogue")
            .orderBy("seq")
            .collect()
        )

    land_and_ingest("monday", one="- slug: a\n- slug: b\n")
    land_and_ingest("monday", two="- slug: c\n")
    assert read_slugs() == "abc"
    land_and_ingest("tuesday", one="- slug: b\n")
    land_and_ingest("tuesday")
    with pytest.raises(ValueError, match="was not replaced"):
        land_and_ingest("wednesday", one="<html>")
    assert read_slugs() == "b"


def test_page_load_preserves_values_and_records_run_id(spark, tmp_path, output_dir):
    def load(run_id: int, **bodies) -> list:
        common_fields = {"endpoint": "e", "fetched_at": str(FETCHED_AT)}
        pages = [
            {"page_id": ord(letter), "body": body, **common_fields}
            for letter, body in bodies.items()
        ]
        input_dir = write_files(
            tmp_path / "landed", {f"{9 - run_id}": "\n".join(map(json.dumps, pages))}
        )
        return sorted(load_landed_pages(spark, input_dir, output_dir, run_id).collect())

    assert load(1) == []
    first_batch = [
        (97, "e", None, FETCHED_AT, None, 2),
        (98, "e", None, FETCHED_AT, "", 2),
    ]
    assert load(2, a=None, b="") == first_batch
    with simulate_crash_before_commit(), pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        load(3, c="[\n")
    assert (
        load(3, c="[\n")
        == load(4)
        == [*first_batch, (99, "e", None, FETCHED_AT, "[\n", 3)]
    )


def make_pages_jsonl(*page_ids: int) -> str:
    return "".join(
        json.dumps({"page_id": page_id, "endpoint": "e"}) + "\n" for page_id in page_ids
    )


def test_pages_load_exactly_once_from_hidden_backdated_and_rewritten_files(
    spark, tmp_path, output_dir
):
    def load(run_id: int, files: dict[str, str]) -> tuple[list[int], set[str]]:
        input_dir = write_files(tmp_path / "landed", files)
        for name in files:
            os.utime(f"{input_dir}/{name}", (10**9 - run_id,) * 2)
        with mock.patch.object(
            landed_files, "_scan", wraps=landed_files._scan
        ) as scan_spy:
            pages = (
                load_landed_pages(spark, input_dir, output_dir, run_id)
                .where(f"load_run = {run_id}")
                .collect()
            )
        return sorted(page.page_id for page in pages), {
            file.name for call in scan_spy.mock_calls for file in call.args[1]
        }

    scratch_before = list_scratch_names(spark)
    initial_files = {
        "a.json": make_pages_jsonl(1, 2),
        "_b.json": make_pages_jsonl(3),
        ".c": make_pages_jsonl(4),
    }
    assert load(1, initial_files) == ([1, 2, 3, 4], set(initial_files))
    assert load(2, {"back-dated": make_pages_jsonl(5)}) == ([5], {"back-dated"})
    assert load(
        3, {"_b.json": make_pages_jsonl(3, 6, 7), ".c": make_pages_jsonl(4)}
    ) == ([6, 7], {"_b.json", ".c"})
    assert load(
        4, {"a.json": make_pages_jsonl(2, 8, 1), "_b.json": make_pages_jsonl(3)}
    )[0] == [8]
    assert list_scratch_names(spark) == scratch_before


def test_renamed_and_touched_files_are_rescanned_once_without_duplicates(
    spark, tmp_path, output_dir
):
    def load() -> tuple[list[int], set[str]]:
        with mock.patch.object(
            landed_files, "_scan", wraps=landed_files._scan
        ) as scan_spy:
            pages = load_landed_pages(spark, str(input_dir), output_dir, 1).collect()
        return sorted(page.page_id for page in pages), {
            file.name for call in scan_spy.mock_calls for file in call.args[1]
        }

    input_dir = tmp_path / "landed"
    write_files(
        input_dir, {".upload": make_pages_jsonl(1, 2), "touched": make_pages_jsonl(3)}
    )
    assert load()[0] == [1, 2, 3]
    (input_dir / ".upload").rename(input_dir / "day 1")
    os.utime(input_dir / "touched", (10**9,) * 2)
    assert load() == ([1, 2, 3], {"day 1", "touched"})
    assert load() == ([1, 2, 3], set())
    write_files(input_dir, {"day 1": make_pages_jsonl(1, 2, 4)})
    assert load() == ([1, 2, 3, 4], {"day 1"})


def test_skips_rotated_files_but_ingests_copies_and_new_files_with_same_size_and_mtime(
    spark, tmp_path, output_dir
):
    def land_and_ingest(**files: str) -> list[str]:
        write_files(input_dir, files)
        for name, text in files.items():
            os.utime(input_dir / name, (10**9 + len(text),) * 2)
        pending_files = table.due_files([str(input_dir)]).files
        table.commit(
            table.stage(landed_files.scan_text(spark, pending_files), pending_files)
        )
        return [file.name for file in pending_files]

    table = RawTable(spark, output_dir)
    input_dir = tmp_path / "landed"
    assert land_and_ingest(log="a", log1="bb", original="ccc", spent="dddd") == [
        "log",
        "log1",
        "original",
        "spent",
    ]
    (input_dir / "log1").rename(input_dir / "log2")
    (input_dir / "log").rename(input_dir / "log1")
    (input_dir / "spent").rename(tmp_path / "archived")
    assert land_and_ingest(copy="ccc", look_alike="eeee") == ["copy", "look_alike"]
    assert land_and_ingest(log="a") == ["log"]


def test_registry_ingest_handles_appended_reordered_reverted_and_truncated_files(
    spark, tmp_path, output_dir
):
    def land_and_ingest(*regions: str) -> tuple:
        lines = [
            "cod_amm\tRegione\tdes_amm\tComune\tProvincia\ttipologia",
            *(f"c_1\t{region}" for region in regions),
        ]
        input_dir = write_files(
            tmp_path / "landed", {"admin_registry/all.tsv": "\n".join(lines)}
        )
        os.utime(f"{input_dir}/admin_registry/all.tsv", (10**9,) * 2)
        ingest_landed_files(spark, input_dir, output_dir)
        entry = administrations(read_table(spark, output_dir, "admin_registry")).first()
        return (
            entry.regione,
            entry.versions,
            max(os.listdir(f"{output_dir}/admin_registry.parquet"))[-7:],
        )

    assert (
        land_and_ingest("Lazio", "Umbria")
        == land_and_ingest("Lazio", "Umbria")
        == ("Umbria", 2, "1-added")
    )
    assert land_and_ingest("Lazio", "Umbria", "Umbria", "Lazio") == (
        "Lazio",
        4,
        "2-added",
    )
    assert land_and_ingest("Umbria", "Lazio", "Lazio", "Umbria") == (
        "Umbria",
        4,
        "3-whole",
    )
    assert land_and_ingest("Lazio", "Umbria", "Umbria", "Lazio") == (
        "Lazio",
        4,
        "4-whole",
    )
    assert land_and_ingest("Lazio") == ("Lazio", 1, "5-whole")


def test_appended_jsonl_and_csv_files_add_only_new_records(spark, tmp_path, output_dir):
    def land_and_ingest(count: int) -> tuple[list, list]:
        pages = [
            json.dumps({"items": [{"address": f"{i}a"}, {"address": f"{i}b"}]})
            for i in range(count)
        ]
        places_csv = "place_id,nome,provincia\n" + "".join(
            f'{place_id},"two\nlines",AA\n' for place_id in range(count)
        )
        files = {
            "subscribers/all.jsonl": "\n".join(pages),
            "typed_places.csv": places_csv,
        }
        ingest_landed_files(spark, write_files(tmp_path / "landed", files), output_dir)
        members, places = (
            read_table(spark, output_dir, name).collect()
            for name in ("subscribers", "typed_places")
        )
        return [member.address for member in sorted(members)], sorted(
            place.place_id for place in places
        )

    assert land_and_ingest(1) == (["0a", "0b"], [0])
    assert land_and_ingest(3) == (["0a", "0b", "1a", "1b", "2a", "2b"], [0, 1, 2])


def test_staging_raises_when_file_changes_during_read(spark, tmp_path, output_dir):
    table = RawTable(spark, output_dir)
    input_dir = write_files(tmp_path / "landed", {"a": "one\n"})
    pending = table.due_files([input_dir])
    write_files(tmp_path / "landed", {"a": "one\ntwo\n"})
    with pytest.raises(OSError, match="changed while it was being read"):
        table.stage(landed_files.scan_text(spark, pending.files), pending.files)


def test_xml_load_numbers_rows_per_feed_and_quarantines_malformed_documents(
    spark, tmp_path, output_dir
):
    files = {
        "a/1.xml": "<S><R><X>1</X></R></S>",
        "a/2.xml": "<S><R>",
        "a/3.xml": "<T><Q/></T>",
        "b/1": "<S><R/></S>",
    }
    loaded_df = load_xml_documents(
        spark, write_files(tmp_path / "landed", files), output_dir
    )
    assert_same_rows(
        loaded_df, [("a", 1, "R", {"X": "1"}), ("a", 2, "Q", {}), ("b", 1, "R", {})]
    )
    quarantined_df = OutputFolder(spark, output_dir).quarantine("xml_documents").read()
    assert_same_rows(quarantined_df, [("a/2.xml", "no element found")])
