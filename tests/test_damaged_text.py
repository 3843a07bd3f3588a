"""Fuzz tests comparing the parsers with Python references on thousands of synthetic, randomly corrupted inputs."""

from __future__ import annotations

import csv
import io
import json
import re
from datetime import date
from random import Random

import pytest

from civic_metrics.functions.dates import day_first_date, iso_day, italian_date
from civic_metrics.sinks.files import write_delimited
from civic_metrics.sources import delimited, quoting
from civic_metrics.sources.endpoints import FORUM_POSTS
from civic_metrics.sources.json_pages import parse_pages
from civic_metrics.sources.tables import SCHEMAS
from tests.support import by_hand
from tests.support.tables import assert_same_rows, write_files


@pytest.fixture(params=[2**22, 0], ids=["small", "large"])
def either_size(request, monkeypatch):
    """Run the test with delimited files below, then above, the single-task size threshold."""
    monkeypatch.setattr(delimited, "ONE_TASK_BYTES", request.param)


def make_corrupted_texts(
    seed_texts: list[str], alphabet: str, count: int = 5000
) -> list[str]:
    """Return distinct variants of the seed texts with up to three characters inserted, deleted or replaced."""
    random, texts = Random(5), set()
    for _ in range(count):
        text = random.choice(seed_texts)
        for _ in range(random.randint(0, 3)):
            index = random.randint(0, len(text))
            text = (
                text[:index]
                + random.choice(["", *alphabet])
                + text[index + random.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


def _parse_iso_day(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text[:10])
            if re.match("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("parser", "model"),
    [
        (iso_day, _parse_iso_day),
        (day_first_date, by_hand.plan_date),
        (italian_date, by_hand.feed_date),
    ],
)
def test_date_parsers_match_reference(spark, parser, model):
    seed_texts = [
        "2020-02-29T10:00:00Z",
        "0001-12-31",
        "29/2/2000",
        "1/10/1582",
        "31-DIC-21",
        "9-FEB-00",
    ]
    texts = make_corrupted_texts(seed_texts, "0123-/ T+\nAE")
    parsed_df = spark.createDataFrame(texts, "STRING").select("value", parser("value"))
    assert dict(parsed_df.collect()) == {text: model(text) for text in texts}


def test_page_parsing_matches_python_json(spark):
    def classify_page(body: str) -> tuple[str, int]:
        try:
            page = json.loads(body)
        except ValueError:
            return "malformed", 0
        posts = page.get("latest_posts") if isinstance(page, dict) else None
        return (
            ("ok" if posts else "empty", len(posts))
            if isinstance(posts, list)
            else ("no_list", 0)
        )

    page = '{"latest_posts":[{"id":10,"raw":"a\\n","actions_summary":[{"id":2}]},null]}'
    bodies = make_corrupted_texts(
        [page, '{"latest_posts":[]}', "[1]"], '{}[]",:0-.e \\\n/'
    )
    rows = [
        (page_id, FORUM_POSTS.name, None, None, body)
        for page_id, body in enumerate(bodies)
    ]
    parsed_rows = parse_pages(
        spark.createDataFrame(rows, SCHEMAS["api_pages"]), FORUM_POSTS
    ).collect()
    actual = {bodies[row.page_id]: (row.status, row.records) for row in parsed_rows}
    assert actual == {body: classify_page(body) for body in bodies}


@pytest.mark.parametrize("separator", [",", "\t"])
@pytest.mark.parametrize(
    "line_breaks", ["\r\n", ""], ids=["with line breaks", "without"]
)
@pytest.mark.usefixtures("either_size")
def test_delimited_round_trip(spark, tmp_path, monkeypatch, separator, line_breaks):
    monkeypatch.setattr(quoting, "BLOCK_LINES", 3)
    values = [
        None,
        *make_corrupted_texts(
            ["", "a", '"a"'],
            line_breaks + "\",\t\\ #'\0è\N{BYTE ORDER MARK}\N{LINE SEPARATOR}",
        ),
    ]
    rows = [(value, index, values[-index]) for index, value in enumerate(values)]
    df = spark.createDataFrame(rows, "first STRING, number INT, last STRING")
    write_delimited(df, f"{tmp_path}/cells", separator)
    assert_same_rows(
        delimited.read_delimited(spark, f"{tmp_path}/cells", df.schema, separator), rows
    )


@pytest.mark.usefixtures("either_size")
def test_unescaped_quote_handling_matches_python_csv(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quoting, "BLOCK_LINES", 3)
    body = "".join(Random(5).choices('"",,a\n\n', k=20_000)) + '\nend"\n'
    expected = [
        tuple([*fields, "", ""][:3])
        for fields in csv.reader(io.StringIO(body))
        if fields
    ]
    path = write_files(tmp_path, {"a.csv": f"a,b,c\n{body}"})
    df = delimited.read_delimited(
        spark, path, "seq LONG, a STRING, b STRING, c STRING"
    ).fillna("")
    assert [row[1:] for row in sorted(df.collect())] == expected
