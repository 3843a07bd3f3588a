"""Edge-case tests for the column expression helpers."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql.functions import lit, struct

from civic_metrics.functions import arrays, dates, geo, numbers, text

# Synthetic test value.
SIGNUP_UUID = "0f8fad5b-d9cb-469f-a165-70867728950e"


def evaluate(spark, function, values, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            dates.iso_day,
            {
                "2021-11-16T00:30:00.000+01:00": date(2021, 11, 16),
                "2020-02-29": date(2020, 2, 29),
            },
            ["2021-02-29", "2021-1-5", " 2021-01-05", "2021", "0000-01-01"],
        ),
        (
            dates.day_first_date,
            {"5/3/2018": date(2018, 3, 5), "05/12/2018": date(2018, 12, 5)},
            [
                "31/2/2018",
                "5/3/18",
                "5/3/2018\n",
                "2018-03-05",
                "05-MAG-18",
                "0/3/2018",
                "1/1/0000",
            ],
        ),
        (
            dates.italian_date,
            {
                "05-MAG-18": date(2018, 5, 5),
                "1-DIC-99": date(2099, 12, 1),
                "5/3/2018": date(2018, 3, 5),
            },
            ["05-mag-18", "05-MAY-18", "30-FEB-20", "05-MAG-2018"],
        ),
        (
            dates.epoch_text_day,
            {
                "1569801600.000200": date(2019, 9, 30),
                "1569801599.9999999999": date(2019, 9, 29),
            },
            ["12345678901", "-5", "1.", "1e3"],
        ),
        (
            numbers.whole_number,
            {"007": 7, "9" * 18: 10**18 - 1},
            ["9" * 19, "+1", "1.0", " 1", "1\n", "١"],
        ),
        (
            numbers.decimal_number,
            {"41.5": 41.5, "-.5": -0.5, "7": 7.0},
            ["41,5", "NaN", "1d", ".", " 1"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_parsers_accept_only_exact_format(spark, function, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert evaluate(spark, function, expected) == list(expected.values())


def test_default_date_applies_only_to_null_or_empty_strings(spark):
    launch_date = date(2019, 5, 1)
    assert evaluate(
        spark,
        lambda value: dates.iso_day_or_default(value, launch_date),
        [None, "", "ieri"],
    ) == [launch_date, None, None]


def test_epoch_day_rounds_down_and_rejects_out_of_range_values(spark):
    assert evaluate(spark, dates.epoch_day, [-1, 0, 2**62], "BIGINT") == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        None,
    ]


def test_week_start_matches_strptime(spark):
    weeks = [f"{year}_{week}" for year in range(1996, 2030) for week in range(54)]
    expected = [datetime.strptime(f"{week} 1", "%Y_%W %w").date() for week in weeks]
    invalid = ["2019_54", "1899_1", "2019-1", "2019_001", None]
    actual = evaluate(
        spark,
        lambda value: dates.week_start(*dates.parse_year_week(value)),
        weeks + invalid,
    )
    assert actual == expected + [None] * len(invalid)


def test_date_is_overdue_only_after_next_weekly_update(spark):
    tuesday = datetime(2019, 7, 23)
    days = [date(2019, 7, 14), date(2019, 7, 17), date(2019, 7, 22), None]
    assert evaluate(
        spark, lambda day: dates.is_overdue(day, tuesday), days, "DATE"
    ) == [True, False, False, None]
    later = tuesday + timedelta(seconds=1)
    assert evaluate(spark, lambda day: dates.is_overdue(day, later), days, "DATE") == [
        True,
        True,
        False,
        None,
    ]


def test_timezone_aware_datetimes_are_converted_to_utc():
    rome_tz = timezone(timedelta(hours=1))
    assert dates.as_utc(datetime(2021, 1, 12, 0, 30, tzinfo=rome_tz)) == datetime(
        2021, 1, 11, 23, 30
    )


def test_percentage_rounding_matches_numpy_and_builtin_round(spark):
    pairs = [
        (part, whole) for whole in (3, 800, 4000, 20000) for part in range(1500)
    ] + [(50, 1)]
    percentages_df = spark.createDataFrame(pairs, "part LONG, whole LONG").select(
        numbers.rounded_percentage("part", "whole"),
        numbers.exactly_rounded_percentage("part", "whole"),
    )
    expected = [
        (float(np.round(part / whole * 100, 2)), round(part / whole * 100, 2))
        for part, whole in pairs
    ]
    assert [tuple(row) for row in percentages_df.collect()] == expected
    assert any(
        numpy_result != builtin_result for numpy_result, builtin_result in expected
    )


def test_growth_truncates_toward_zero(spark):
    assert evaluate(
        spark, lambda base: numbers.growth_percent(lit(5), base), [3, 6, 0], "LONG"
    ) == [66, -16, None]


def test_array_mean_skips_nulls_and_defaults_to_zero(spark):
    values = [[10.0, None, 30.0], [None], [], None]
    assert evaluate(spark, arrays.array_mean, values, "ARRAY<DOUBLE>") == [
        20.0,
        0.0,
        0.0,
        0.0,
    ]


def test_split_uuid_suffix_extracts_only_last_lowercase_uuid(spark):
    expected = {
        f"a@b.example.{SIGNUP_UUID}": ("a@b.example", SIGNUP_UUID),
        f"a.{SIGNUP_UUID}.{SIGNUP_UUID}": (f"a.{SIGNUP_UUID}", SIGNUP_UUID),
        f"a.{SIGNUP_UUID.upper()}": (f"a.{SIGNUP_UUID.upper()}", None),
        SIGNUP_UUID: (SIGNUP_UUID, None),
    }
    actual = evaluate(
        spark, lambda value: struct(*text.split_uuid_suffix(value)), expected
    )
    assert list(map(tuple, actual)) == list(expected.values())


def test_plain_words_normalizes_case_accents_and_punctuation(spark):
    spellings = [
        "Città d'Èste",
        "CITTA' D ESTE",
        "Citta\N{COMBINING GRAVE ACCENT}\n d-Este ",
    ]
    assert set(evaluate(spark, text.plain_words, spellings)) == {"citta d este"}


def test_distance_between_rome_and_milan(spark):
    coordinates = [lit(degrees) for degrees in (41.9028, 12.4964, 45.4642, 9.19)]
    assert spark.range(1).select(geo.distance_km(*coordinates)).first()[
        0
    ] == pytest.approx(477, abs=1)
