"""Parsing and conversion helpers for upstream date, week and timestamp formats."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_date,
    substring,
    substring_index,
    trunc,
    unix_micros,
    when,
)

from civic_metrics.functions import ColumnOrName, as_column

# Italian month abbreviations, January to December.
ITALIAN_MONTHS = (
    "GEN",
    "FEB",
    "MAR",
    "APR",
    "MAG",
    "GIU",
    "LUG",
    "AGO",
    "SET",
    "OTT",
    "NOV",
    "DIC",
)

EPOCH = date(1970, 1, 1)
SECONDS_PER_DAY = 86_400
LAST_WEEK = 53


def iso_day(text: ColumnOrName) -> Column:
    """Parse the leading `yyyy-MM-dd` date in `text`, ignoring any trailing time and UTC offset."""
    prefix = substring(text, 1, 10)
    return when(
        prefix.rlike(r"^\d{4}-\d\d-\d\d") & ~prefix.startswith("0000"),
        prefix.try_cast("date"),
    )


def iso_day_or_default(text: ColumnOrName, default: date) -> Column:
    """Parse like `iso_day`, using `default` for null input. Malformed input still returns null."""
    return iso_day(coalesce(text, lit(default.isoformat())))


def day_first_date(text: ColumnOrName) -> Column:
    """Parse a date in strict `d/M/yyyy` format."""
    text = as_column(text)
    return when(
        text.rlike(r"^\d\d?/\d\d?/(?!0000)\d{4}\z"), _date_from_parts(text, "/")
    )


def italian_date(text: ColumnOrName) -> Column:
    """Parse a date as `d/M/yyyy`, or as `d-MMM-yy` with an Italian month abbreviation and the year read as 20yy."""
    text = as_column(text)
    month = array_position(lit(list(ITALIAN_MONTHS)), substring(text, -6, 3))
    abbreviated_date = _date_from_parts(
        text, "-", century="20", month=month.cast("string")
    )
    return when(text.rlike(r"^\d\d?-[A-Z]{3}-\d\d\z"), abbreviated_date).otherwise(
        day_first_date(text)
    )


def _date_from_parts(
    text: Column, separator: str, century: str = "", month: Column | None = None
) -> Column:
    """Cast a day-first string to a date via ISO format, so the session's parser policy and time zone have no effect."""
    if month is None:
        month = substring_index(substring_index(text, separator, 2), separator, -1)
    year = concat(lit(century), substring_index(text, separator, -1))
    return concat_ws("-", year, month, substring_index(text, separator, 1)).try_cast(
        "date"
    )


def epoch_day(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date. Returns null outside the years 1 to 9999."""
    days = floor(as_column(seconds) / SECONDS_PER_DAY)
    in_range = days.between((date.min - EPOCH).days, (date.max - EPOCH).days)
    return date_from_unix_date(when(in_range, days).cast("int"))


def epoch_text_day(text: ColumnOrName) -> Column:
    """Parse a Unix timestamp string (`seconds` or `seconds.fraction`) into a UTC date."""
    is_valid = as_column(text).rlike(r"^\d{1,10}(\.\d+)?\z")
    seconds = when(is_valid, substring_index(text, ".", 1)).cast("long")
    return date_from_unix_date((seconds / SECONDS_PER_DAY).cast("int"))


def week_start(year: ColumnOrName, week: ColumnOrName) -> Column:
    """Return the Monday of the given week. Week 1 starts on the year's first Monday; earlier days are week 0.

    These are not ISO weeks: week 1 of 2019 starts on 7 January. Returns null unless the year is 1900 to 2999
    and the week is 0 to 53.
    """
    year, week = as_column(year), as_column(week)
    year_start = make_date(when(year.between(1900, 2999), year), lit(1), lit(1))
    day_offset = when(week == 0, 0).when(week.between(1, LAST_WEEK), week * 7 - 1)
    return trunc(date_add(year_start, day_offset.cast("int")), "week")


def parse_year_week(text: ColumnOrName) -> tuple[Column, Column]:
    """Parse a string in strict `yyyy_w` or `yyyy_ww` format into year and week columns."""
    valid_text = when(as_column(text).rlike(r"^\d{4}_\d\d?\z"), as_column(text))
    return substring(valid_text, 1, 4).cast("int"), substring(valid_text, 6, 2).cast(
        "int"
    )


def is_overdue(day: ColumnOrName, as_of: datetime) -> Column:
    """Check whether a feed that is updated every Monday should have reported `day` by `as_of`.

    The deadline is the start of Tuesday in the following week.
    """
    return date_add(trunc(day, "week"), 8).cast("timestamp_ntz") < timestamp_ntz_lit(
        as_of
    )


def format_midnight(day: ColumnOrName, zone: str = "Z") -> Column:
    """Format a date as an ISO 8601 timestamp at midnight."""
    return concat(as_column(day).cast("string"), lit(f"T00:00:00{zone}"))


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark time windows."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def as_utc(value: date | datetime) -> datetime:
    """Convert `value` to a naive UTC datetime. Dates map to midnight; naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. A plain literal would be converted using the system time zone."""
    return lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def is_in_time_range(
    timestamp: ColumnOrName, start: date | None, end: date | None
) -> Column:
    """Check whether a TIMESTAMP_NTZ is in `[start, end)`. Pass None to leave either side unbounded."""
    timestamp = as_column(timestamp)
    start_condition = timestamp >= timestamp_ntz_lit(start) if start else lit(True)
    return (
        start_condition & (timestamp < timestamp_ntz_lit(end))
        if end
        else start_condition
    )


def is_on_date(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether a TIMESTAMP_NTZ falls on `day`, using a range filter to allow Parquet predicate pushdown."""
    return is_in_time_range(timestamp, day, day + timedelta(days=1))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds. A cast or timestampdiff would apply the session time zone."""
    return call_function(
        "div",
        as_column(timestamp) - timestamp_ntz_lit(EPOCH),
        expr("INTERVAL 1 MICROSECOND"),
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_lit(EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(
        timestamp
    )
