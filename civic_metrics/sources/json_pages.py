"""Parse landed responses from paginated JSON APIs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    json_object_keys,
    lit,
    posexplode,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from civic_metrics.functions.numbers import or_zero
from civic_metrics.operators.columns import compute_once
from civic_metrics.operators.rejects import REJECTED

OK = "ok"
EMPTY = "empty"
NO_LIST = "no_list"
MALFORMED = "malformed"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}


@dataclass(frozen=True)
class Endpoint:
    """An endpoint's response schema and the path to the record array within it."""

    name: str
    body_type: str
    list_path: tuple[str, ...] = ()

    @property
    def body(self) -> Column:
        """This endpoint's parsed body in the result of `parse_pages`."""
        return col(self.name)

    @property
    def records(self) -> Column:
        """This endpoint's record array in the result of `parse_pages`."""
        return reduce(lambda column, field: column[field], self.list_path, self.body)


def parse_pages(
    pages_df: DataFrame, *endpoints: Endpoint, keep_undeclared: bool = False
) -> DataFrame:
    """Parse each page of `endpoints` once, using its endpoint's schema.

    Adds a parsed body column per endpoint, a `records` count and a `status`: malformed if the body is not
    exactly one JSON value, otherwise no_list, empty or ok. The raw `body` is kept for retries only when there
    is no record array. With `keep_undeclared`, pages from other endpoints are validated too.
    """
    schemas = {endpoint.name: endpoint.body_type for endpoint in endpoints}
    df = pages_df if keep_undeclared else pages_df.where(col("endpoint").isin(*schemas))
    text, schema = _build_envelope(col("endpoint"), schemas)

    # One mistyped element makes from_json discard the whole array. These rare pages use a slower fallback:
    # variant parsing, which nulls only that element, and a syntax check that ignores types.
    parsed_df = compute_once(
        df,
        _typed=from_json(text, schema, _STRICT_JSON_OPTIONS),
        _keys=json_object_keys(text),
    )
    conforms = _has_single_value(col("_typed"), schemas)
    fallback_df = compute_once(
        parsed_df,
        _bodies=when(conforms, col("_typed")).otherwise(
            try_variant_get(try_parse_json(text), "$", schema)
        ),
        _untyped=when(
            ~conforms,
            from_json(
                *_build_envelope(lit("any"), {"any": "STRING"}), _STRICT_JSON_OPTIONS
            ),
        ),
    )
    is_valid = conforms | _has_single_value(col("_untyped"), ["any"])
    typed_df = fallback_df.withColumns(
        {name: when(is_valid, get(col("_bodies")[name], 0)) for name in schemas}
    )

    size = coalesce(*[array_size(endpoint.records) for endpoint in endpoints])
    status = (
        when(~is_valid, MALFORMED)
        .when(size.isNull(), NO_LIST)
        .when(size == 0, EMPTY)
        .otherwise(OK)
    )
    return typed_df.withColumns(
        {
            "status": status,
            "records": or_zero(size).cast("long"),
            "body": when(size.isNull(), col("body")),
        }
    ).drop("_typed", "_keys", "_bodies", "_untyped")


def _build_envelope(key: Column, body_schemas: Mapping[str, str]) -> tuple[Column, str]:
    """Build the JSON envelope `{"<key>": [<body>], "_complete": <hash>}` and its schema from `body_schemas`.

    Spark's parsers accept trailing text and truncated values. In the envelope, the trailing checksum is
    reached only after a complete body, and the key selects the schema. A body cannot contain its own hash,
    so one that closes the envelope itself must introduce an extra key, which can be detected.
    """
    fields = ", ".join(
        f"`{name}`: ARRAY<{body_type}>" for name, body_type in body_schemas.items()
    )
    checksum = xxhash64("body").cast("string")
    text = concat(
        lit('{"'), key, lit('":['), "body", lit('],"_complete":'), checksum, lit("}")
    )
    return text, f"STRUCT<{fields}, _complete: BIGINT, _misfit: STRING>"


def _has_single_value(envelope: Column, keys: Iterable[str]) -> Column:
    value_count = coalesce(*[array_size(envelope[key]) for key in keys])
    is_complete = envelope["_complete"].eqNullSafe(xxhash64("body")) & array_size(
        "_keys"
    ).eqNullSafe(2)
    return envelope["_misfit"].isNull() & is_complete & value_count.eqNullSafe(1)


def explode_page_records(pages_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one row per `record` of an endpoint, with its page metadata and 0-based `position` in the page."""
    return parse_pages(pages_df, endpoint).select(
        "page_id",
        "parent",
        "fetched_at",
        posexplode(endpoint.records).alias("position", "record"),
    )


def explode_all_records(pages_df: DataFrame, *endpoints: Endpoint) -> DataFrame:
    """Explode the records of several endpoints in one pass, each into the column named after its endpoint.

    A page with no records yields one row, marked `rejected` if the page is malformed or has no record array.
    """
    arrays = {endpoint.name: endpoint.records for endpoint in endpoints}
    df = parse_pages(pages_df, *endpoints).withColumns(
        {**arrays, REJECTED: retry_info_for_statuses(MALFORMED, NO_LIST)}
    )
    for name in arrays:
        df = df.withColumn(name, explode_outer(name))
    return df


def retry_info_for_statuses(*statuses: str) -> Column:
    """Return a struct of retry details for parsed pages with one of `statuses`, and null for other pages."""
    retry_info = struct("page_id", "endpoint", "parent", "fetched_at", "status", "body")
    return when(col("status").isin(*statuses), retry_info)
