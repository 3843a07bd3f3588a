"""Parse tool calls and tool results from chat turns, and serialise turns as canonical JSON.

Turns have `conv_id`, `turn`, `role` and `text`. An assistant's text may contain tool calls, each written as
`<tool_call>{"id": ..., "name": ..., "arguments": {...}, "depends_on": [ids]}</tool_call>`; the arguments may also be
a JSON-encoded string, and the last two fields are optional. The text of a turn with the role `tool` is
`{"tool_call_id": ..., "content": ...}`. Extra fields on a call or result, such as `is_error`, are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    btrim,
    coalesce,
    col,
    create_map,
    forall,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    parse_json,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from civic_metrics.functions.text import or_empty
from civic_metrics.operators.columns import compute_once

CALL_TAG = "<tool_call>"
CALL_PATTERN = rf"(?s){CALL_TAG}(.*?)(?:</tool_call>|\z)"
CALLS_TYPE = "array<struct<id string, name string, arguments string, needs array<string>, envelope variant>>"


def uses_tools() -> Column:
    """Return whether a turn is a tool result or contains a tool call. Never null."""
    role = col("role")
    return (
        (role == "tool") | ((role == "assistant") & col("text").contains(CALL_TAG))
    ).eqNullSafe(True)


def with_turn_position(turns: DataFrame) -> DataFrame:
    """Select `conv_id`, `role`, `text` and the sort key `place`: the turn number with a content hash as tiebreaker."""
    text = or_empty("text")
    position = struct("turn", xxhash64("role", text).alias("tie"))
    return turns.select("conv_id", position.alias("place"), "role", text.alias("text"))


def parse(turns: DataFrame) -> DataFrame:
    """Parse the tool calls and tool results in `turns`.

    Adds `calls` in topological order, a `cyclic` flag for circular dependencies and, for tool results, `envelope`
    (the parsed JSON) and `answers` (the id of the corresponding call).
    """

    def parse_call(call_json: Column, raw_call: Column) -> Column:
        # If a call is invalid JSON, keep its raw text as the arguments, which are then invalid JSON too.
        arguments = coalesce(
            _get_variant_field(call_json, "arguments"),
            when(call_json.isNotNull(), "{}"),
            raw_call,
        )
        depends_on = coalesce(
            array_compact(_get_variant_field(call_json, "depends_on", "array<string>")),
            array(),
        )
        depends_on = sort_array(array_distinct(depends_on))
        return struct(
            _get_variant_field(call_json, "id"),
            _get_variant_field(call_json, "name"),
            arguments,
            depends_on,
            call_json,
        )

    role = col("role")
    raw_calls = when(
        role == "assistant", regexp_extract_all("text", lit(CALL_PATTERN), 1)
    ).otherwise(array())
    calls = zip_with(
        transform("written", lambda call: try_parse_json(call)), "written", parse_call
    )
    parsed = turns.withColumns(
        {"written": raw_calls, "envelope": when(role == "tool", try_parse_json("text"))}
    )
    parsed = parsed.withColumns(
        {
            "calls": calls.cast(CALLS_TYPE),
            "answers": _get_variant_field(col("envelope"), "tool_call_id"),
        }
    )
    return _sort_calls(parsed.drop("written"))


def plain_message() -> Column:
    """Serialise a turn without tool calls or results as JSON."""
    return to_json(struct(col("text").alias("content"), "role"))


def tool_message(tool_name: Column) -> Column:
    """Serialise a parsed turn as JSON. A result matched to a call takes that call's `tool_name`."""

    def build_call_object(call: Column) -> Column:
        arguments = coalesce(
            try_parse_json(call["arguments"]), call["arguments"].cast("variant")
        )
        depends_on = when(size(call["needs"]) > 0, call["needs"])
        return _build_variant_object(
            call["envelope"],
            arguments=arguments,
            depends_on=depends_on,
            id=call["id"],
            name=call["name"],
        )

    text = col("text")
    role = col("role")
    call_id = col("answers")
    assistant_text = btrim(regexp_replace(text, CALL_PATTERN, ""), lit(" \t\r\n"))
    call_message = struct(
        assistant_text.alias("content"),
        role,
        transform("calls", build_call_object).alias("tool_calls"),
    )
    # Content is a string or an explicit JSON null. A malformed result uses its entire text as the content.
    envelope = when(call_id.isNotNull(), col("envelope"))
    json_null = parse_json(lit("null"))
    content = coalesce(
        when(call_id.isNull(), text)
        .otherwise(_get_variant_field(envelope, "content"))
        .cast("variant"),
        json_null,
    )
    name = coalesce(tool_name, _get_variant_field(envelope, "name"))
    result_message = _build_variant_object(
        envelope, content=content, name=name, role=role, tool_call_id=call_id
    )
    return when(role == "tool", to_json(result_message)).otherwise(
        to_json(call_message)
    )


def _get_variant_field(variant: Column, name: str, data_type: str = "string") -> Column:
    return try_variant_get(variant, f"$.{name}", data_type)


def _build_variant_object(envelope: Column, **fields: Column) -> Column:
    """Build a variant from the non-null `fields` and the other fields of `envelope`.

    Variants sort their keys at every nesting level.
    """
    overrides = map_from_arrays(
        lit(list(fields)), array(*[value.cast("variant") for value in fields.values()])
    )
    extras = map_filter(
        try_variant_get(envelope, "$", "map<string, variant>"),
        lambda key, _: ~key.isin(*fields),
    )
    merged = map_concat(
        overrides, coalesce(extras, create_map().cast("map<string, variant>"))
    )
    return to_variant_object(map_filter(merged, lambda _, value: value.isNotNull()))


def _sort_calls(parsed: DataFrame) -> DataFrame:
    """Topologically sort each message's calls with Kahn's algorithm, one layer per step.

    Calls that are part of a cycle or depend on one sort last.
    """
    call_ids = col("ids")
    dependencies = col("before")

    def find_dependency_indices(call: Column) -> Column:
        return array_remove(
            transform(
                call["needs"],
                lambda dep_id: array_position(call_ids, dep_id).cast("int") - 1,
            ),
            -1,
        )

    def assign_layer(depths: Column, layer: Column) -> Column:
        def resolve_depth(depth: Column, dep_indices: Column) -> Column:
            return coalesce(
                depth,
                when(
                    forall(dep_indices, lambda index: depths[index].isNotNull()), layer
                ),
            )

        should_continue = (layer == 0) | (array_max(depths) == layer - 1)
        return when(
            should_continue, zip_with(depths, dependencies, resolve_depth)
        ).otherwise(depths)

    def sort_key(depth: Column, position: Column) -> Column:
        return struct(
            depth.isNull().alias("cyclic"),
            depth.alias("depth"),
            position.alias("position"),
        )

    num_calls = size("calls")
    depths = aggregate(
        sequence(lit(0), num_calls),
        array_repeat(lit(None).cast("int"), num_calls),
        assign_layer,
    )
    resolved = compute_once(
        compute_once(parsed, ids=col("calls.id")),
        before=transform("calls", find_dependency_indices),
    )
    ordered = resolved.withColumn("order", sort_array(transform(depths, sort_key)))
    calls = transform("order", lambda key: col("calls")[key["position"]])
    ordered = ordered.withColumns(
        {"calls": calls, "cyclic": array_contains("order.cyclic", True)}
    )
    return ordered.drop("ids", "before", "order")
