"""Validate JSON values against JSON Schemas using only DataFrame functions.

A top-down fold expands one level per step, pairing each part of the value with every subschema that applies to it. A
bottom-up fold then validates each pair using its children's results, as required by combinators such as `anyOf`. Both
iterate over the keywords present in a subschema, so absent keywords cost nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    get,
    left,
    length,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    replace,
    reverse,
    sequence,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_reflect,
    try_variant_get,
    when,
)

# Annotation keywords do not affect validation. Any other unchecked keyword is reported with `UNSUPPORTED_PREFIX`.
ANNOTATION_KEYWORDS = """
    $comment $defs $id $schema default definitions deprecated description examples format readOnly title writeOnly
""".split()
UNSUPPORTED_PREFIX = "unsupported "

# Maps the first character of a serialised value to its JSON type.
TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

_COMBINATOR_KEYWORDS = ("anyOf", "oneOf", "not")
_OBJECT = "map<string, variant>"
_LIST = "array<variant>"
_NODES_TYPE = "array<struct<parent int, via string, path string, value variant, schema variant, refs array<string>>>"
_RESULTS_TYPE = "array<struct<parent int, via string, faults array<string>>>"


def find_violations(value: Column, schema: Column) -> Column:
    """Validate the JSON string `value` against the JSON string `schema`.

    Returns an array of violations formatted as `<keyword> at <path>`, empty if the value is valid. A keyword that
    applies but cannot be checked, such as an external reference, is reported with `UNSUPPORTED_PREFIX`.
    """
    root = try_parse_json(schema)

    def expand_level(levels: Column, _step: Column) -> Column:
        children = flatten(
            transform(
                levels[0], lambda node, node_index: _child_nodes(node, node_index, root)
            )
        )
        return when(size(levels[0]) == 0, levels).otherwise(
            concat(array(children), levels)
        )

    def collect_violations(levels: Column) -> Column:
        return array_distinct(
            aggregate(levels, array().cast(_RESULTS_TYPE), _validate_level)[0]["faults"]
        )

    # Schema depth is bounded by the number of opening braces, unless a `$ref` recurses at each level of the value.
    max_passes = when(
        schema.contains("$ref"), regexp_count(value, lit(r"[{\[]")) + 1
    ).otherwise(1)
    steps = sequence(
        lit(0), coalesce((regexp_count(schema, lit("[{]")) + 1) * max_passes, lit(0))
    )
    root_level = array(
        struct(lit(0), lit(""), lit("$"), try_parse_json(value), root, array())
    )
    return aggregate(
        steps,
        array(root_level).cast(f"array<{_NODES_TYPE}>"),
        expand_level,
        collect_violations,
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _cast_variant(value: Column, data_type: str) -> Column:
    return try_variant_get(value, "$", data_type)


def _or_empty(values: Column) -> Column:
    return coalesce(values, array())


def _to_json(value: Column) -> Column:
    return coalesce(to_json(value), lit("null"))


def _flat_map_keywords(
    node: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(keyword, argument)` to each keyword in a node's schema and flatten the resulting arrays."""
    keywords = reverse(map_entries(_cast_variant(node["schema"], _OBJECT)))
    return _or_empty(
        flatten(
            transform(
                keywords, lambda entry: _or_empty(func(entry["key"], entry["value"]))
            )
        )
    )


def _case_when(key: Column, cases: dict[str, Column]) -> Column:
    (first_key, first_result), *rest = cases.items()
    return reduce(
        lambda acc, case: acc.when(key == case[0], case[1]),
        rest,
        when(key == first_key, first_result),
    )


def _resolve_pointer(pointer: Column, root: Column) -> Column:
    """Resolve a JSON pointer to a subschema. Return null if the target is missing or in another document."""

    def resolve_token(schema: Column, token: Column) -> Column:
        key = replace(replace(token, lit("~1"), lit("/")), lit("~0"), lit("~"))
        element = get(_cast_variant(schema, _LIST), token.try_cast("int"))
        return coalesce(try_element_at(_cast_variant(schema, _OBJECT), key), element)

    return when(
        pointer.rlike("^#(/|$)"),
        aggregate(regexp_extract_all(pointer, lit("/([^/]*)")), root, resolve_token),
    )


def _child_nodes(node: Column, node_index: Column, root: Column) -> Column:
    """Pair a node's properties, its array items and the value itself with each applicable subschema."""
    path = node["path"]
    value = node["value"]
    refs = node["refs"]

    def expand_keyword(keyword: Column, argument: Column) -> Column:
        def build_node(
            suffix: Column,
            child_value: Column,
            schema: Column,
            visited_refs: Column | None = None,
        ) -> Column:
            visited_refs = (
                array().cast("array<string>") if visited_refs is None else visited_refs
            )
            fields = {
                "parent": node_index,
                "via": keyword,
                "path": concat(path, suffix),
                "value": child_value,
                "schema": schema,
            }
            return struct(
                *[field.alias(name) for name, field in fields.items()],
                visited_refs.alias("refs"),
            )

        def build_property_node(entry: Column) -> Column:
            declared_schema = try_element_at(
                try_variant_get(node["schema"], "$.properties", _OBJECT), entry["key"]
            )
            schema = when(keyword == "properties", declared_schema).when(
                declared_schema.isNull(), argument
            )
            return build_node(concat(lit("."), entry["key"]), entry["value"], schema)

        def build_item_node(item: Column, index: Column) -> Column:
            return build_node(
                concat(lit("["), index.cast("string"), lit("]")), item, argument
            )

        # A reference already visited for this same value is circular, so do not follow it again.
        pointer = _cast_variant(argument, "string")
        no_suffix = lit("")
        ref_schema = when(
            ~array_contains(refs, pointer), _resolve_pointer(pointer, root)
        )
        branches = coalesce(_cast_variant(argument, _LIST), array(argument))
        property_nodes = transform(
            map_entries(_cast_variant(value, _OBJECT)), build_property_node
        )
        return (
            when(keyword.isin("properties", "additionalProperties"), property_nodes)
            .when(
                keyword == "items",
                transform(_cast_variant(value, _LIST), build_item_node),
            )
            .when(
                keyword.isin("allOf", *_COMBINATOR_KEYWORDS),
                transform(
                    branches, lambda branch: build_node(no_suffix, value, branch, refs)
                ),
            )
            .when(
                keyword == "$ref",
                array(
                    build_node(
                        no_suffix, value, ref_schema, array_append(refs, pointer)
                    )
                ),
            )
        )

    return F.filter(
        _flat_map_keywords(node, expand_keyword),
        lambda child: child["schema"].isNotNull(),
    )


def _validate_level(below: Column, level: Column) -> Column:
    """Validate the nodes in `level` using the child results in `below`, where each node's children are contiguous."""

    def validate_nodes(parent_indices: Column) -> Column:
        def validate_node(node: Column, node_index: Column) -> Column:
            first_pos, reverse_pos = (
                array_position(parent_indices[direction], node_index).cast("int")
                for direction in (0, 1)
            )
            child_results = when(
                first_pos > 0,
                F.slice(below, first_pos, size(below) - reverse_pos - first_pos + 2),
            )
            violations = _let(
                _or_empty(child_results),
                lambda children: _node_violations(node, children),
            )
            return struct(
                node["parent"].alias("parent"),
                node["via"].alias("via"),
                violations.alias("faults"),
            )

        return transform(level, validate_node)

    return _let(array(below["parent"], reverse(below["parent"])), validate_nodes)


def _node_violations(node: Column, children: Column) -> Column:
    """Return a node's own keyword violations, followed by those propagated from its children."""
    path, value = node["path"], node["value"]

    def validate_keyword(keyword: Column, argument: Column) -> Column:
        missing_keys = array_except(
            _cast_variant(argument, "array<string>"),
            map_keys(_cast_variant(value, _OBJECT)),
        )
        required_violations = transform(
            missing_keys, lambda key: concat(lit("required at "), path, lit("."), key)
        )
        checks = _keyword_checks(value, argument, children)
        violation = concat(keyword, lit(" at "), path)
        # Compile the pattern first, because matching against an invalid regex would fail the task.
        compiled = try_reflect(
            lit("java.util.regex.Pattern"),
            lit("compile"),
            _cast_variant(argument, "string"),
        )
        unsupported_cases = {
            "$ref": ~array_contains(children["via"], keyword),
            "items": _cast_variant(argument, _LIST).isNotNull(),
            "pattern": compiled.isNull(),
        }
        is_known = keyword.isin(
            *checks,
            *ANNOTATION_KEYWORDS,
            "required",
            "properties",
            "additionalProperties",
            "allOf",
        )
        return (
            when(
                _case_when(keyword, unsupported_cases).otherwise(~is_known),
                array(concat(lit(UNSUPPORTED_PREFIX), violation)),
            )
            .when(keyword == "required", required_violations)
            .when(_case_when(keyword, checks), array(violation))
        )

    def propagate_violations(child: Column) -> Column:
        return F.filter(
            child["faults"],
            lambda fault: ~child["via"].isin(*_COMBINATOR_KEYWORDS)
            | _is_unsupported(fault),
        )

    false_schema_violations = when(
        ~_cast_variant(node["schema"], "boolean"),
        array(concat(lit("unexpected at "), path)),
    )
    return concat(
        _or_empty(false_schema_violations),
        _flat_map_keywords(node, validate_keyword),
        flatten(transform(children, propagate_violations)),
    )


def _is_unsupported(fault: Column) -> Column:
    return fault.startswith(UNSUPPORTED_PREFIX)


def _keyword_checks(
    value: Column, argument: Column, children: Column
) -> dict[str, Column]:
    """Map each keyword to whether `value` violates it given `argument`, or to null if the keyword does not apply."""
    type_lookup = map_from_arrays(
        lit(list(TYPE_BY_FIRST_CHAR)), lit(list(TYPE_BY_FIRST_CHAR.values()))
    )
    text = _to_json(value)
    number = text.try_cast("double")
    items = _cast_variant(value, _LIST)
    limit = _cast_variant(argument, "double")
    string = when(text.startswith('"'), _cast_variant(value, "string"))
    allowed_types = coalesce(
        _cast_variant(argument, "array<string>"),
        array(_cast_variant(argument, "string")),
    )

    def has_type(expected_type: Column) -> Column:
        actual_type = coalesce(
            try_element_at(type_lookup, left(text, lit(1))), lit("number")
        )
        return when(expected_type == "integer", (number % 1).eqNullSafe(0)).otherwise(
            expected_type == actual_type
        )

    def count_valid_branches(keyword: str) -> Column:
        return size(
            F.filter(
                children,
                lambda child: (child["via"] == keyword)
                & forall(child["faults"], _is_unsupported),
            )
        )

    return {
        "type": ~exists(allowed_types, has_type),
        "enum": ~array_contains(
            transform(_cast_variant(argument, _LIST), _to_json), text
        ),
        "const": _to_json(argument) != text,
        "minimum": number < limit,
        "maximum": number > limit,
        "exclusiveMinimum": number <= limit,
        "exclusiveMaximum": number >= limit,
        "minLength": length(string) < limit,
        "maxLength": length(string) > limit,
        "pattern": ~regexp_like(string, _cast_variant(argument, "string")),
        "minItems": array_size(items) < limit,
        "maxItems": array_size(items) > limit,
        "uniqueItems": _cast_variant(argument, "boolean")
        & (size(array_distinct(transform(items, _to_json))) < size(items)),
        "anyOf": count_valid_branches("anyOf") == 0,
        "oneOf": count_valid_branches("oneOf") != 1,
        "not": count_valid_branches("not") > 0,
    }
