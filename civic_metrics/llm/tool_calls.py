"""Format conversations with tool calls as canonical JSON, using only DataFrame functions.

See `chat_messages` for the turn schema. Tools have a `name` and `parameters`, the JSON Schema of their arguments.
Calls and results are joined on keys only. Unless a conversation spans multiple fragments, its message text is never
materialized, and messages that do not use tools are shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    inline,
    length,
    lit,
    octet_length,
    regexp_count,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from civic_metrics.llm.chat_messages import (
    parse,
    with_turn_position,
    plain_message,
    tool_message,
    uses_tools,
)
from civic_metrics.llm.frames import SaveFn, broadcast_if_small, steps
from civic_metrics.llm.json_schema import UNSUPPORTED_PREFIX, find_violations
from civic_metrics.llm.ranks import index_within_group
from civic_metrics.operators.columns import compute_once
from civic_metrics.operators.joins import flag_has_match, join_dimension, union_all
from civic_metrics.storage import materialize

ROLES = ("system", "user", "assistant", "tool")

# The ways a message can reference a call ID. Unlinkable calls are validated but not joined to results.
CALL, RESULT, NEED, UNLINKABLE = range(4)

# A linked result sorts by its call's position and rank. All other messages use their own position and this rank.
OWN_RANK = -1


def format_conversations(
    turns: DataFrame, tools: DataFrame, fragment_messages: int = 1024
) -> DataFrame:
    """Serialize each conversation from `link_messages` as compact `{"messages": [...]}` JSON with sorted keys.

    To bound row size, the JSON is split into `n_fragments` of up to `fragment_messages` messages, regardless of turn
    numbers. Concatenate `json` in `fragment` order to rebuild the document for a `conv_id`. `n_messages`, `n_calls`
    and `problems` are per fragment; `valid` is true if the entire conversation has no problems.
    """
    oversized_counts = (
        turns.groupBy(_conversation_key())
        .count()
        .where(col("count") > fragment_messages)
    )
    long_chats = materialize(oversized_counts.select("chat"), "long-chats")
    messages = link_messages(turns, tools).select("*", _conversation_key())
    single_fragment_cols = {
        "fragment": lit(0).cast("long"),
        "n_fragments": lit(1).cast("long"),
        "spoilt": lit(False),
    }
    if long_chats.isEmpty():
        return _build_fragments(messages.withColumns(single_fragment_cols))
    long_chats = broadcast_if_small(long_chats, length(col("chat").cast("string")))
    with steps(turns.sparkSession, "long-chats") as save:
        long_chat_messages = save(
            join_dimension(messages, long_chats, ["chat"], "left_semi").distinct()
        )
        indexed = index_within_group(long_chat_messages, "chat", ["order"], save)
        fragments = flag_has_match(
            indexed, indexed.where(size("problems") > 0), ["chat"], "spoilt"
        ).selectExpr(
            "*",
            f"index DIV {fragment_messages} AS fragment",
            f"ceil(width / {fragment_messages}) AS n_fragments",
        )
        fragments = materialize(_build_fragments(fragments), "chat-fragments")
    return _build_fragments(
        join_dimension(messages, long_chats, ["chat"], "left_anti").withColumns(
            single_fragment_cols
        )
    ).unionByName(fragments)


def link_messages(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per turn with `conv_id`, `order`, the canonical JSON `message`, `n_calls` and `problems`.

    Sorting by `order` gives a topological order: a message's calls follow their dependencies, and its results come
    directly after it in call order, regardless of arrival order. The nth call with a given ID is linked to the nth
    result that references it. No rows are dropped; validation errors are reported in `problems`.

    Duplicate rows count once and produce identical messages. Distinct rows with the same turn number are ordered by
    content hash, and null turns sort first. A null `conv_id` is treated as a regular conversation, null text as empty,
    and a null role as an error. If tools share a name, the schema that sorts last is used. Other columns are ignored.
    """
    turns = with_turn_position(turns)
    default_order = struct("place", lit(OWN_RANK).alias("rank"))
    tool_turns = turns.where(uses_tools()).select("*", _conversation_key())
    schemas = tools.groupBy("name").agg(
        coalesce(F.max("parameters"), lit("{}")).alias("parameters")
    )
    with steps(turns.sparkSession, "tool-calls") as save:
        schemas = broadcast_if_small(
            save(schemas), octet_length(concat_ws("", "name", "parameters"))
        )
        message_annotations = materialize(
            _message_annotations(
                save(_extract_call_references(parse(tool_turns), schemas)), save
            ),
            "tool-links",
        )

    serialized = compute_once(
        parse(join_dimension(tool_turns, message_annotations, ["chat", "place"])),
        message=tool_message(col("call.name")),
    )
    # Spark serializes numbers that overflow a double as "Infinity".
    has_overflow = regexp_count("message", lit("Infinity")) > regexp_count(
        "text", lit("Infinity")
    )
    linked_messages = serialized.select(
        "conv_id",
        when(col("call").isNull(), default_order)
        .otherwise(struct("call.place", "call.rank"))
        .alias("order"),
        "message",
        size("calls").alias("n_calls"),
        concat(
            coalesce("problems", array()),
            _problem_names(number_out_of_range=has_overflow),
        ).alias("problems"),
    )
    role_problems = _problem_names(
        unknown_role=~col("role").isin(*ROLES).eqNullSafe(True)
    )
    plain_messages = turns.where(~uses_tools()).select(
        "conv_id", default_order, plain_message(), lit(0), role_problems
    )
    return linked_messages.union(plain_messages)


def _conversation_key() -> Column:
    """Return the conversation join key, wrapped in a struct to make it null-safe."""
    return struct("conv_id").alias("chat")


def _problem_names(**conditions: Column) -> Column:
    """Return an array of the names of the `conditions` that are true."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def _merge_problems(problems: Column) -> Column:
    return sort_array(array_distinct(flatten(problems)))


def _extract_call_references(parsed_turns: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return one row per call, result or cross-message dependency, with its `id` and row-level validation errors."""

    def build_reference(
        kind: Column | int, call_id: Column, rank=OWN_RANK, name=None, arguments=None
    ) -> Column:
        string_values = {"id": call_id, "name": name, "arguments": arguments}
        fields = [
            lit(value).cast("string").alias(field)
            for field, value in string_values.items()
        ]
        return struct(lit(kind).alias("kind"), lit(rank).alias("rank"), *fields)

    def build_call_reference(call: Column, rank: Column) -> Column:
        kind = when(array_position("calls.id", call["id"]) == rank + 1, CALL).otherwise(
            UNLINKABLE
        )
        return build_reference(kind, call["id"], rank, call["name"], call["arguments"])

    dependencies = transform(
        array_except(flatten("calls.needs"), "calls.id"),
        lambda call_id: build_reference(NEED, call_id),
    )
    reference_array = when(
        col("role") == "tool", array(build_reference(RESULT, col("answers")))
    )
    reference_array = reference_array.otherwise(
        concat(transform("calls", build_call_reference), dependencies)
    )
    references = join_dimension(
        parsed_turns.select("chat", "place", "cyclic", inline(reference_array)),
        schemas,
        ["name"],
    )

    def format_violation(violation: Column) -> Column:
        unsupported_message = concat(
            lit("unsupported_schema: "),
            substr(violation, lit(len(UNSUPPORTED_PREFIX) + 1)),
        )
        invalid_message = concat(lit("invalid_arguments: "), violation)
        return when(
            violation.startswith(UNSUPPORTED_PREFIX), unsupported_message
        ).otherwise(invalid_message)

    is_json = try_parse_json("arguments").isNotNull()
    call_problems = _problem_names(
        malformed_call=col("id").isNull() | col("name").isNull() | ~is_json,
        unknown_tool=col("name").isNotNull() & col("parameters").isNull(),
        malformed_schema=col("parameters").isNotNull()
        & try_parse_json("parameters").isNull(),
        duplicate_call=(col("kind") == UNLINKABLE) & col("id").isNotNull(),
        dependency_cycle=col("cyclic"),
    )
    schema_violations = when(
        is_json,
        transform(
            find_violations(col("arguments"), col("parameters")), format_violation
        ),
    )
    problems = when(
        col("kind").isin(CALL, UNLINKABLE),
        concat(call_problems, coalesce(schema_violations, array())),
    )
    problems = problems.otherwise(_problem_names(malformed_result=col("id").isNull()))
    return references.select(
        "chat", "id", "kind", "place", "rank", "name", problems.alias("problems")
    )


def _with_occurrence_index(references: DataFrame, save: SaveFn) -> DataFrame:
    """Add `index`, the number of earlier references with the same ID and kind in the conversation."""
    references = references.withColumn("series", struct("chat", "id", "kind"))
    series_hash = xxhash64("series").alias("hash")
    duplicate_hashes = save(
        references.groupBy(series_hash).count().where(col("count") > 1).select("hash")
    )
    if duplicate_hashes.isEmpty():
        return references.withColumn("index", lit(0))
    references = references.select("*", series_hash)
    indexed = index_within_group(
        save(
            join_dimension(
                references, duplicate_hashes, ["hash"], "left_semi"
            ).distinct()
        ),
        "series",
        ["place"],
        save,
    )
    return union_all(
        [
            indexed,
            join_dimension(
                references, duplicate_hashes, ["hash"], "left_anti"
            ).withColumn("index", lit(0)),
        ]
    )


def _message_annotations(references: DataFrame, save: SaveFn) -> DataFrame:
    """Return the `call` each message responds to and its `problems`, for messages that have either."""
    kind, join_keys = col("kind"), ["chat", "id"]
    indexed = _with_occurrence_index(
        references.where(kind.isin(CALL, RESULT)).dropna(subset="id"), save
    )
    calls = indexed.where(kind == CALL).select(
        *join_keys, "index", struct("place", "rank", "name").alias("call")
    )
    results = indexed.where(kind == RESULT).select(*join_keys, "index", "place")
    # Join keys are unique and rows carry no message text, so AQE can size the hash tables evenly.
    links = save(
        calls.join(results.hint("shuffle_hash"), [*join_keys, "index"], "full")
    )

    # Classify unmatched results and dependencies using the first call with the same ID, if any.
    unmatched_results = links.where(col("call").isNull()).select(
        *join_keys, "place", lit(RESULT).alias("kind")
    )
    unresolved = save(
        unmatched_results.unionByName(
            references.where(kind == NEED).select(unmatched_results.columns)
        )
    )
    referenced_calls = join_dimension(
        references.where(kind == CALL),
        unresolved.select(*join_keys),
        join_keys,
        "left_semi",
    )
    with_first_call = join_dimension(
        unresolved,
        referenced_calls.groupBy(*join_keys).agg(F.min("place").alias("first")),
        join_keys,
    )
    is_unknown = col("first").isNull()
    link_problems = _problem_names(
        orphan_result=(kind == RESULT) & is_unknown,
        duplicate_result=(kind == RESULT) & ~is_unknown,
        unmet_dependency=(kind == NEED) & (is_unknown | (col("first") > col("place"))),
    )
    annotation_dfs = [
        links.dropna(subset=["call", "place"]).select("chat", "place", "call"),
        links.where(col("place").isNull()).select(
            "chat", "call.place", lit(["missing_result"]).alias("problems")
        ),
        with_first_call.select("chat", "place", link_problems.alias("problems")),
        references.where(size("problems") > 0).select("chat", "place", "problems"),
    ]
    problems = _merge_problems(collect_set("problems")).alias("problems")
    return (
        union_all(annotation_dfs)
        .groupBy("chat", "place")
        .agg(F.max("call").alias("call"), problems)
    )


def _build_fragments(messages: DataFrame) -> DataFrame:
    sorted_messages = sort_array(
        collect_set(struct("order", "message", "n_calls", "problems"))
    )
    fragments = messages.groupBy("conv_id", "fragment", "n_fragments", "spoilt").agg(
        sorted_messages.alias("listed")
    )
    prefix = when(col("fragment") == 0, '{"messages":[').otherwise(",")
    suffix = when(col("fragment") == col("n_fragments") - 1, "]}").otherwise("")
    problems = _merge_problems(col("listed.problems"))
    return fragments.select(
        "conv_id",
        "fragment",
        "n_fragments",
        size("listed").cast("long").alias("n_messages"),
        aggregate(
            "listed.n_calls", lit(0).cast("long"), lambda acc, n_calls: acc + n_calls
        ).alias("n_calls"),
        problems.alias("problems"),
        (~col("spoilt") & (size(problems) == 0)).alias("valid"),
        concat(prefix, array_join("listed.message", ","), suffix).alias("json"),
    )
