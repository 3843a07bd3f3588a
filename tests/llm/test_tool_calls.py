# All chat turns and tools in this file are synthetic test data.
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from civic_metrics.llm.json_schema import find_violations
from civic_metrics.llm.tool_calls import format_conversations
from tests.llm.support import collect_by_id, with_extra_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

TRIP_TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string"},
        "days": {"type": "integer", "minimum": 1, "maximum": 9},
        "unit": {"enum": ["c", 1, None]},
        "note": {"type": ["string", "null"]},
        "stops": {
            "type": "array",
            "items": {"required": ["at"], "properties": {"at": {"type": "number"}}},
        },
    },
}


def call(call_id, name="echo", **fields) -> str:
    return (
        f"<tool_call>{json.dumps({'name': name, 'id': call_id, **fields})}</tool_call>"
    )


def result(call_id, content="ok") -> tuple:
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def run_format_conversations(spark, rows, **options):
    tools = [
        ("trip", json.dumps(TRIP_TOOL_SCHEMA)),
        ("trip", json.dumps(TRIP_TOOL_SCHEMA)),
        ("echo", None),
        ("broken", "{"),
        (None, "{}"),
    ]
    turns = with_extra_columns(
        spark.createDataFrame(rows, TURN_SCHEMA), "place", "content", "calls", "name"
    )
    tools.append(("exotic", '{"dependentRequired": {}}'))
    return format_conversations(
        turns, spark.createDataFrame(tools, "name string, parameters string"), **options
    )


def to_canonical_json(messages: list[dict]) -> str:
    return json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )


def make_turn_rows(conversations) -> list[tuple]:
    return [
        (conv_id, turn, *row)
        for conv_id, rows in enumerate(conversations)
        for turn, row in enumerate(rows)
    ]


def test_validates_top_level_and_nested_arguments(spark):
    cases = {
        '{"city": "Pisa", "days": 2.0, "unit": null, "note": null, "stops": [{"at": 1.5}]}': [],
        "{}": ["required at $.city"],
        "[]": ["type at $"],
        "null": ["type at $"],
        '{"city": null}': ["type at $.city"],
        '{"city": 5, "days": "5"}': ["type at $.city", "type at $.days"],
        '{"city": "", "days": 0}': ["minimum at $.days"],
        '{"city": "", "days": 9.5}': ["type at $.days", "maximum at $.days"],
        '{"city": "", "days": true, "unit": "1"}': ["type at $.days", "enum at $.unit"],
        '{"city": "", "x.y": 1, "note": 1}': ["type at $.note", "unexpected at $.x.y"],
        '{"city": "", "stops": [{}, {"at": "noon"}]}': [
            "required at $.stops[0].at",
            "type at $.stops[1].at",
        ],
    }
    df = spark.createDataFrame([(value,) for value in cases], "value string")
    assert (
        dict(
            df.select(
                "value",
                find_violations(col("value"), lit(json.dumps(TRIP_TOOL_SCHEMA))),
            ).collect()
        )
        == cases
    )


def test_validates_combinators_refs_and_constraints_and_reports_unsupported_keywords(
    spark,
):
    nullable_schema = {
        "anyOf": [{"$ref": "#/$defs/a~1b"}, {"type": "null"}],
        "$defs": {"a/b": {"required": ["x"]}},
    }
    recursive_schema = {
        "properties": {"size": {"const": 1}, "parts": {"items": {"$ref": "#"}}}
    }
    string_schema = {"minLength": 2, "maxLength": 3, "pattern": "^é", "title": "a word"}
    one_of_schema = {"items": {"oneOf": [{"type": "integer"}, {"exclusiveMinimum": 2}]}}
    cases = [
        (nullable_schema, {"x": 1}, []),
        (nullable_schema, {}, ["anyOf at $"]),
        (
            recursive_schema,
            {"parts": [{"size": 1}, {"parts": [{"size": 2}]}]},
            ["const at $.parts[1].parts[0].size"],
        ),
        (string_schema, "é😀😀", []),
        (string_schema, "a", ["pattern at $", "minLength at $"]),
        (string_schema, "éabc", ["maxLength at $"]),
        (string_schema, 7, []),
        (one_of_schema, [2, 2.5, 3, 1.5], ["oneOf at $[2]", "oneOf at $[3]"]),
        (
            {"allOf": [{"minItems": 3}, {"uniqueItems": True}]},
            [1, 1],
            ["minItems at $", "uniqueItems at $"],
        ),
        ({"not": {"const": None}}, None, ["not at $"]),
        ({"not": {"const": None}, "exclusiveMaximum": 1}, 1, ["exclusiveMaximum at $"]),
        ({"pattern": "("}, "a", ["unsupported pattern at $"]),
        (
            {"anyOf": [{"$ref": "#"}, {"$ref": "other.json"}]},
            1,
            ["unsupported $ref at $"],
        ),
        (
            {"properties": {"a": {"multipleOf": 2}}},
            {"a": 3},
            ["unsupported multipleOf at $.a"],
        ),
    ]
    df = spark.createDataFrame(
        [(json.dumps(value), json.dumps(schema)) for schema, value, _ in cases]
    )
    assert [
        violations for violations, in df.select(find_violations(df[0], df[1])).collect()
    ] == [case[2] for case in cases]


def random_chat(rng: random.Random) -> list[dict]:
    """Generate messages with reused call IDs and out-of-order, duplicate or missing tool results."""

    def make_random_call(call_id: str) -> dict:
        dependencies = (
            {"depends_on": sorted(rng.sample("abcd", rng.randint(1, 2)))}
            if rng.random() < 0.3
            else {}
        )
        return {
            "id": call_id,
            "name": "echo",
            "arguments": {"n": rng.randrange(9)},
            **dependencies,
        }

    messages = []
    for _ in range(rng.randint(1, 4)):
        calls = list(map(make_random_call, rng.sample("abcd", rng.randint(1, 3))))
        result_ids = [
            tool_call["id"]
            for tool_call in calls
            for _ in range(rng.choice([0, *[1] * 12, 2]))
        ]
        messages += [
            {"role": "user", "content": "?"},
            {"role": "assistant", "content": "", "tool_calls": calls},
        ]
        for call_id in rng.sample(result_ids, len(result_ids)) + ["e"] * (
            rng.random() < 0.05
        ):
            payload = rng.choice(
                [{"content": str(rng.random())}, {"content": None, "is_error": True}]
            )
            messages.append({"role": "tool", "tool_call_id": call_id, **payload})
    return messages


def as_turn(message: dict) -> tuple[str, str]:
    if message["role"] == "tool":
        return "tool", json.dumps(
            {key: value for key, value in message.items() if key != "role"}
        )
    calls = [
        f"<tool_call>{json.dumps(tool_call)}</tool_call>"
        for tool_call in message.get("tool_calls", ())
    ]
    return message["role"], message["content"] + "".join(calls)


def link_tool_calls_reference(messages: list[dict]) -> tuple[str, list[str]]:
    result_turns, problems, messages_by_position, seen_ids = (
        defaultdict(list),
        set(),
        {},
        set(),
    )
    for turn, message in enumerate(messages):
        result_turns[message.get("tool_call_id")].append(turn)
        messages_by_position[turn, -1] = message
    for turn, message in enumerate(messages):
        pending, ordered = message.get("tool_calls", []), []
        while ready := [
            tool_call
            for tool_call in pending
            if not {c["id"] for c in pending} & {*tool_call.get("depends_on", ())}
        ]:
            pending, ordered = [
                tool_call for tool_call in pending if tool_call not in ready
            ], ordered + ready
        seen_ids |= {tool_call["id"] for tool_call in ordered + pending}
        for rank, tool_call in enumerate(ordered + pending):
            messages_by_position[turn, -1] = message | {"tool_calls": ordered + pending}
            dependency_errors = {
                "dependency_cycle": pending,
                "unmet_dependency": {*tool_call.get("depends_on", ())} - seen_ids,
            }
            problems |= {
                name
                for name, failed in (
                    dependency_errors
                    | {"missing_result": not result_turns[tool_call["id"]]}
                ).items()
                if failed
            }
            if result_turns[tool_call["id"]]:
                messages_by_position[turn, rank] = messages_by_position.pop(
                    (result_turns[tool_call["id"]].pop(0), -1)
                ) | {"name": "echo"}
    unmatched_ids = {
        call_id
        for call_id, remaining_turns in result_turns.items()
        if call_id and remaining_turns
    }
    problems |= {
        "duplicate_result" if call_id in seen_ids else "orphan_result"
        for call_id in unmatched_ids
    }
    return to_canonical_json(
        [messages_by_position[position] for position in sorted(messages_by_position)]
    ), sorted(problems)


def test_fragmented_random_chats_match_reference_implementation(spark):
    rng = random.Random(0)
    chats = [random_chat(rng) for _ in range(300)]
    rows = [
        (conv_id, 1000 * turn, *rest)
        for conv_id, turn, *rest in make_turn_rows(map(as_turn, chat) for chat in chats)
    ]
    fragments = defaultdict(list)
    for row in sorted(
        run_format_conversations(spark, rows + rows[::7], fragment_messages=8).collect()
    ):
        fragments[row.conv_id].append(row)
    for conv_id, chat in enumerate(chats):
        chat_fragments, (expected_json, expected_problems) = fragments[
            conv_id
        ], link_tool_calls_reference(chat)
        assert "".join(row.json for row in chat_fragments) == expected_json
        assert (
            sorted({problem for row in chat_fragments for problem in row.problems})
            == expected_problems
        )
        assert {(row.valid, row.n_fragments) for row in chat_fragments} == {
            (not expected_problems, (len(chat) + 7) // 8)
        }


def test_calls_and_results_are_linked_ordered_and_serialized_as_canonical_json(spark):
    calls = call("c", depends_on=["b", "a"])
    calls += call(
        "b", "trip", depends_on=["a"], arguments='{"days": 2, "city": "Forlì"}'
    )
    turns = [
        ("user", 'Plan "it"\n'),
        result("b", {"z": 1, "a": [2]}),
        (
            "assistant",
            f"On it. {calls}\n{call('a', arguments={'z': {'y': 1, 'x': None}, 'k': []})}",
        ),
        result("c"),
        ("user", "Well?"),
        result("a"),
    ]
    (row,) = run_format_conversations(spark, make_turn_rows([turns]) * 2).collect()
    expected_messages = [
        {"role": "user", "content": 'Plan "it"\n'},
        {
            "role": "assistant",
            "content": "On it.",
            "tool_calls": [
                {
                    "id": "a",
                    "name": "echo",
                    "arguments": {"z": {"y": 1, "x": None}, "k": []},
                },
                {
                    "id": "b",
                    "name": "trip",
                    "depends_on": ["a"],
                    "arguments": {"days": 2, "city": "Forlì"},
                },
                {"id": "c", "name": "echo", "depends_on": ["a", "b"], "arguments": {}},
            ],
        },
        {"role": "tool", "tool_call_id": "a", "name": "echo", "content": "ok"},
        {
            "role": "tool",
            "tool_call_id": "b",
            "name": "trip",
            "content": '{"a":[2],"z":1}',
        },
        {"role": "tool", "tool_call_id": "c", "name": "echo", "content": "ok"},
        {"role": "user", "content": "Well?"},
    ]
    assert row.json == to_canonical_json(expected_messages)
    assert (row.n_messages, row.n_calls, row.problems, row.valid) == (6, 3, [], True)


def test_reports_validation_errors_without_dropping_turns(spark):
    dependent_call = call("a", depends_on=["b"])
    cases = [
        ([("assistant", call("a"))], ["missing_result"]),
        ([result("a")], ["orphan_result"]),
        (
            [("assistant", call("a")), result("a"), result("a", "again")],
            ["duplicate_result"],
        ),
        ([("assistant", call("a") * 2), result("a")], ["duplicate_call"]),
        ([("assistant", call("a", "nothing")), result("a")], ["unknown_tool"]),
        ([("assistant", call("a", "broken")), result("a")], ["malformed_schema"]),
        (
            [("assistant", call("a", "trip")), result("a")],
            ["invalid_arguments: required at $.city"],
        ),
        (
            [("assistant", call("a", arguments="{oops")), result("a")],
            ["malformed_call"],
        ),
        ([("assistant", '<tool_call>{"id": ')], ["malformed_call"]),
        (
            [("assistant", "<tool_call></tool_call><tool_call>[1]</tool_call>")],
            ["malformed_call"],
        ),
        ([("tool", "plain words"), ("tool", None)], ["malformed_result"]),
        (
            [
                ("assistant", dependent_call + call("b", depends_on=["a"])),
                result("a"),
                result("b"),
            ],
            ["dependency_cycle"],
        ),
        (
            [
                ("assistant", dependent_call),
                result("a"),
                ("assistant", call("b")),
                result("b"),
            ],
            ["unmet_dependency"],
        ),
        (
            [
                ("assistant", call("a")),
                result("a"),
                ("assistant", call("b", depends_on=["a"])),
                result("b"),
            ],
            [],
        ),
        (
            [
                ("assistant", call("a")),
                result("a", "one"),
                ("assistant", call("a")),
                result("a", "two"),
            ],
            [],
        ),
        (
            [("assistant", call("a", "exotic")), result("a")],
            ["unsupported_schema: dependentRequired at $"],
        ),
        (
            [
                ("assistant", call("a")),
                ("tool", '{"tool_call_id": "a", "content": 1e400}'),
            ],
            ["number_out_of_range"],
        ),
        ([(None, "who?"), ("narrator", "me")], ["unknown_role"]),
        (
            [
                ("user", call("a")),
                ("assistant", None),
                ("user", ""),
                ("assistant", "x" * 2_000_000),
            ],
            [],
        ),
    ]
    rows = collect_by_id(
        run_format_conversations(spark, make_turn_rows(turns for turns, _ in cases)),
        "conv_id",
    )
    actual = [
        (len(json.loads(rows[conv_id].json)["messages"]), rows[conv_id].problems)
        for conv_id in range(len(cases))
    ]
    assert actual == [(len(turns), problems) for turns, problems in cases]


def test_fragments_concatenate_to_valid_json_for_any_length_and_turn_numbering(spark):
    long_chat = [("system", "Be brief."), *(("user", str(i)) for i in range(1099))]
    same_turn_rows = [(1, 7, "user", str(i)) for i in range(1500)]
    sparse_turn_rows = [(2, 1000, "user", "Why?"), (2, 2000, "assistant", "Because.")]
    dependency_chain_rows = [
        (
            3,
            0,
            "assistant",
            "".join(
                call(str(i), depends_on=[str(i + 1)][: 799 - i]) for i in range(800)
            ),
        )
    ]
    null_key_rows = [(None, None, "assistant", call("a")), (None, None, *result("a"))]
    texts = defaultdict(str)
    rows = (
        make_turn_rows([long_chat])
        + same_turn_rows
        + sparse_turn_rows
        + dependency_chain_rows
        + null_key_rows
    )
    for row in sorted(
        run_format_conversations(spark, rows).collect(), key=lambda row: row.fragment
    ):
        assert row.n_messages <= 1024 and row.valid == (row.conv_id != 3)
        texts[row.conv_id] += row.json
    chats = {conv_id: json.loads(text)["messages"] for conv_id, text in texts.items()}
    assert {conv_id: len(chat) for conv_id, chat in chats.items()} == {
        0: 1100,
        1: 1500,
        2: 2,
        3: 1,
        None: 2,
    }
    assert [(message["role"], message["content"]) for message in chats[0]] == long_chat
    assert [int(tool_call["id"]) for tool_call in chats[3][0]["tool_calls"]] == list(
        range(799, -1, -1)
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_empty_and_all_null_tables(spark, rows):
    assert run_format_conversations(spark, rows).count() == len(rows)
