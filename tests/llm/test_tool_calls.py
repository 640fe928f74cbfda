"""Tests for linking, ordering, validating and serializing tool calls. All chats are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from feedmill.llm.queries import formatted_chats
from feedmill.llm.tool_arguments import check_schema, parse_arguments, find_violations
from feedmill.llm.tool_calls import format_conversations, link_tool_calls
from tests.comparing import query

TURN_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string,"
    " tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
FIND_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "q": {"type": ["string", "null"]},
        "n": {"type": "integer", "minimum": 1, "maximum": 9},
        "in": {"type": "array", "items": {"enum": ["web", 1]}},
    },
    "required": ["q"],
    "additionalProperties": False,
}
TOOLS = {"find": FIND_TOOL_SCHEMA}


def make_find_call(call_id: str | None, depends_on: str | None = None) -> tuple:
    return (
        call_id,
        "find",
        json.dumps({"q": {"$ref": depends_on} if depends_on else "x"}),
    )


def make_tool_call_turn(*calls: tuple) -> tuple:
    return "assistant", None, list(calls), None


def result(call_id: str | None, text: str = "ok") -> tuple:
    return "tool", text, None, call_id


def make_text_turn(role: str | None, text: str | None) -> tuple:
    return role, text, None, None


@pytest.fixture
def chats(table):
    def make_turns_df(*conversations: list[tuple]):
        rows = [
            (conv_id, i, *turn)
            for conv_id, chat in enumerate(conversations)
            for i, turn in enumerate(chat)
        ]
        return table(random.Random(1).sample(rows, len(rows)), TURN_SCHEMA)

    return make_turns_df


def test_results_follow_calls_in_dependency_order(chats):
    first_call = ("a", "find", '{ "q": "caf\\u00e9",  "n": 2.0 }')
    chat = [
        result("b", "B"),
        make_tool_call_turn(make_find_call("b", "a"), first_call),
        make_text_turn("assistant", 'a "b"\n'),
    ]
    row = format_conversations(chats([*chat, result("a")]), TOOLS).first()
    assert (row.n_messages, row.n_calls, row.problems) == (4, 2, [])
    assert row.json == (
        '{"messages":[{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"n":2,"q":"café"},"id":"a","name":"find"},'
        '{"arguments":{"q":{"$ref":"a"}},"id":"b","name":"find"}]},'
        '{"content":"ok","role":"tool","tool_call_id":"a"},'
        '{"content":"B","role":"tool","tool_call_id":"b"},'
        '{"content":"a \\"b\\"\\n","role":"assistant"}]}'
    )


def test_reports_validation_errors_without_dropping_turns(chats):
    cases = {
        "": [
            make_tool_call_turn(make_find_call("a")),
            result("a"),
            make_tool_call_turn(make_find_call("b", "a")),
            result("b"),
        ],
        "unknown_tool": [make_tool_call_turn(("a", "seek", "{}")), result("a")],
        "malformed_arguments": [
            make_tool_call_turn(("a", "find", '{"q": ')),
            result("a"),
        ],
        "invalid_arguments $.q required": [
            make_tool_call_turn(("a", "find", "{}")),
            result("a"),
        ],
        "missing_result": [make_tool_call_turn(make_find_call("a"))],
        "duplicate_call_id": [
            make_tool_call_turn(make_find_call("a")),
            result("a"),
            make_tool_call_turn(make_find_call("a")),
        ],
        "orphan_result": [result("a")],
        "duplicate_result": [
            make_tool_call_turn(make_find_call("a")),
            result("a"),
            result("a", "again"),
        ],
        "circular_reference": [
            make_tool_call_turn(make_find_call("a", "b"), make_find_call("b", "a")),
            result("a"),
            result("b"),
        ],
        "unresolved_reference": [
            make_tool_call_turn(make_find_call("a", "b")),
            result("a"),
            make_tool_call_turn(make_find_call("b")),
            result("b"),
        ],
        "missing_result,orphan_result": [
            make_tool_call_turn(make_find_call(None)),
            result(None),
        ],
        "malformed_arguments,missing_result,unknown_tool": [make_tool_call_turn(None)],
    }
    rows = (
        format_conversations(chats(*cases.values()), TOOLS).orderBy("conv_id").collect()
    )
    assert [",".join(row.problems) for row in rows] == list(cases)
    assert [len(json.loads(row.json)["messages"]) for row in rows] == list(
        map(len, cases.values())
    )


def test_splits_long_conversation_into_parts(table):
    rows = [
        (1, turn * 10**9, *make_text_turn("user", str(turn))) for turn in range(250)
    ]
    parts = (
        format_conversations(table(rows, TURN_SCHEMA), TOOLS, 100)
        .orderBy("part")
        .collect()
    )
    assert [(row.part, row.n_messages) for row in parts] == [
        (0, 100),
        (1, 100),
        (2, 50),
    ]
    texts = [
        message["content"]
        for row in parts
        for message in json.loads(row.json)["messages"]
    ]
    assert texts == [str(turn) for turn in range(250)]


def test_handles_nulls_ties_duplicates_and_conflicting_columns(table):
    long_text = "é" * 2_000_000
    turns = [
        (None, *make_text_turn(None, None)),
        (5, *result("a", long_text)),
        (1, *make_tool_call_turn(make_find_call("a"))),
    ]
    turns += [
        (2, *make_text_turn("user", "")),
        (2, *make_text_turn("user", "")),
        (2, *make_text_turn("user", "tie")),
    ]
    conflicting_columns = dict.fromkeys(
        ["conv", "place", "id", "message", "position", "problems"], F.lit("x")
    )
    turns_df = table([(None, *turn) for turn in turns], TURN_SCHEMA).withColumns(
        conflicting_columns
    )
    linked_rows = link_tool_calls(turns_df, TOOLS).orderBy("position").collect()
    assert [(row.position, row.turn) for row in linked_rows] == list(
        enumerate([1, 5, 2, 2, None])
    )
    assert json.loads(linked_rows[1].message)["content"] == long_text
    assert linked_rows[4].message == '{"content":null,"role":null}'
    assert not any(row.problems for row in linked_rows)


def test_plain_chats_round_trip_through_json(spark, corpus):
    reference_sql = """
        SELECT conv_id, list({'content': text, 'role': role} ORDER BY turn) AS messages
        FROM (SELECT DISTINCT * FROM conversations) GROUP BY conv_id"""
    actual = {
        row.conv_id: json.loads(row.json)
        for row in formatted_chats(spark, corpus).collect()
    }
    assert actual == {row.pop("conv_id"): row for row in query(corpus, reference_sql)}


@pytest.mark.parametrize(
    ("arguments", "faults"),
    [
        ({"q": None, "n": 9, "in": ["web", 1, {"$ref": "a"}]}, []),
        ({"q": 1, "n": True}, ["$.q type", "$.n type"]),
        ({"q": "", "n": 0, "in": [True]}, ["$.n range", "$.in[0] enum"]),
        ({"$ref": "a"}, ["$.q required", "$.$ref unexpected"]),
    ],
)
def test_validates_arguments_against_schema(arguments, faults):
    assert list(find_violations(arguments, FIND_TOOL_SCHEMA)) == faults


def test_arguments_without_a_canonical_form_are_malformed():
    texts = [
        None,
        "",
        "[]",
        '{"a": NaN}',
        '{"a": 1e999}',
        '{"a": "\\ud800"}',
        '{"a":' * 10**6,
    ]
    assert [parse_arguments(text) for text in texts] == [None] * len(texts)


def test_rejects_schema_with_unsupported_keyword():
    unsupported_schema = {"type": "object", "patternProperties": {"^a": False}}
    for schema in (
        {"properties": {"q": unsupported_schema}},
        {"anyOf": [True, {"not": unsupported_schema}]},
    ):
        with pytest.raises(ValueError, match="patternProperties"):
            check_schema(schema)


@pytest.mark.parametrize(
    ("schema", "good", "bad", "fault"),
    [
        ({"const": [1]}, [1], [True], "const"),
        ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, 0.5, 1, "range"),
        ({"multipleOf": 0.1}, 0.3, 0.35, "multiple"),
        ({"minLength": 2, "maxLength": 2}, "é😀", "abc", "size"),
        ({"minItems": 1}, [None], [], "size"),
        ({"pattern": "^[A-Z]{3}$", "format": "currency"}, "EUR", "euro", "pattern"),
        (
            {"uniqueItems": True},
            [1, True],
            [{"a": 1, "b": 2}, {"b": 2, "a": 1}],
            "repeated",
        ),
        ({"anyOf": [{"type": "string"}, {"type": "null"}]}, None, 3, "anyOf"),
        ({"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]}, 4, 6, "oneOf"),
        ({"allOf": [{"minimum": 1}, {"maximum": 2}]}, 2, 3, "range"),
        ({"not": {"const": ""}}, "a", "", "not"),
    ],
)
def test_each_keyword_accepts_valid_value_and_reports_violation(
    schema, good, bad, fault
):
    tool_schema = {"properties": {"x": schema}}
    check_schema(tool_schema)
    violations = [
        list(find_violations({"x": value}, tool_schema))
        for value in (good, {"$ref": "a"}, bad)
    ]
    assert violations == [[], [], [f"$.x {fault}"]]
