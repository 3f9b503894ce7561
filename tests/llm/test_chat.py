"""Test tool-call linking. All conversations, tools and errors are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import array_join, lit

from cohortmill.llm import chat, json_values
from tests.llm.support import get_executed_plan
from tests.support.frames import assert_same_rows, records

TURN_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string,"
    " tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
ADD = {
    "type": "object",
    "properties": {
        "terms": {
            "type": "array",
            "items": {"type": "integer", "minimum": 0},
            "maxItems": 3,
        }
    },
    "required": ["terms"],
    "additionalProperties": False,
}
TOOLS = {"add": ADD}
SHAPE_SCHEMA = {
    "oneOf": [{"properties": {"kind": {"const": kind}}} for kind in ("disc", "box")]
}
TREE_SCHEMA = {
    "$ref": "#/$defs/node",
    "$defs": {
        "node": {
            "properties": {
                "size": {"exclusiveMinimum": 0},
                "parts": {"items": {"$ref": "#/$defs/node"}},
            }
        }
    },
}


def call(call_id, *needs):
    return (
        call_id,
        "add",
        json.dumps({"terms": [{"$result": dependency_id} for dependency_id in needs]}),
    )


def make_tool_call_turn(conv_id, turn, *calls, text=None):
    return conv_id, turn, "assistant", text, list(calls), None


def make_tool_result_turn(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def run_linker(spark, rows):
    return chat.link_tool_calls(spark.createDataFrame(rows, TURN_SCHEMA), TOOLS)


def test_serializes_conversation_as_canonical_json_in_dependency_order(
    spark, no_broadcast
):
    events_df = run_linker(
        spark,
        [
            make_tool_result_turn(1, 2, "sum", "3"),
            make_tool_call_turn(
                1,
                1,
                call("sum", "one"),
                ("one", "add", ' { "terms" : [1.0, 2e0] } '),
                text="Voilà",
            ),
            make_tool_result_turn(1, 4, "one", "1"),
            (1, 3, "user", 'say "é"\n', None, None),
        ],
    )
    expected = (
        '{"messages":[{"content":"Voilà","role":"assistant"},'
        '{"role":"assistant","tool_call":{"arguments":{"terms":[1,2]},"id":"one","name":"add"}},'
        '{"content":"1","name":"add","role":"tool","tool_call_id":"one"},'
        '{"role":"assistant","tool_call":{"arguments":{"terms":[{"$result":"one"}]},"id":"sum","name":"add"}},'
        '{"content":"3","name":"add","role":"tool","tool_call_id":"sum"},'
        '{"content":"say \\"é\\"\\n","role":"user"}]}'
    )
    assert_same_rows(chat.build_transcripts(events_df), [(1, 0, expected, 6, 2, 0)])
    assert "ShuffledHashJoin" in get_executed_plan(events_df)


def test_reports_every_problem_without_dropping_events(spark):
    rows = [
        make_tool_call_turn(
            1,
            0,
            call("a", "b"),
            call("b", "a"),
            call("c", "later"),
            call("d", "nowhere"),
        ),
        make_tool_call_turn(1, 1, call("later", "c"), call("later")),
        make_tool_call_turn(
            2,
            1,
            ("e", "subtract", "{}"),
            ("f", "add", '{"terms": '),
            ("g", "add", None),
            call(None),
            None,
        ),
        *(
            make_tool_result_turn(1, 5, call_id)
            for call_id in ("a", "b", "c", "d", "later", "e", None)
        ),
        *(
            make_tool_result_turn(2, turn, call_id)
            for turn, call_id in ((0, "e"), (2, "f"), (3, "f"))
        ),
    ]
    expected = [
        *((1, "call", call_id, "cyclic_dependency") for call_id in "ab"),
        *((1, "call", call_id, "unmet_dependency") for call_id in "cd"),
        (1, "call", "later", ""),
        (1, "call", "later", "duplicate_id"),
        (2, "call", "e", "unknown_tool"),
        (2, "call", "f", "malformed_arguments"),
        (2, "call", "g", "invalid_arguments $.terms: required,unanswered"),
        (2, "call", None, "missing_id,unanswered"),
        *((1, "result", call_id, "") for call_id in ("a", "b", "c", "d", "later")),
        *((1, "result", call_id, "orphan") for call_id in ("e", None)),
        (2, "result", "e", "before_call"),
        (2, "result", "f", ""),
        (2, "result", "f", "duplicate_result"),
    ]
    assert_same_rows(
        run_linker(spark, rows).select(
            "conv_id", "kind", "call_id", array_join("problems", ",")
        ),
        expected,
    )


def test_splits_large_conversation_into_parts_in_topological_order(spark, no_broadcast):
    rng = random.Random(1)
    rows = [(2, 0, "user", "short", None, None)]
    call_ids = []
    for turn in range(300):
        calls = []
        for call_id in (f"{turn}-{n}" for n in range(5)):
            calls.append(
                call(call_id, *rng.sample(call_ids[-8:], min(len(call_ids), 2)))
            )
            call_ids.append(call_id)
            rows.append(make_tool_result_turn(1, 1000 + rng.randrange(1000), call_id))
        rows.append(make_tool_call_turn(1, turn, *rng.sample(calls, 5)))
    parts = records(
        chat.build_transcripts(run_linker(spark, rows), max_events=700).orderBy(
            "conv_id", "part"
        )
    )
    assert [(row["part"], row["n_events"]) for row in parts] == [
        *enumerate([700] * 4 + [200]),
        (0, 1),
    ]

    messages = [
        message for row in parts[:-1] for message in json.loads(row["json"])["messages"]
    ]
    completed_ids = set()
    for request, response in zip(messages[::2], messages[1::2]):
        assert (
            json_values.references(request["tool_call"]["arguments"]) <= completed_ids
        )
        assert request["tool_call"]["id"] == response[
            "tool_call_id"
        ] and "problems" not in {*request, *response}
        completed_ids.add(response["tool_call_id"])


def reference_linker(rows):
    """Return each conversation's ordered (kind, ID or text) events. Assumes independent calls and distinct turns."""
    conversations = {}
    for conv_id in {row[0] for row in rows}:
        conv_rows, slots = (
            sorted((row for row in rows if row[0] == conv_id), key=lambda row: row[1]),
            {},
        )
        for _, turn, role, text, calls, _ in conv_rows:
            slots |= {
                (turn, position, call[0]): [("call", call[0])]
                for position, call in enumerate(calls or ())
            }
            slots |= {(turn, 0, None): [("message", text)]} if role == "user" else {}
        for _, turn, _, text, _, call_id in (
            row for row in conv_rows if row[2] == "tool"
        ):
            candidates = [slot for slot in slots if slot[2] == call_id]
            slot = max(
                (slot for slot in candidates if slot[0] < turn),
                default=min(candidates, default=(turn, 0, None)),
            )
            slots.setdefault(slot, []).append(("result", text))
        conversations[conv_id] = [
            event for slot in sorted(slots) for event in slots[slot]
        ]
    return conversations


def test_random_logs_with_reused_ids_match_reference_and_keep_calls_with_results(
    spark, no_broadcast
):
    rng = random.Random(2)
    call_ids = [f"call_{n}" for n in range(3)]

    def make_random_turn(conv_id, turn):
        call_turn = make_tool_call_turn(
            conv_id, turn, *map(call, rng.sample(call_ids, rng.randint(1, 2)))
        )
        result_turn = make_tool_result_turn(
            conv_id, turn, rng.choice(call_ids), f"result {turn}"
        )
        return rng.choice(
            [
                (conv_id, turn, "user", f"question {turn}", None, None),
                call_turn,
                result_turn,
                result_turn,
            ]
        )

    def to_event(message):
        if "tool_call" in message:
            return "call", message["tool_call"]["id"]
        return "result" if message["role"] == "tool" else "message", message["content"]

    rows = [
        make_random_turn(conv_id, turn)
        for conv_id in range(40)
        for turn in range(1 + conv_id)
    ]
    actual = {}
    parts = records(
        chat.build_transcripts(run_linker(spark, rows), max_events=7).orderBy(
            "conv_id", "part"
        )
    )
    for part in parts:
        messages = json.loads(part["json"])["messages"]
        assert messages[0]["role"] != "tool" or messages[0]["problems"] == ["orphan"]
        actual.setdefault(part["conv_id"], []).extend(map(to_event, messages))
    assert actual == reference_linker(rows) and len(parts) > 100


def test_flags_deeply_nested_arguments_unless_max_depth_is_raised(spark):
    nested_json = "[" * 64 + '{"$result": "absent"}' + "]" * 64
    turns_df = spark.createDataFrame(
        [
            make_tool_call_turn(1, 0, ("a", "any", nested_json)),
            make_tool_result_turn(1, 1, "a"),
        ],
        TURN_SCHEMA,
    )
    for options, problem in (
        ({}, "arguments_too_deep"),
        ({"max_depth": 66}, "unmet_dependency"),
    ):
        events_df = chat.link_tool_calls(turns_df, {"any": {}}, **options)
        assert events_df.filter("kind = 'call'").first().problems == [problem]


def test_edge_case_rows_without_tool_columns(spark):
    long_text = "x" * 2_000_000
    rows = [
        (None, 1, None, None),
        (None, None, "user", long_text),
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
    ]
    turns_df = spark.createDataFrame(
        [*rows, rows[-1]], "conv_id int, turn int, role string, text string"
    )
    conflicting_df = turns_df.withColumns(
        dict.fromkeys(["origin", "content", "kind", "problems"], lit("own"))
    )
    actual_df, expected_df = (
        chat.build_transcripts(chat.link_tool_calls(df, {}))
        for df in (conflicting_df, turns_df.repartition(3))
    )
    assert_same_rows(actual_df, expected_df)
    texts = {
        row["conv_id"]: [
            message["content"] for message in json.loads(row["json"])["messages"]
        ]
        for row in records(actual_df)
    }
    assert texts[None] == [long_text, ""] and sorted(texts[1]) == ["a", "b", "b"]
    assert chat.build_transcripts(run_linker(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("text", "schema", "faults"),
    [
        ('{"terms": [0, 1.0]}', ADD, []),
        (
            '{"terms": [true, -1, 0.5]}',
            ADD,
            ["$.terms[0]: type", "$.terms[1]: minimum", "$.terms[2]: type"],
        ),
        (
            '{"terms": [1, 1, 1, 1], "more": 1}',
            ADD,
            ["$.more: not allowed", "$.terms: maxItems"],
        ),
        ("[]", ADD, ["$: type"]),
        ("true", {"enum": [1.0, "true"]}, ["$: enum"]),
        ("1", {"enum": [1.0, "true"]}, []),
        (
            '"ab"',
            {"type": ["string", "null"], "pattern": "^b", "minLength": 3},
            ["$: minLength", "$: pattern"],
        ),
        ("2", {"anyOf": [{"type": "string"}, {"maximum": 1}]}, ["$: anyOf"]),
        ('{"kind": "box"}', SHAPE_SCHEMA, []),
        ('{"kind": "cone"}', SHAPE_SCHEMA, ["$: oneOf"]),
        ("{}", SHAPE_SCHEMA, ["$: oneOf"]),
        ('{"kind": {"$result": "a"}}', SHAPE_SCHEMA, []),
        (
            '{"size": 1, "parts": [{"parts": [{"size": 0}]}]}',
            TREE_SCHEMA,
            ["$.parts[0].parts[0].size: exclusiveMinimum"],
        ),
        (
            "[1, 1.0]",
            {"allOf": [{"uniqueItems": True}, {"uniqueItems": False}]},
            ["$: uniqueItems"],
        ),
        ("[1, true]", {"uniqueItems": True, "$ref": "#"}, []),
        ("{}", {"minProperties": 1, "const": None}, ["$: const", "$: minProperties"]),
    ],
)
def test_schema_violations(text, schema, faults):
    assert list(json_values.iter_violations(json_values.parse(text), schema)) == faults


def test_rejects_json_without_canonical_form_and_unsupported_schemas():
    for text in (
        '{"a": 1, "a": 2}',
        "NaN",
        "1e999",
        '"\\ud800"',
        "[" * 70 + "]" * 70,
        "[" * 100_000,
    ):
        with pytest.raises(ValueError):
            json_values.parse(text)
    for schema in (SHAPE_SCHEMA, TREE_SCHEMA):
        json_values.validate_schema(schema)
    with pytest.raises(ValueError, match="contains"):
        json_values.validate_schema(
            {"properties": {"a": {"oneOf": [{"contains": {}}]}}}
        )
    with pytest.raises(ValueError, match="does not define"):
        json_values.validate_schema({"items": {"$ref": "#/$defs/absent"}})
