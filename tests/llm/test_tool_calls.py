"""All conversation turns in these tests are synthetic."""

import json

import pytest

from gradehouse.llm.json_values import (
    canonical,
    parse,
    validate_schema,
    iter_violations,
)
from gradehouse.llm.tool_calls import format_conversations, link_tool_calls
from gradehouse.operators import skew
from tests.llm.rows import get_physical_plan, table, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    }
}
NESTED_LISTS_SCHEMA = {
    "anyOf": [{"type": "null"}, {"type": "array", "items": {"$ref": "#"}}]
}


def make_tool_call(call_id: str, *dependencies: str, **fields) -> str:
    block = {
        "name": "add",
        "id": call_id,
        "arguments": {"n": 1},
        "depends_on": dependencies,
        **fields,
    }
    return f"<tool_call>{json.dumps(block)}</tool_call>"


def results(*call_ids: str) -> str:
    return "".join(
        f'<tool_result>{{"id": "{i}", "content": 2.0}}</tool_result>' for i in call_ids
    )


def summarize_conversations(spark, rows: list) -> dict:
    linked = link_tool_calls(
        with_clashing_columns(table(spark, rows, TURNS_SCHEMA)), TOOL_SCHEMAS
    )
    conversations = {}
    for row in linked.orderBy("position").collect():
        item = json.loads(row.json)
        label = {"tool_call": "?", "tool_result": "!"}.get(row.kind, "") + item.get(
            "id", ""
        )
        conversations.setdefault(row.conv_id, []).append(
            " ".join([label or item["content"], *row.errors])
        )
    return conversations


def test_results_follow_their_calls_in_topological_order(spark):
    calls = (
        make_tool_call("d", "b", "c")
        + make_tool_call("c", "a")
        + make_tool_call("b", "a")
        + make_tool_call("a")
    )
    rows = [(1, 0, "tool", results("d", "a")), (1, 1, "user", "go")]
    rows += [
        (1, 2, "assistant", f"ok {calls}"),
        (1, 3, "assistant", make_tool_call("e", "d")),
    ]
    rows += [(1, 4, "tool", results("e", "b", "c"))]
    assert summarize_conversations(spark, rows) == {
        1: "go ok ?a !a ?c !c ?b !b ?d !d ?e !e".split()
    }


def test_reports_errors_without_dropping_items(spark):
    conversations = {
        1: (make_tool_call("a", name="drop"), results("a")),
        2: (make_tool_call("a", arguments={"n": True}), results("a")),
        3: (make_tool_call("a"), results("b")),
        4: (
            make_tool_call("a", "b") + make_tool_call("b", "a") + make_tool_call("c"),
            results("a", "b", "c"),
        ),
        5: (
            make_tool_call("a", "nowhere") + make_tool_call("b", "later"),
            results("a", "b", "later"),
        ),
        6: (make_tool_call("a") + make_tool_call("a"), results("a", "a")),
        7: ("<tool_call>{oops</tool_call>", "plain"),
    }
    rows = [(5, 2, "assistant", make_tool_call("later"))]
    for conv_id, (assistant_text, tool_text) in conversations.items():
        rows += [
            (conv_id, 0, "assistant", assistant_text),
            (conv_id, 1, "tool", tool_text),
        ]
    assert summarize_conversations(spark, rows) == {
        1: ["?a unknown_tool", "!a"],
        2: ["?a invalid_arguments $.n: type", "!a"],
        3: ["?a missing_result", "!b orphan_result"],
        4: ["?c", "!c", "?a dependency_cycle", "!a", "?b dependency_cycle", "!b"],
        5: [
            "?a unmet_dependency",
            "!a",
            "?b unmet_dependency",
            "!b",
            "?later",
            "!later",
        ],
        6: ["?a", "!a", "?a repeated_id", "!a"],
        7: ["<tool_call>{oops</tool_call> malformed_block", "plain malformed_block"],
    }


def test_parser_ignores_tags_in_strings_and_recovers_from_malformed_blocks(spark):
    result_json = json.dumps(
        {"id": "a", "content": f"write {results('x')} or </tool_result>"}
    )
    malformed = '<tool_call>{"id</tool_call>'
    rows = [
        (
            1,
            0,
            "assistant",
            malformed + make_tool_call("a", note=make_tool_call("x")) + malformed,
        )
    ]
    rows += [(1, 1, "tool", f"<tool_result>{result_json}</tool_result>")]
    assert summarize_conversations(spark, rows) == {
        1: [f"{malformed * 2} malformed_block", "?a", "!a"]
    }


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_VALUE_BYTES, 0])
def test_handles_edge_case_rows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "MAX_BROADCAST_VALUE_BYTES", broadcast_bytes)
    long_text = "é" * 1_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "tie"),
        (1, 0, "system", None),
    ] * 2
    rows += [(None, 0, None, long_text), (None, 1, "assistant", make_tool_call("a"))]
    rows += [(None, 2, "tool", results("a"))]
    expected = {1: ["", "tie", "last"], None: [f"{long_text} unknown_role", "?a", "!a"]}
    assert summarize_conversations(spark, rows) == expected


def test_equivalent_conversations_serialise_identically(spark):
    argument_variants = [{"n": 1, "é": []}, '{ "é":[], "n": 1e0 }']
    rows = [
        (n, 0, "assistant", make_tool_call("a", arguments=args))
        for n, args in enumerate(argument_variants)
    ]
    formatted = format_conversations(table(spark, rows, TURNS_SCHEMA), TOOL_SCHEMAS)
    assert "ShuffledHashJoin" in get_physical_plan(formatted)
    assert [row.json for row in formatted.collect()] == 2 * [
        '[{"arguments":{"n":1,"é":[]},"depends_on":[],"id":"a","name":"add","type":"tool_call"}]'
    ]


def test_large_conversation_is_split_across_tasks_and_parts(spark, as_if_large):
    rows = [(1, -1, "user", "go")] + [
        (1, n, "assistant", make_tool_call("same", turn=n)) for n in range(150)
    ]
    rows += [(1, n, "tool", results("same")) for n in range(150)]
    formatted = format_conversations(
        table(spark, rows, TURNS_SCHEMA), TOOL_SCHEMAS, part_items=100
    )
    parts = [json.loads(row.json) for row in formatted.orderBy("part").collect()]
    assert [len(items) for items in parts] == [101, 100, 100]
    assert [
        item["turn"] for items in parts for item in items if "turn" in item
    ] == list(range(150))
    assert {items[-1]["type"] for items in parts} == {"tool_result"}


def test_empty_table(spark):
    assert (
        format_conversations(table(spark, [], TURNS_SCHEMA), TOOL_SCHEMAS).collect()
        == []
    )


@pytest.mark.parametrize(
    ("schema", "good", "bad"),
    [
        (
            {"type": ["number", "null"], "exclusiveMinimum": 0, "maximum": 2},
            [None, 2],
            [0, 3],
        ),
        ({"type": "integer"}, [1], [True, 1.5]),
        ({"minLength": 2, "pattern": "^a"}, ["ab", 5], ["a", "ba"]),
        ({"enum": [1.0, "x"]}, [1, "x"], [True, "y"]),
        ({"items": {"const": 1}, "maxItems": 2}, [[], [1, 1]], [[2], [1, 1, 1]]),
        (
            {"properties": {"a": True}, "additionalProperties": False},
            [{"a": 1}],
            [{"b": 1}],
        ),
        (
            {"anyOf": [{"type": "string"}, {"type": "object", "required": ["a"]}]},
            ["s"],
            [{}, 1],
        ),
        ({"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]}, [4, 9], [5, 6]),
        ({"allOf": [{"multipleOf": 0.1}, {"not": {"const": 1}}]}, [0.3, 2], [0.35, 1]),
        (
            {"uniqueItems": True},
            [[1, True, "1"]],
            [[{"a": 1, "b": 2}, {"b": 2, "a": 1}]],
        ),
        (
            {"prefixItems": [{"type": "string"}], "items": False},
            [[], ["a"]],
            [[1], ["a", "b"]],
        ),
        ({"minProperties": 1, "maxProperties": 1}, [{"a": 1}], [{}, {"a": 1, "b": 2}]),
        (
            {"$defs": {"n": {"minimum": 0}}, "items": {"$ref": "#/$defs/n"}},
            [[0, 1]],
            [[0, -1]],
        ),
        (NESTED_LISTS_SCHEMA, [None, parse("[" * 100 + "]" * 100)], [[[None, [1]]]]),
    ],
)
def test_schema_keywords(schema, good, bad):
    validate_schema(schema)
    assert not any(list(iter_violations(value, schema)) for value in good)
    assert all(list(iter_violations(value, schema)) for value in bad)


def test_rejects_unsupported_schemas_and_json_values():
    unsupported_schemas = {
        "contains": {"properties": {"a": {"contains": {}}}},
        "propertyNames": {"$defs": {"a": {"not": {"propertyNames": {}}}}},
        "Not defined": {"items": {"$ref": "other.json"}},
        "without end": {"anyOf": [{"$ref": "#"}]},
    }
    for message, schema in unsupported_schemas.items():
        with pytest.raises(ValueError, match=message):
            validate_schema(schema)
    for text in ["NaN", "1e999", '"\\ud800"', "[" * 200 + "]" * 200, "[" * 100_000]:
        with pytest.raises(ValueError):
            parse(text)
    assert canonical(parse('{"b": 1.50, "a": -0.0}')) == '{"a":0,"b":1.5}'
