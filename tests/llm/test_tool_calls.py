"""Tests for tool-call linking and argument validation. All chat turns and tools here are synthetic."""

import json

import pytest

from doortime.llm.json_schema import schema_violations
from doortime.llm.tool_calls import MESSAGE_SCHEMA, format_conversations
from doortime.sources.scratch import stage
from doortime.sources.tables import dataframe_from_rows
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import collect_column

TOOLS = {
    "find": {"type": "object", "properties": {"n": {"type": "integer"}}},
    "any": {},
}


def make_tool_request(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, None, list(calls)


def make_tool_call(call_id, *depends_on, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_tool_response(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, call_id, None


def make_text_message(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


MESSAGES = [
    make_text_message(1, 0, "go"),
    make_tool_request(
        1,
        1,
        make_tool_call("d", "b", "c"),
        make_tool_call("c", "a"),
        make_tool_call("b", "a"),
        make_tool_call("a"),
    ),
    *(
        make_tool_response(1, turn, call_id)
        for turn, call_id in zip((2, 3, 4, 9), "dbca")
    ),
    make_tool_request(1, 5, make_tool_call("e", "a")),
    make_tool_response(1, 6, "e"),
    make_tool_request(
        2,
        0,
        make_tool_call(
            "a",
            name="find",
            arguments='{ "z": {"y": [1.50, null], "x": "\\u00e9"}, "n": 2.0 }',
        ),
    ),
    make_tool_response(2, 1, "a", 'a "quote"\n'),
    make_tool_request(
        3,
        0,
        make_tool_call("a", "b"),
        make_tool_call("b", "a"),
        make_tool_call("c", "later"),
        make_tool_call("d", "nowhere"),
        make_tool_call(None),
        None,
    ),
    make_tool_request(
        3,
        1,
        make_tool_call("a"),
        make_tool_call("later", name="find", arguments='{"n": "two"}'),
        make_tool_call("f", name=None, arguments=None),
    ),
    make_tool_request(3, 2, make_tool_call("g", arguments='{"n": ')),
    *(
        make_tool_response(3, turn, call_id)
        for turn, call_id in enumerate(
            ["a", "b", "c", "d", "later", "f", "a", "zz", None], 3
        )
    ),
    *(
        make_text_message(None, turn, text, None)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, prose(0, 50_000)])
    ),
    *(
        make_text_message(5, turn, text)
        for turn, text in [(None, "last"), (1, "tie"), (1, "other tie"), (-1, "first")]
    ),
]


@pytest.fixture(scope="module")
def parts(spark) -> list:
    messages_df = with_conflicting_columns(
        dataframe_from_rows(spark, MESSAGES, MESSAGE_SCHEMA)
    )
    return sorted(format_conversations(messages_df, TOOLS).collect(), key=str)


@pytest.fixture(scope="module")
def formatted(parts) -> dict:
    return {part.conv_id: part for part in parts if part.first_turn is not None}


def test_calls_are_topologically_sorted_and_paired_with_results(formatted):
    order = [
        f"{event['role']} {event.get('id', '')}".strip()
        for event in json.loads(formatted[1].json)
    ]
    pairs = [[f"tool_call {call_id}", f"tool {call_id}"] for call_id in "acbde"]
    assert order == [
        "user",
        "assistant",
        *pairs[0],
        *pairs[1],
        *pairs[2],
        *pairs[3],
        "assistant",
        *pairs[4],
    ]
    assert (formatted[1].n_events, formatted[1].n_calls, formatted[1].faults) == (
        13,
        5,
        [],
    )


def test_json_is_canonical_at_every_nesting_level(formatted):
    assert '"arguments":{"n":2,"z":{"x":"é","y":[1.5,null]}}' in formatted[2].json
    for conv_id in (1, 2, 3):
        text = formatted[conv_id].json
        assert text == json.dumps(
            json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )


def test_flags_invalid_events_without_dropping_them(formatted):
    events = json.loads(formatted[3].json)
    assert len(events) == 3 + 9 + 9
    assert [
        (event["id"], *event["faults"]) for event in events if event.get("faults")
    ] == [
        ("c", "unknown_dependency"),
        ("d", "unknown_dependency"),
        (None, "missing_id"),
        ("a", "cyclic_dependency"),
        ("b", "cyclic_dependency"),
        ("a", "duplicate_id"),
        ("later", "$.n: type"),
        ("f", "unknown_tool"),
        ("g", "malformed_arguments", "missing_result"),
        ("a", "duplicate_result"),
        ("zz", "orphan_result"),
        (None, "orphan_result"),
    ]


def test_handles_nulls_tied_turns_and_edge_case_texts(parts, formatted):
    texts = [*EDGE_CASE_TEXTS, prose(0, 50_000)]
    assert json.loads(formatted[None].json) == [
        {"content": text, "role": None} for text in texts
    ]
    first, *ties = (event["content"] for event in json.loads(formatted[5].json))
    assert (first, sorted(ties), len(parts)) == ("first", ["other tie", "tie"], 6)
    assert [part.json for part in parts if part.first_turn is None] == [
        '[{"content":"last","role":"user"}]'
    ]


def test_output_is_independent_of_duplicates_and_input_order(spark, parts, native_only):
    duplicated_df = dataframe_from_rows(
        spark, MESSAGES[::-1] + MESSAGES, MESSAGE_SCHEMA
    ).repartition(3)
    assert (
        sorted(
            stage(format_conversations(duplicated_df, TOOLS), "chats").collect(),
            key=str,
        )
        == parts
    )


def test_splits_large_conversation_into_bounded_parts_without_data_loss(spark):
    rows = [make_text_message(1, turn, str(turn)) for turn in range(1, 100)] + [
        make_text_message(1, 50, f"50 {n}") for n in range(300)
    ]
    rows += [
        make_tool_request(1, 0, make_tool_call("a")),
        *(make_tool_response(1, turn, "a", str(turn)) for turn in range(100, 300)),
    ]
    parts = format_conversations(
        dataframe_from_rows(spark, rows, MESSAGE_SCHEMA), TOOLS, turns_per_part=10
    ).collect()
    events = [event for part in sorted(parts) for event in json.loads(part.json)]
    turns = [int(event["content"].split()[0]) for event in events[2:]]
    assert turns == [100, *range(1, 50), *[50] * 301, *range(51, 100), *range(101, 300)]
    assert max(part.n_events for part in parts) < 70


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(
            dataframe_from_rows(spark, [], MESSAGE_SCHEMA), {}
        ).collect()
        == []
    )


def test_validates_each_supported_json_schema_keyword(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
            "s": {"type": "string", "minLength": 2, "maxLength": 3, "pattern": "^[aé]"},
            "it's": {"enum": ["a", 1, None, {"b": 1, "a": 2}]},
            "list": {
                "minItems": 1,
                "maxItems": 2,
                "items": {"additionalProperties": {"type": "boolean"}},
            },
        },
    }
    cases = {
        '{"n": null, "s": "ééé", "it\'s": {"a": 2.0, "b": 1}, "list": [{"k": true}, 5]}': [],
        "[1]": ["$: type"],
        '{"other": 1}': ["$.n: required", "$: additionalProperties"],
        '{"n": "1", "it\'s": "1", "list": []}': [
            "$.n: type",
            "$.it's: enum",
            "$.list: minItems",
        ],
        '{"n": 0.5, "s": "b"}': [
            "$.n: type",
            "$.n: minimum",
            "$.s: minLength",
            "$.s: pattern",
        ],
        '{"n": 1e1, "s": "abcd"}': ["$.n: maximum", "$.s: maxLength"],
        '{"n": 9, "list": [{"k": 1}, {"k": "true"}, {}]}': [
            "$.list: maxItems",
            "$.list[].*: type",
        ],
    }
    cases_df = dataframe_from_rows(spark, enumerate(cases), "row_no int, json string")
    violations_df = cases_df.selectExpr(
        "row_no", f"{schema_violations('parse_json(json)', schema)} AS found"
    )
    assert collect_column(violations_df, "found") == list(cases.values())
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations("value", {"oneOf": []})
