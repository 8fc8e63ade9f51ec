"""Tests for linking, ordering, validating and serialising tool calls. All chat turns are synthetic."""

import json
from itertools import permutations
from random import Random

import pytest

from loanloom.llm.chat import (
    MESSAGE_SCHEMA,
    build_conversation_report,
    format_chats,
    topological_order,
    build_transcripts,
)
from loanloom.llm.json_values import (
    canonical,
    parse_json,
    check_schema_supported,
    iter_schema_violations,
)
from tests.results import sort_rows

WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string"},
        "days": {"type": "integer", "maximum": 7},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_SCHEMA, "clock": {"type": "object"}}


def make_tool_call(call_id, *depends_on, name="clock", arguments=None) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def assistant_message(conv_id, turn, *calls) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def tool_message(conv_id, turn, call_id, text="done") -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def format_messages(spark, messages: list[tuple]):
    messages_df = spark.createDataFrame(messages, MESSAGE_SCHEMA).coalesce(2)
    return format_chats(
        messages_df.selectExpr("*", "0 AS step", "'extra' AS json", "1 AS row"), TOOLS
    )


def test_topological_order_is_lexicographically_smallest():
    rng = Random(1)
    for _ in range(200):
        deps = [[m for m in range(5) if rng.random() < 0.12] for _ in range(5)]
        order, blocked = topological_order(
            [make_tool_call(str(n), *map(str, deps[n])) for n in range(5)]
        )
        candidates = (
            p for size in range(5, -1, -1) for p in permutations(range(5), size)
        )
        expected = next(
            p
            for p in candidates
            if all(set(deps[n]) <= set(p[:i]) for i, n in enumerate(p))
        )
        assert (tuple(order), set(blocked)) == (expected, set(range(5)) - set(expected))


def test_equivalent_json_has_same_canonical_form():
    texts = (
        '{"b": [1.0, 2.50, 1e2], "a": "\\u00e9\\n"}',
        '{ "a":"é\\n","b":[1,2.5,100] }',
    )
    assert {canonical(parse_json(text)) for text in texts} == {
        '{"a":"é\\n","b":[1,2.5,100]}'
    }


@pytest.mark.parametrize(
    "text", ['{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "{", "[" * 10**5], ids=len
)
def test_parse_json_rejects_input_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_json(text)


@pytest.mark.parametrize(
    ("schema", "fitting", "breaking", "violation"),
    [
        ({"type": "integer"}, 1, True, "$: type"),
        ({"type": ["number", "null"]}, None, "1", "$: type"),
        ({"enum": [1.0, "a"]}, 1, True, "$: enum"),
        ({"const": None}, None, 0, "$: const"),
        ({"anyOf": [{"type": "string"}, {"minimum": 2}]}, 2, 1, "$: anyOf"),
        ({"pattern": "^a", "maxLength": 2}, "ab", "abc", "$: maxLength"),
        ({"pattern": "^a"}, 5, "ba", "$: pattern"),
        ({"minItems": 1}, [0], [], "$: minItems"),
        ({"items": {"maximum": 3}}, [3], [3, 3.5], "$[1]: maximum"),
        (WEATHER_SCHEMA, {"city": ""}, {}, "$.city: required"),
        (
            WEATHER_SCHEMA,
            {"city": "", "days": 7},
            {"city": "", "x": 1},
            "$.x: not allowed",
        ),
    ],
)
def test_schema_keywords_are_enforced(schema, fitting, breaking, violation):
    assert not list(iter_schema_violations(fitting, schema))
    assert list(iter_schema_violations(breaking, schema)) == [violation]


def test_unsupported_schema_keyword_is_rejected():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema_supported({"properties": {"a": {"oneOf": []}}})


def test_results_follow_their_calls_in_dependency_order(spark):
    weather_call = make_tool_call(
        "w", "c", name="weather", arguments='{"days": 2.0, "city": "Tromsø"}'
    )
    messages = [
        tool_message(1, 3, "w", "rain"),
        (1, 4, "assistant", "Rain.", None, None),
        tool_message(1, 9, "c", "noon"),
        assistant_message(1, 2, weather_call, make_tool_call("c")),
        (1, 1, "user", 'Say "when"', [], None),
    ]
    calls_json = (
        '{"arguments":{},"id":"c","name":"clock"},'
        '{"arguments":{"city":"Tromsø","days":2},"depends_on":["c"],"id":"w","name":"weather"}'
    )
    assert sort_rows(
        format_messages(spark, messages).select("turn", "step", "json", "problems")
    ) == [
        (1, 0, '{"content":"Say \\"when\\"","role":"user"}', []),
        (2, 0, f'{{"content":"","role":"assistant","tool_calls":[{calls_json}]}}', []),
        (2, 1, '{"content":"noon","role":"tool","tool_call_id":"c"}', []),
        (2, 2, '{"content":"rain","role":"tool","tool_call_id":"w"}', []),
        (4, 0, '{"content":"Rain.","role":"assistant"}', []),
    ]


def test_reports_all_validation_errors_without_dropping_messages(spark):
    def make_exchange(conv_id, *calls) -> list[tuple]:
        return [
            assistant_message(conv_id, 1, *calls),
            *(tool_message(conv_id, 2, c["id"]) for c in calls),
        ]

    cases = {
        1: ([assistant_message(1, 1, make_tool_call("a"), None)], ["missing_result"]),
        2: ([tool_message(2, 1, "a")], ["unmatched_result"]),
        3: (
            [*make_exchange(3, make_tool_call("a"))] * 2,
            ["duplicate_call", "missing_result", "unmatched_result"],
        ),
        4: (
            make_exchange(4, make_tool_call("a", "b"), make_tool_call("b", "a")),
            ["dependency_cycle"] * 2,
        ),
        5: (make_exchange(5, make_tool_call("a", "nowhere")), ["unknown_dependency"]),
        6: (make_exchange(6, make_tool_call("a", name=None)), ["unknown_tool"]),
        7: (
            make_exchange(7, make_tool_call("a", arguments="{")),
            ["malformed_arguments"],
        ),
        8: (
            make_exchange(8, make_tool_call("a", name="weather")),
            ["invalid_arguments $.city: required"],
        ),
        9: (
            make_exchange(9, make_tool_call(None)),
            ["missing_result", "unmatched_result"],
        ),
        10: ([(10, None, None, "x" * 200_000, None, None)], ["unknown_role"]),
        11: (
            [
                *make_exchange(11, make_tool_call("a")),
                assistant_message(11, 3, make_tool_call("b", "a")),
                tool_message(11, 4, "b"),
            ],
            [],
        ),
        12: (
            [
                m
                for n in range(500)
                for m in (
                    assistant_message(12, n, make_tool_call(f"{n}")),
                    tool_message(12, n, f"{n}"),
                )
            ],
            [],
        ),
        None: (make_exchange(None, make_tool_call("a")), []),
    }
    formatted_df = format_messages(
        spark, [message for messages, _ in cases.values() for message in messages]
    )
    rows = formatted_df.collect()
    for conv_id, (_, problems) in cases.items():
        assert (
            sorted(p for r in rows if r.conv_id == conv_id for p in r.problems)
            == problems
        )
    assert all(row.json == canonical(json.loads(row.json)) for row in rows if row.json)
    assert sort_rows(
        build_conversation_report(formatted_df).select("conv_id", "n_messages", "valid")
    ) == [
        (conv_id, len(messages), not problems)
        for conv_id, (messages, problems) in cases.items()
    ]


def test_splitting_long_transcript_keeps_results_with_their_calls(spark):
    messages = [
        tool_message(1, 5, "a", "noon"),
        assistant_message(1, 3, make_tool_call("a")),
        assistant_message(1, 4, make_tool_call("b")),
    ]
    parts = sort_rows(
        build_transcripts(
            format_messages(spark, [(1, 0, "user", "When?", None, None), *messages]), 4
        )
    )
    contents = [
        [message["content"] for message in json.loads(part[2])["messages"]]
        for part in parts
    ]
    assert contents == [["When?", "", "noon"], [""]]
    assert [(part, valid) for _, part, _, valid in parts] == [(0, True), (1, False)]
    assert all(text == canonical(json.loads(text)) for _, _, text, _ in parts)


def test_empty_input_returns_no_rows(spark):
    assert format_messages(spark, []).isEmpty()
