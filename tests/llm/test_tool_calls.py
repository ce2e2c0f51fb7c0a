"""Test tool call linking, ordering, validation and serialisation. All turns are synthetic."""

from __future__ import annotations

import graphlib
import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from touchline.llm.json_schemas import schema_violations
from touchline.llm.tool_calls import MESSAGE_TYPES, format_conversations

SCHEMA = "conv_id long, " + ", ".join(map(" ".join, MESSAGE_TYPES.items()))
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", 1]},
        "stops": {"type": "array", "items": {"type": "object", "required": ["at"]}},
        "deep": {"items": {"items": {"type": "boolean"}}},
    },
}


def message_row(conv_id, turn, role, text):
    return conv_id, turn, role, text, None, None, None, None


def tool_call_row(conv_id, turn, call_id, depends_on=None, tool="any", arguments=None):
    return conv_id, turn, "assistant", None, call_id, tool, arguments, depends_on


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, call_id, None, None, None


@pytest.fixture(scope="module")
def tools(spark):
    rows = [
        ("weather", json.dumps(WEATHER_TOOL_SCHEMA)),
        ("any", "{}"),
        ("any", "{}"),
        (None, None),
    ]
    return spark.createDataFrame(rows, "name string, parameters string")


def collect_formatted(spark, tools, rows, **options):
    messages = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA)
    colliding_df = messages.withColumns(
        dict.fromkeys(("kind", "json", "place"), F.lit("old"))
    )
    return (
        format_conversations(colliding_df, tools, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def test_reports_each_schema_violation_with_its_json_path(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "unit": 1, "stops": [{"at": 1}]}': [],
        '{"city": "Oslo", "days": null}': [],
        '{"days": 9}': ["$.city is missing", "$.days is too large"],
        '{"city": 5, "days": 0.5}': [
            "$.city has the wrong type",
            "$.days has the wrong type",
            "$.days is too small",
        ],
        '{"city": null, "days": "3"}': [
            "$.city has the wrong type",
            "$.days has the wrong type",
        ],
        '{"city": "O", "unit": "1"}': [
            "$.city is too short",
            "$.unit is not among the choices",
        ],
        '{"city": "Kristiansand", "x": 1}': [
            "$.city is too long",
            "$.x is not allowed",
        ],
        '{"city": "Oslo", "stops": [{}, 3]}': [
            "$.stops[0].at is missing",
            "$.stops[1] has the wrong type",
        ],
        '{"city": "Oslo", "deep": [[true]]}': ["$.deep[0][0] is nested too deeply"],
        "[]": ["$ has the wrong type"],
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    violations = schema_violations(
        F.parse_json("text"), F.parse_json(F.lit(json.dumps(WEATHER_TOOL_SCHEMA))), 2
    )
    assert dict(df.select("text", violations).collect()) == cases


def test_arguments_are_validated_at_any_depth(spark):
    # The tool and its calls are synthetic.
    schema, valid_args, invalid_args = {"type": "integer"}, 1, "one"
    for _ in range(20):
        schema = {"properties": {"a": {"items": schema}}}
        valid_args, invalid_args = {"a": [valid_args]}, {"a": [invalid_args]}
    tools = spark.createDataFrame(
        [("deep", json.dumps(schema))], "name string, parameters string"
    )
    log = [
        tool_call_row(n, 0, "c", None, "deep", json.dumps(v))
        for n, v in enumerate((valid_args, invalid_args))
    ]
    messages = spark.createDataFrame(
        [*log, result(0, 0, "c"), result(1, 0, "c")], SCHEMA
    )
    actual = dict(
        format_conversations(messages, tools).select("conv_id", "problems").collect()
    )
    assert actual == {0: [], 1: [f"c: ${'.a[0]' * 20} has the wrong type"]}


def test_serialises_unordered_log_to_canonical_json(spark, tools):
    raw_arguments = ' { "stops": [{"z": 1.50, "at": "\\u00e9"}],\n "city" : "Oslo" }'
    log = [
        message_row(1, 0, "user", 'Rain in "Oslo"?\n'),
        tool_call_row(1, 1, "a", ["b", "b", None]),
        tool_call_row(1, 1, "b", [], "weather", raw_arguments),
        result(1, 0, "a"),
        result(1, 9, "b", "wet"),
        message_row(1, 2, "assistant", "Yes 🙂"),
    ]
    arguments = {"city": "Oslo", "stops": [{"at": "é", "z": 1.5}]}
    messages = [
        {"role": "user", "content": 'Rain in "Oslo"?\n'},
        {
            "role": "assistant",
            "call_id": "b",
            "tool": "weather",
            "arguments": arguments,
        },
        {"role": "tool", "call_id": "b", "tool": "weather", "content": "wet"},
        {
            "role": "assistant",
            "call_id": "a",
            "tool": "any",
            "arguments": {},
            "depends_on": ["b"],
        },
        {"role": "tool", "call_id": "a", "tool": "any", "content": "done"},
        {"role": "assistant", "content": "Yes 🙂"},
    ]
    expected_json = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert collect_formatted(spark, tools, log * 2) == [
        (1, 0, 6, 2, True, [], expected_json)
    ]


def test_reports_linking_errors_without_dropping_messages(spark, tools):
    cases = {
        0: ([tool_call_row(0, 1, "a")], ["a: call without result"]),
        1: ([result(1, 1, "a")], ["a: result without call"]),
        2: (
            [tool_call_row(2, 1, "a"), tool_call_row(2, 2, "a"), result(2, 3, "a")],
            ["a: id used by several calls"],
        ),
        3: (
            [tool_call_row(3, 1, "a"), result(3, 2, "a"), result(3, 2, "a", "again")],
            ["a: several results"],
        ),
        4: (
            [tool_call_row(4, 1, "a", ["x"], "nope", "{"), result(4, 1, "a")],
            ["a: unknown dependency", "a: unknown tool", "a: arguments are not JSON"],
        ),
        5: (
            [
                tool_call_row(5, 1, "a", ["b"]),
                tool_call_row(5, 2, "b", ["a"]),
                tool_call_row(5, 3, "c", ["a"]),
                tool_call_row(5, 3, "d"),
            ]
            + [result(5, 4, call_id) for call_id in "abcd"],
            [f"{call_id}: circular dependency" for call_id in "abc"],
        ),
        6: (
            [tool_call_row(6, None, None), result(6, None, None)],
            ["call without result", "result without call"],
        ),
        None: (
            [
                tool_call_row(None, 1, "a"),
                result(None, None, "a"),
                message_row(None, None, None, None),
                message_row(None, 0, "user", "x" * 10**6),
            ],
            [],
        ),
    }
    rows = collect_formatted(
        spark, tools, [row for log, _ in cases.values() for row in log]
    )
    actual = {
        row.conv_id: (len(json.loads(row.json)["messages"]), row.problems, row.valid)
        for row in rows
    }
    assert actual == {
        conv_id: (len(log), problems, not problems)
        for conv_id, (log, problems) in cases.items()
    }


def test_splits_long_conversation_into_parts_in_topological_order(spark, tools):
    rng = random.Random(2)
    ids = rng.sample([f"c{n}" for n in range(100)], 100)
    dependencies = {
        call_id: rng.sample(ids[: n // 25 * 25], 2 * (n >= 25))
        for n, call_id in enumerate(ids)
    }
    log = [
        tool_call_row(7, rng.randrange(3), call_id, depends_on)
        for call_id, depends_on in dependencies.items()
    ]
    log += [result(7, rng.randrange(3), call_id) for call_id in ids]
    rows = collect_formatted(
        spark, tools, [*log, message_row(8, 0, "user", "")], part_messages=64
    )
    assert [row[:3] for row in rows] == [
        (7, 0, 64),
        (7, 1, 64),
        (7, 2, 64),
        (7, 3, 8),
        (8, 0, 1),
    ]

    sorter = graphlib.TopologicalSorter(dependencies)
    sorter.prepare()
    ready, pending = set(sorter.get_ready()), set()
    for message in (
        message for row in rows[:4] for message in json.loads(row.json)["messages"]
    ):
        if message["role"] == "assistant":
            ready.remove(message["call_id"])
            pending.add(message["call_id"])
        else:
            pending.remove(message["call_id"])
            sorter.done(message["call_id"])
            ready.update(sorter.get_ready())
    assert not sorter.is_active() and all(row.valid for row in rows)


def test_long_dependency_chains_and_cycles_converge_in_few_iterations(
    spark, tools, reported
):
    ids = random.Random(3).sample([f"c{n}" for n in range(200)], 200)
    edges = list(enumerate(itertools.pairwise(ids)))
    log = [
        tool_call_row(1, 0, ids[0]),
        tool_call_row(2, 999, ids[0]),
        tool_call_row(3, 0, ids[0], [ids[-1]]),
    ]
    log += [
        tool_call_row(1, 0, call_id, [parent_id]) for _, (parent_id, call_id) in edges
    ]
    log += [
        tool_call_row(c, turn, call_id, [parent_id])
        for c in (2, 3)
        for turn, (parent_id, call_id) in edges
    ]
    single_turn_chain, late_root_chain, cycle = collect_formatted(spark, tools, log)
    for row in (single_turn_chain, late_root_chain):
        assert [
            message["call_id"] for message in json.loads(row.json)["messages"]
        ] == ids
        assert not any("circular" in problem for problem in row.problems)
    assert {f"{call_id}: circular dependency" for call_id in ids} <= set(cycle.problems)
    assert reported("tool calls")["rounds"] <= 11


def test_empty_table_without_tool_columns_returns_no_rows(spark, tools):
    empty_df = spark.createDataFrame(
        [], "conv_id long, turn long, role string, text string"
    )
    assert format_conversations(empty_df, tools.limit(0)).collect() == []
