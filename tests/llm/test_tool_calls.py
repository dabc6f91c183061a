"""The chats and tools here are made up for the tests."""

from __future__ import annotations

import json

from stridelake.llm.tool_calls import linked_tool_calls

CALLS = "conv_id bigint, call_id string, turn bigint, tool string, arguments string, follows string"
RESULTS = "conv_id bigint, call_id string, turn bigint, content string"
TOOLS = "tool string, parameters array<struct<name:string,type:string,required:boolean>>"


def linked(spark, calls, results):
    tools = spark.createDataFrame([("find", [("q", "string", True), ("n", "integer", False)])], TOOLS)
    return linked_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), tools).collect()


def test_calls_meet_results_in_order(spark):
    chain = [(1, f"c{i}", 50 - i, "find", '{"q": "x", "n": 1}', f"c{i - 1}" if i else None) for i in range(20)]
    rows = linked(spark, chain, [(1, f"c{i}", 60, f"r{i}") for i in range(20)])
    assert [(r.call_id, r.depth, r.errors) for r in rows] == [(f"c{i}", i, []) for i in range(20)]
    assert rows[3].message == '{"arguments":{"n":1,"q":"x"},"id":"c3","result":"r3","tool":"find"}'


def test_faults_are_named(spark):
    calls = [(1, "a", 1, "find", '{"n": "x", "z": 1}', "b"), (1, "b", 2, "find", "{broken", "a"), (1, "c", 3, "lost", '{"q": 1}', "gone"),
             (1, "d", 4, None, None, None), (None, "e", 1, "find", '{"q": "1"}', None), (1, "f", 5, "find", '{"q": "1"}', None),
             (1, "f", 5, "find", '{"q": "1"}', None)]
    rows = {r.call_id: r for r in linked(spark, calls, [(1, "f", 7, "late"), (1, "f", 6, "early"), (1, None, 6, "x")])}
    assert rows["a"].errors == ["no result", "no place in the order", "missing q", "not integer: n", "unknown z"]
    assert rows["b"].errors == ["no result", "no place in the order", "arguments are not a JSON object"]
    assert (rows["c"].depth, rows["c"].errors) == (0, ["no result", "unknown tool"])
    assert "arguments are not a JSON object" in rows["d"].errors
    assert rows["e"].errors == ["no result", "no place in the order"]
    assert rows["f"].errors == [] and '"early"' in rows["f"].message
    assert linked(spark, [], []) == []


def test_repeated_ids_and_results_without_a_call_are_kept(spark):
    calls = [(1, "a", turn, "find", f'{{"q": "{turn}"}}', "a" if turn > 1 else None) for turn in (1, 3, 5, 6)]
    results = [(1, "a", 2, "r1"), (1, "a", 7, "r3"), (1, "a", 8, "r5"), (1, "a", 9, "r6"), (1, "a", 10, "r7"), (1, "z", 4, "lost"), (None, "a", 4, "lost")]
    rows = linked(spark, calls, results)
    found = [(r.turn, r.depth, r.errors, json.loads(r.message)["result"]) for r in rows if r.tool]
    assert found == [(1, 0, [], "r1"), (3, 1, ["repeated id"], "r3"), (5, 2, ["repeated id"], "r5"),
                     (6, 3, ["repeated id"], "r6")]
    assert sorted((r.call_id, r.turn, r.errors) for r in rows if not r.tool) == [("a", 4, ["no call"]), ("a", 10, ["no call"]), ("z", 4, ["no call"])]
