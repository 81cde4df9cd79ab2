"""Tool calls linked, ordered, checked and written as JSON. All chats here are made up for the test."""

import json

from bizframes.llm.tool_chats import format_tool_chats

TOOLS = [("find", {"query": ("string", True), "limit": ("integer", False)}), ("open", {"id": ("string", True), "deep": ("boolean", False), "at": ("number", False)})]
CALLS = [
    (1, 1, "b", "open", '{"id": "x", "at": 1.5}', ["a"]), (1, 1, "a", "find", '{"query":"tea", "limit": 3}', None),
    (1, 1, "c", "open", '{"id":"é\\n", "deep": true}', ["b", "a", "gone"]), (1, 1, "c", "open", '{"id":"é\\n", "deep": true}', ["b", "a", "gone"]),
    (2, 3, "a", "find", '{"limit": 3.5, "z": null}', []), (2, 3, "d", "fly", "{}", []), (2, 3, "e", "find", '{"query"', []),
    (3, 0, "p", "find", '{"query": "1"}', ["q"]), (3, 0, "q", "find", '{"query": "2"}', ["p"]), (3, 0, "r", "find", None, ["q"]), (None, 0, "p", "find", "{}", []),
]
RESULTS = [(1, "a", "found"), (1, "b", None), (1, "c", 'say "hi"'), (2, "a", "r"), (2, "lost", "?"), (2, "a", "s"), (3, None, "x")]


def test_chats(spark):
    messages = spark.createDataFrame([(1, 0, "user", "Hi", 7), (1, 1, "assistant", None, 7), (None, 1, "user", "x", 7)], "conv_id long, turn long, role string, text string, level int")
    calls = spark.createDataFrame(CALLS, "conv_id long, turn long, call_id string, name string, arguments string, after array<string>")
    results = spark.createDataFrame(RESULTS, "conv_id long, call_id string, content string")
    tools = spark.createDataFrame(TOOLS, "name string, parameters map<string,struct<type:string,required:boolean>>")
    rows = format_tool_chats(messages, calls, results, tools).orderBy("conv_id", "turn", "step", "call_id").collect()
    first = [r for r in rows if r.conv_id == 1]
    assert [(r.role, r.call_id) for r in first] == [("user", None), ("assistant", None), *((role, c) for c in "abc" for role in ("assistant", "tool"))]
    assert first[0].json == '{"content":"Hi","role":"user"}' and first[1].json == '{"content":"","role":"assistant"}'
    assert first[2].json == '{"arguments":{"limit":3,"query":"tea"},"id":"a","name":"find","role":"assistant","type":"tool_call"}'
    assert first[7].json == '{"content":"say \\"hi\\"","role":"tool","tool_call_id":"c"}'
    for r in rows:
        value = json.loads(r.json)
        assert json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False) == r.json
    assert not any(r.problems for r in first)
    problems = {(r.conv_id, r.call_id, r.role): r.problems for r in rows if r.problems}
    assert problems == {
        (2, "a", "assistant"): ["missing argument: query", "unknown argument: z", "wrong type: limit"], (2, "d", "assistant"): ["unknown tool", "no result"],
        (2, "e", "assistant"): ["arguments are no JSON object", "no result"], (2, "lost", "tool"): ["no call"],
        (3, "p", "assistant"): ["needs itself", "no result"], (3, "q", "assistant"): ["needs itself", "no result"],
        (3, "r", "assistant"): ["arguments are no JSON object", "needs itself", "no result"]}
    assert format_tool_chats(messages.limit(0), calls.limit(0), results.limit(0), tools).count() == 0
