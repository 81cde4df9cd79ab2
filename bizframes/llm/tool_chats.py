"""Chats with tool calls as ordered, checked, canonical JSON messages, in DataFrame operations only.

Calls meet their results in a hash join on conversation and call id. Calls that use the results of
other calls of the conversation come after them: each pass places the calls whose needs are all placed, so the
number of passes is the longest chain. Arguments are checked against the tools' parameters. Every
message is one row with its place in the conversation, so no conversation is gathered into one value.

Canonical JSON has sorted keys, no white space and no null members outside of arguments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizframes.session import stage

KEY = ["conv_id", "call_id"]
# The SQL types in which a JSON value of each schema type is read.
JSON_TYPES = {"string": "^STRING$", "integer": r"^(BIGINT|DECIMAL\(\d+,0\))$", "number": r"^(BIGINT|DOUBLE|DECIMAL\(.*\))$",
              "boolean": "^BOOLEAN$", "array": "^ARRAY<", "object": "^OBJECT<"}


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level`` of each call: 0 without needs, else one more than the highest it needs.

    ``after`` lists the needed call ids. Ids that name no call of the conversation are ignored. Calls that need
    each other in a circle, or need one that does, have no row.
    """
    needs = calls.select(*KEY, F.explode(F.array_distinct("after")).alias("needed"))
    needs = stage(needs.join(calls.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_semi"), "call-needs")
    waiting = needs.groupBy(*KEY).agg(F.count("*").alias("open"))
    last = placed = stage(calls.select(*KEY).join(waiting, KEY, "left_anti").withColumn("level", F.lit(0)), "call-levels")
    level = 0
    while True:
        # Only the calls of the last pass can have met further needs.
        level += 1
        met = (needs.join(last.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"])
               .groupBy(*KEY).agg(F.count("*").alias("met")))
        counted = stage(waiting.join(met, KEY, "left").select(*KEY, (F.col("open") - F.coalesce("met", F.lit(0))).alias("open")), "waiting-calls")
        last, waiting = counted.where("open = 0").select(*KEY, F.lit(level).alias("level")), counted.where("open > 0")
        if last.isEmpty():
            return placed
        placed = placed.unionByName(last)


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments (JSON text) for a tool's parameters, as an array of texts.

    ``parameters`` maps names to ``type`` (a JSON schema type) and ``required``.
    """
    given = F.transform_values(F.from_json(arguments, "map<string,variant>"), lambda _, v: F.schema_of_variant(v))
    patterns = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    missing = F.transform(F.map_keys(F.map_filter(parameters, lambda k, p: p["required"] & ~F.map_contains_key(given, k))), lambda k: F.concat(F.lit("missing argument: "), k))
    unknown = F.transform(F.map_keys(F.map_filter(given, lambda k, _: ~F.map_contains_key(parameters, k))), lambda k: F.concat(F.lit("unknown argument: "), k))
    wrong = F.transform(F.map_keys(F.map_filter(given, lambda k, t: F.map_contains_key(parameters, k) & ~F.rlike(t, F.coalesce(F.element_at(patterns, F.element_at(parameters, k)["type"]), F.lit(""))))),
                        lambda k: F.concat(F.lit("wrong type: "), k))
    return (F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull() | F.try_parse_json(arguments).isNull(), F.array(F.lit("arguments are no JSON object")))
            .otherwise(F.array_sort(F.concat(missing, unknown, wrong))))


def format_tool_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each message, call and result, with its place, its JSON and its problems.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``calls`` has ``conv_id``, ``turn``,
    ``call_id``, ``name``, ``arguments`` (JSON text) and ``after`` (ids of calls whose results it uses);
    ``results`` has ``conv_id``, ``call_id`` and ``content``; ``tools`` has ``name`` and ``parameters``.

    Ordering by ``conv_id``, ``turn``, ``step``, ``call_id`` gives the chat: a turn's message, then its calls,
    each before its own result and after all that it needs. Rows that repeat a call id count once (the
    smallest). A null text or content is empty. Calls without a result, results without a call (their turn
    is null) and calls in a circle (placed last) are kept and say so in ``problems``. Rows without a
    conversation or call id are left out.
    """
    one_call = (calls.where("conv_id is not null and call_id is not null").groupBy(*KEY)
                .agg(F.min(F.struct("turn", "name", "arguments", "after")).alias("c")).select(*KEY, "c.*"))
    one_call = stage(one_call.join(tools.groupBy("name").agg(F.first("parameters").alias("parameters")), "name", "left")
                     .withColumn("found", argument_problems(F.col("arguments"), F.col("parameters"))).drop("parameters"), "tool-calls")
    one_result = (results.where("conv_id is not null and call_id is not null").groupBy(*KEY)
                  .agg(F.min(F.struct(F.coalesce("content", F.lit("")).alias("content"))).alias("r")).select(*KEY, "r.content"))
    linked = (one_call.join(call_levels(one_call), KEY, "left").withColumn("called", F.lit(True))
              .join(one_result.hint("shuffle_hash"), KEY, "full_outer"))
    circle = F.col("called") & F.col("level").isNull()
    level = F.coalesce("level", F.lit(1_000_000))
    note = lambda when, text: F.when(when, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    as_call = F.to_json(F.struct(F.coalesce(F.try_parse_json("arguments"), F.parse_json(F.lit("null"))).alias("arguments"), F.col("call_id").alias("id"), "name", F.lit("assistant").alias("role"), F.lit("tool_call").alias("type")))
    as_result = F.to_json(F.struct("content", F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id")))
    event = lambda role, step, body, problems: F.struct(F.lit(role).alias("role"), step.alias("step"), body.alias("json"), problems.alias("problems"))
    events = F.array(
        F.when(F.col("called"), event("assistant", 2 * level + 1, as_call, F.concat("found", note(circle, "needs itself"), note(F.col("content").isNull(), "no result")))),
        F.when(F.col("content").isNotNull(), event("tool", 2 * level + 2, as_result, note(F.col("called").isNull(), "no call"))))
    tool_rows = linked.select(*KEY, "turn", F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e")).select("conv_id", "turn", "e.step", "call_id", "e.role", "e.json", "e.problems")
    text_rows = messages.where("conv_id is not null").select(
        "conv_id", "turn", F.lit(0).alias("step"), F.lit(None).cast("string").alias("call_id"), "role",
        F.to_json(F.struct(F.coalesce("text", F.lit("")).alias("content"), "role")).alias("json"), F.array().cast("array<string>").alias("problems"))
    return text_rows.unionByName(tool_rows)
