"""Bring logged conversations with tool calls into canonical chat messages.

Calls and results are logged as they arrive: a result may come before its call
or not at all.  Results are joined to calls by identifier, put after them, and
every call's arguments are checked against the tool's schema.  Each message
becomes one line of canonical JSON: sorted keys, no spare white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Start of the type names that a JSON value of each schema type may have.
VALUE_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL",
    "boolean": "BOOLEAN",
    "array": "ARRAY",
    "object": "OBJECT",
}

#: Parameters of each tool: name to (type, whether it is required).
ToolSchemas = dict[str, dict[str, tuple[str, bool]]]


def _field(arguments: Column, name: str) -> Column:
    return F.try_variant_get(arguments, "$['" + name.replace("'", "\\'") + "']", "variant")


def argument_errors(tool: Column, arguments: Column, tools: ToolSchemas) -> Column:
    """What is wrong with a call's parsed arguments, as an array of short texts."""
    kind = F.schema_of_variant(arguments)
    names = F.coalesce(F.json_object_keys(F.to_json(arguments)), F.array().cast("array<string>"))
    found = F.array(F.concat(F.lit("unknown tool "), F.coalesce(tool, F.lit("null"))))
    for name, parameters in tools.items():
        checks = []
        for parameter, (expected, required) in parameters.items():
            given = F.schema_of_variant(_field(arguments, parameter))
            missing = F.when(~F.array_contains(names, parameter), F.lit(f"missing {parameter}" if required else None))
            wrong = F.when(~given.rlike(f"^({VALUE_TYPES[expected]})"), F.lit(f"{parameter} is no {expected}"))
            checks.append(F.when(F.array_contains(names, parameter), wrong).otherwise(missing))
        extra = F.transform(
            F.array_except(names, F.array(*map(F.lit, parameters)).cast("array<string>")), lambda n: F.concat(F.lit("unexpected "), n)
        )
        errors = F.concat(F.array_compact(F.array(*checks).cast("array<string>")), extra)
        found = F.when(tool == name, errors).otherwise(found)
    return F.when(arguments.isNull() | ~kind.startswith("OBJECT"), F.array(F.lit("arguments are no JSON object"))).otherwise(found)


def format_chats(messages: DataFrame, tools: ToolSchemas) -> DataFrame:
    """Canonical JSON lines of every conversation, results placed after their calls.

    Takes ``conv_id, turn, role, text``, ``tool_calls`` (an array of ``id,
    name, arguments``, arguments as JSON text) and ``tool_call_id`` on results.
    Each message, each call and each result is one line.  Returns ``conv_id,
    place_turn, place_step, turn, at, json, errors``: sorted by these columns in
    turn, a conversation has every call before its results and is otherwise as
    logged.  No conversation is gathered in one task.

    ``errors`` says what is wrong with a line: arguments that break the tool's
    schema, a call without result, a result without call.  Of calls that share
    an identifier in a conversation the earliest owns the results.  Null
    fields are left out of the JSON, a message without text and calls has only
    its role, and other columns are ignored.
    """
    rows = messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
    calls = rows.select("conv_id", "turn", F.posexplode("tool_calls").alias("at", "call"))
    results = rows.where(F.col("tool_call_id").isNotNull())
    no_errors = F.array().cast("array<string>")
    either = lambda missing, text: F.when(missing, F.array(text)).otherwise(no_errors)

    first_calls = calls.groupBy(F.col("conv_id").alias("call_conv"), F.col("call.id").alias("call_id")).agg(
        F.min("turn").alias("call_turn")
    )
    answered = results.select(F.col("conv_id").alias("result_conv"), F.col("tool_call_id").alias("result_id")).distinct()

    early = F.coalesce(F.col("turn") <= F.col("call_turn"), F.lit(False))
    result_lines = results.join(
        first_calls, F.col("conv_id").eqNullSafe(F.col("call_conv")) & (F.col("tool_call_id") == F.col("call_id")), "left"
    ).select(
        "conv_id",
        F.when(early, F.col("call_turn")).otherwise(F.col("turn")).alias("place_turn"),
        F.when(early, 2).otherwise(0).alias("place_step"),
        "turn",
        F.lit(0).alias("at"),
        F.to_json(F.struct(F.col("text").alias("content"), "role", "tool_call_id")).alias("json"),
        either(F.col("call_id").isNull(), F.concat(F.lit("no call "), "tool_call_id")).alias("errors"),
    )

    arguments = F.try_parse_json("call.arguments")
    call_lines = calls.join(
        answered, F.col("conv_id").eqNullSafe(F.col("result_conv")) & (F.col("call.id") == F.col("result_id")), "left"
    ).select(
        "conv_id",
        F.col("turn").alias("place_turn"),
        F.lit(1).alias("place_step"),
        "turn",
        "at",
        F.to_json(F.struct(F.struct(arguments.alias("arguments"), "call.id", "call.name").alias("tool_call"))).alias("json"),
        F.concat(
            argument_errors(F.col("call.name"), arguments, tools),
            either(F.col("result_id").isNull(), F.concat(F.lit("no result "), F.coalesce("call.id", F.lit("null")))),
        ).alias("errors"),
    )

    # A message that only carries calls has no line of its own.
    spoken = F.col("tool_call_id").isNull() & (F.col("text").isNotNull() | (F.coalesce(F.size("tool_calls"), F.lit(0)) <= 0))
    message_lines = rows.where(spoken).select(
        "conv_id",
        F.col("turn").alias("place_turn"),
        F.lit(0).alias("place_step"),
        "turn",
        F.lit(0).alias("at"),
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("json"),
        no_errors.alias("errors"),
    )
    return message_lines.unionByName(call_lines).unionByName(result_lines)
