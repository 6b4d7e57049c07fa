"""Chats with tool calls as canonical JSON messages, each call linked to its result.

Calls and results meet in a hash join on their identifier. A call may use the
result of another by naming it in its arguments; each call gets a step, one
more than that of every call it uses, so ordering by (turn, step) never puts a
call before what it needs. Arguments are checked against the tool's schema.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.tables import stored

#: How arguments refer to another call's result, such as "$result:call_12".
REFERENCE = re.compile(r"\$result:([A-Za-z0-9_-]+)")
TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}


def canonical(value: object) -> str:
    """JSON text with sorted keys, no spaces and no escapes that it doesn't need."""
    return _encodable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def _encodable(text: str) -> str:
    """The text with halves of surrogate pairs, which UTF-8 can't hold, as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def problem(value: object, schema: dict, path: str = "arguments") -> str | None:
    """The first way in which a value breaks a JSON schema, or None.

    Understands type, enum, required, properties, additionalProperties, items,
    minimum, maximum, minLength and maxLength.
    """
    kind = schema.get("type")
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    fits = number and (kind == "number" or value == int(value)) if kind in ("integer", "number") else isinstance(value, TYPES.get(kind, object))
    if not fits:
        return f"{path} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path} is not an allowed value"
    if number and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{path} is out of range"
    if isinstance(value, str) and not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)):
        return f"{path} has the wrong length"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        if missing := sorted(set(schema.get("required", ())) - set(value)):
            return f"{path}.{missing[0]} is missing"
        if schema.get("additionalProperties") is False and (extra := sorted(set(value) - set(known))):
            return f"{path}.{extra[0]} is unknown"
        return next((p for k in sorted(value) if k in known and (p := problem(value[k], known[k], f"{path}.{k}"))), None)
    if isinstance(value, list) and "items" in schema:
        return next((p for k, v in enumerate(value) if (p := problem(v, schema["items"], f"{path}[{k}]"))), None)
    return None


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _finite(digits: str) -> float:
    if math.isinf(number := float(digits)):
        raise ValueError(f"{digits} is too large")
    return number


def call_message(call_id: str | None, name: str | None, arguments: str | None, schema: str | None) -> tuple[str, str | None]:
    """A call as canonical JSON, with what is wrong with it or None. Arguments that are no JSON object stay as text."""
    try:
        value = json.loads(arguments or "", parse_constant=_no_constant, parse_float=_finite)
    except (ValueError, RecursionError):
        value = arguments
    if not isinstance(value, dict):
        wrong = "arguments are not a JSON object"
    elif schema is None:
        wrong = "unknown tool"
    else:
        try:
            wrong = problem(value, json.loads(schema))
        except (ValueError, TypeError, AttributeError):
            wrong = "broken schema"
    return canonical({"role": "assistant", "tool_call": {"id": call_id, "name": name, "arguments": value}}), wrong and _encodable(wrong)


def steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 0 for calls that use no other, else one more than the latest they use.

    Every pass settles the calls whose needs are settled, so there are as many
    passes as the longest chain of uses. Calls in a circle, or that need one,
    get no row. References to calls that don't exist are ignored.
    """
    ids = stored(calls.select("conv_id", "call_id").where("conv_id is not null and call_id is not null").distinct())
    named = F.regexp_extract_all("arguments", F.lit(REFERENCE.pattern), 1)
    uses = calls.select("conv_id", "call_id", F.explode(named).alias("needs")).distinct()
    targets = ids.select("conv_id", F.col("call_id").alias("needs"))
    open_uses = stored(uses.join(targets, ["conv_id", "needs"]))
    done = stored(ids.join(open_uses, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(0)))
    latest, settled, step = done, [done], 0
    while open_uses.limit(1).count() and latest.limit(1).count():
        step += 1
        met = latest.select("conv_id", F.col("call_id").alias("needs"))
        rest = stored(open_uses.join(met, ["conv_id", "needs"], "left_anti"))
        ready = open_uses.select("conv_id", "call_id").distinct().join(rest, ["conv_id", "call_id"], "left_anti")
        latest = stored(ready.withColumn("step", F.lit(step)))
        settled.append(latest)
        open_uses = rest
    result = settled[0]
    for part in settled[1:]:
        result = result.union(part)
    return result


def link(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Every message, call and result as one JSON message: (conv_id, turn, step, part, call_id, problem, message).

    messages: conv_id, turn, role, text. calls: conv_id, turn, call_id, name,
    arguments (JSON text). results: conv_id, turn, call_id, text. schemas:
    name, schema (JSON text), one row per tool. Sorted by turn, step, call_id and part, a
    conversation reads in order: a result follows its call, at the call's
    turn, whenever it came. Of several results of a call the earliest counts;
    problem tells what is wrong: broken arguments, no result, no call, a
    repeated result or a circle of uses. No row is dropped.
    """
    text = F.coalesce("text", F.lit(""))
    spoken = messages.select("conv_id", "turn", F.lit(-1).alias("step"), F.lit(0).alias("part"), F.lit(None).cast("string").alias("call_id"), F.lit(None).cast("string").alias("problem"), _json(F.col("role"), F.lit(None).cast("string"), text).alias("message"))
    order = stored(steps(calls))
    answer = results.where("call_id is not null").groupBy("conv_id", "call_id").agg(F.min("turn").alias("answered"), F.count("*").alias("answers"))
    asked = calls.groupBy("conv_id", "call_id").agg(F.min("turn").alias("asked"))
    checked = _checked("call_id", "name", "arguments", "schema")
    known = schemas.select("name", "schema").dropDuplicates(["name"])
    made = (
        calls.join(order, ["conv_id", "call_id"], "left").join(answer, ["conv_id", "call_id"], "left").join(known, "name", "left")
        .select("conv_id", "turn", "step", "call_id", "answers", checked.alias("checked"))
        .select(
            "conv_id", "turn", F.coalesce("step", F.lit(0)).alias("step"), F.lit(0).alias("part"), "call_id",
            F.coalesce("checked.problem", F.when(F.col("call_id").isNull(), "no identifier").when(F.col("step").isNull(), "circle of uses").when(F.col("answers").isNull(), "no result")).alias("problem"),
            "checked.message",
        )
    )
    given = (
        results.join(asked, ["conv_id", "call_id"], "left").join(order, ["conv_id", "call_id"], "left").join(answer, ["conv_id", "call_id"], "left")
        .select(
            "conv_id", F.coalesce("asked", "turn").alias("turn"), F.coalesce("step", F.lit(0)).alias("step"), F.lit(1).alias("part"), "call_id",
            F.when(F.col("asked").isNull(), "no call").when(F.col("turn") > F.col("answered"), "repeated result").alias("problem"),
            _json(F.lit("tool"), F.col("call_id"), text).alias("message"),
        )
    )
    return spoken.unionByName(made).unionByName(given)


def _json(role, call_id, content):
    """A plain message as canonical JSON; the identifier only where there is one."""

    @F.pandas_udf("string")
    def of(roles: pd.Series, ids: pd.Series, texts: pd.Series) -> pd.Series:
        rows = zip(roles, ids, texts)
        return pd.Series([canonical({"role": None if pd.isna(r) else r, "content": t} | ({} if pd.isna(i) else {"tool_call_id": i})) for r, i, t in rows], dtype=object)

    return of(role, call_id, content)


def _checked(*columns: str):
    @F.pandas_udf("message string, problem string")
    def of(ids: pd.Series, names: pd.Series, arguments: pd.Series, schemas: pd.Series) -> pd.DataFrame:
        rows = [call_message(*(None if pd.isna(v) else v for v in row)) for row in zip(ids, names, arguments, schemas)]
        return pd.DataFrame({"message": pd.Series([m for m, _ in rows], dtype=object), "problem": pd.Series([p for _, p in rows], dtype=object)})

    return of(*columns)
