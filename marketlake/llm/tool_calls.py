"""Tool calls of conversations linked to their results, in the order of their dependencies."""

from __future__ import annotations

import json
import math
import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import new_work_dir

REFERENCE = r'"\$result"\s*:\s*"((?:[^"\\]|\\.)*)"'
HALF_PAIR = re.compile("[\ud800-\udfff]")
TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def canonical_json(value) -> str:
    """One text for equal values: keys sorted, no white space, characters as they are but for
    halves of surrogate pairs, which no text can hold and which stay escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return HALF_PAIR.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def number(text: str) -> int | float:
    """A JSON number with a point or exponent. Whole ones become integers, so that 1 and 1.0 are written alike."""
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(text)
    return int(value) if value.is_integer() else value


def fits_type(value, kind: str) -> bool:
    if kind in ("number", "integer"):
        return isinstance(value, (int, float)) and not isinstance(value, bool) and (kind == "number" or value.is_integer())
    return isinstance(value, TYPES[kind])


def schema_errors(value, schema: dict, at: str = "$") -> list[str]:
    """Where a value breaks a JSON schema made of type (one or a list), enum, required, properties,
    additionalProperties and items. Types that JSON doesn't have are reported as errors too."""
    kind = schema.get("type", [])
    kinds = [kind] if isinstance(kind, str) else kind
    if unknown := [k for k in kinds if k not in (*TYPES, "number", "integer")]:
        return [f"{at}: schema has unknown type {unknown[0]}"]
    fits = not kinds or any(fits_type(value, k) for k in kinds)
    if isinstance(value, dict) and set(value) == {"$result"}:
        return []  # stands for the result of another call, known only when that has run
    if not fits:
        return [f"{at}: not of type {' or '.join(kinds)}"]
    errors = [f"{at}: not one of the allowed values"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{key}: missing" for key in schema.get("required", []) if key not in value]
        for key, part in value.items():
            if key in known:
                errors += schema_errors(part, known[key], f"{at}.{key}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{key}: unknown")
    if isinstance(value, list) and "items" in schema:
        errors += [e for k, part in enumerate(value) for e in schema_errors(part, schema["items"], f"{at}[{k}]")]
    return errors


def call_record(call_id: str | None, name: str | None, arguments: str | None, result: str | None, tools: dict[str, dict]) -> tuple[str, list[str]]:
    """The canonical JSON of a call with its result, and what is wrong with its arguments.
    Arguments that aren't JSON stay a text."""
    try:
        parsed = json.loads(arguments or "", parse_float=number, parse_constant=number)
        errors = schema_errors(parsed, tools[name]) if name in tools else [f"unknown tool {name}"]
        return canonical_json({"arguments": parsed, "id": call_id, "name": name, "result": result}), errors
    except (ValueError, RecursionError):
        return canonical_json({"arguments": arguments, "id": call_id, "name": name, "result": result}), ["$: not JSON"]


def call_steps(calls: DataFrame) -> DataFrame:
    """Columns conv_id, call_id and ``step``: zero for calls that refer to no other call of
    their conversation, else one more than the highest step referred to. Calls on a circle of
    references, or behind one, are missing. Calls that share an id share its step; a repeated
    one may refer to the earlier call of its own id.

    Each round settles the calls whose references are all settled, so there are as many
    rounds as the longest chain of references; only unsettled references go to the next.
    """
    spark, work = calls.sparkSession, new_work_dir(calls.sparkSession, "call-steps")
    ids = calls.select("conv_id", "call_id").distinct()
    began = calls.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn")).alias("began"))
    needs = (calls.join(began, ["conv_id", "call_id"]).select("conv_id", "call_id", F.struct("turn").alias("at"), "began", F.explode(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1))).alias("needed"))
             .where((F.col("needed") != F.col("call_id")) | (F.col("at") == F.col("began"))).select("conv_id", "call_id", "needed").distinct()
             .join(ids.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left_semi"))
    needs.write.parquet(f"{work}/open-0")
    waiting = spark.read.parquet(f"{work}/open-0")
    ids.join(waiting, ["conv_id", "call_id"], "left_anti").select("conv_id", "call_id", F.lit(0).alias("step")).write.parquet(f"{work}/steps/round=0")
    settled, step = spark.read.parquet(f"{work}/steps/round=0"), 0
    while not waiting.isEmpty() and not settled.isEmpty():
        step += 1
        done = settled.select("conv_id", F.col("call_id").alias("needed"))
        waiting.join(done, ["conv_id", "needed"], "left_anti").write.parquet(f"{work}/open-{step}")
        still = spark.read.parquet(f"{work}/open-{step}")
        (waiting.select("conv_id", "call_id").distinct().join(still, ["conv_id", "call_id"], "left_anti")
         .withColumn("step", F.lit(step)).write.parquet(f"{work}/steps/round={step}"))
        waiting, settled = still, spark.read.parquet(f"{work}/steps/round={step}")
    return spark.read.parquet(f"{work}/steps").drop("round")


def linked_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per tool call with its result.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text); ``results`` has conv_id,
    turn, call_id and content. ``tools`` maps a tool's name to the JSON schema of its arguments.
    An argument ``{"$result": "<call id>"}`` stands for the result of another call.

    Returns conv_id, turn, call_id, ``step``, ``record`` (canonical JSON of the call with its
    result), ``errors`` (array; empty if the arguments fit the schema) and ``status``: ``ok``,
    ``no result``, ``bad arguments`` or ``circular``. Sorting a conversation by step, turn and
    call_id puts every call behind those it refers to; ``step`` is null on a circle. A
    result belongs to the latest call of its id up to its turn, or to the first one if there
    is none; of several results of a call the earliest counts.
    Calls without conversation or id can't be linked: they keep their row, without step or
    result. Results without a call are left out, as are other columns.
    """
    known = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments")
    linked = calls.where(known)
    # Calls and results of an id in order, each turn once: a result follows the call of its turn.
    turns = linked.select("conv_id", "call_id", "turn").distinct().withColumns({"call": F.struct("turn"), "answer": F.lit(None).cast("struct<turn:long,content:string>")})
    answers = results.where(known).groupBy("conv_id", "call_id", "turn").agg(F.min("content").alias("content"))
    answers = answers.select("conv_id", "call_id", "turn", F.lit(None).cast(turns.schema["call"].dataType).alias("call"), F.struct(F.col("turn").cast("long").alias("turn"), "content").alias("answer"))
    of_id = Window.partitionBy("conv_id", "call_id").orderBy("turn", F.col("call").isNull())
    answered = F.coalesce(F.last("call", ignorenulls=True).over(of_id.rowsBetween(Window.unboundedPreceding, 0)),
                          F.first("call", ignorenulls=True).over(of_id.rowsBetween(0, Window.unboundedFollowing)))
    answer = (turns.unionByName(answers).withColumn("call", answered).where("answer IS NOT NULL AND call IS NOT NULL")
              .groupBy("conv_id", "call_id", "call").agg(F.min("answer").alias("answer")))
    linked = (linked.withColumn("call", F.struct("turn")).join(answer, ["conv_id", "call_id", "call"], "left").join(call_steps(linked), ["conv_id", "call_id"], "left")
              .select("conv_id", "turn", "call_id", "name", "arguments", "step", F.col("answer.content").alias("result"), F.col("answer").isNotNull().alias("answered"))
              .union(calls.where(~known).select("conv_id", "turn", "call_id", "name", "arguments", F.lit(None).cast("int"), F.lit(None).cast("string"), F.lit(False))))

    def serialise(ids: pd.Series, names: pd.Series, arguments: pd.Series, contents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([call_record(*row, tools) for row in zip(ids, names, arguments, contents)], columns=["record", "errors"])

    serialise.__annotations__ = dict.fromkeys(("ids", "names", "arguments", "contents"), pd.Series) | {"return": pd.DataFrame}
    out = linked.withColumn("out", F.pandas_udf(serialise, "record string, errors array<string>")("call_id", "name", "arguments", "result"))
    status = (F.when(known & F.col("step").isNull(), "circular").when(F.size("out.errors") > 0, "bad arguments")
              .when(~F.col("answered"), "no result").otherwise("ok"))
    return out.select("conv_id", "turn", "call_id", "step", "out.record", "out.errors", status.alias("status"))
