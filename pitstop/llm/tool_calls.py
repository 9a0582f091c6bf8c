"""Link the tool calls of chats to their results and write them as training messages.

Calls and results meet in a join on conversation and identifier; if a conversation
uses an identifier again, its second call meets the second result. A call whose
arguments name another call (``{"$result": "<id>"}``) needs that call's result,
so the calls of a conversation are put in topological order, the earlier turn
first where there is a choice. Arguments are validated against the schema of their tool,
and each message is written as canonical JSON: sorted keys, no spaces.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitstop.session import ship_with_tasks

ship_with_tasks(__name__)

TYPES = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "object": dict, "array": list, "null": type(None)}
# JSON nested deeper than this is treated as plain text.
MAX_DEPTH = 100


def canonical(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _too_deep(value: object) -> bool:
    level = [value]
    for _ in range(MAX_DEPTH + 1):
        level = [inner for v in level if isinstance(v, (dict, list)) for inner in (v.values() if isinstance(v, dict) else v)]
        if not level:
            return False
    return True


def _parsed(text: str | None) -> object:
    """The JSON value of ``text``, or ``text`` itself if it is none or one that cannot be written again."""
    if text is None:
        return None
    try:
        value = json.loads(text)
        if _too_deep(value):
            return text
        canonical(value).encode()
    except (ValueError, RecursionError):
        return text
    return value


def references(value: object) -> list[str]:
    """Identifiers of the calls whose results ``value`` uses."""
    if isinstance(value, dict):
        own = value.get("$result")
        return [own] if len(value) == 1 and isinstance(own, str) else [r for v in value.values() for r in references(v)]
    return [r for v in value for r in references(v)] if isinstance(value, list) else []


def valid(value: object, schema: dict) -> bool:
    """Whether ``value`` meets the type, enum, required, properties, additionalProperties and items of a JSON schema."""
    if isinstance(value, dict) and references(value) and set(value) == {"$result"}:
        return True  # known only once the other call has run
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or (isinstance(value, bool) and kind in ("number", "integer"))):
        return False
    if "enum" in schema and value not in schema["enum"]:
        return False
    if isinstance(value, dict):
        known = schema.get("properties", {})
        return (
            all(k in value for k in schema.get("required", []))
            and (schema.get("additionalProperties", True) or all(k in known for k in value))
            and all(valid(v, known[k]) for k, v in value.items() if k in known)
        )
    return not isinstance(value, list) or all(valid(v, schema.get("items", {})) for v in value)


def call_order(needs: list[tuple[str, int, list[str]]]) -> tuple[list[int], set[int]]:
    """Order of calls given as (id, turn, ids it needs), and which ones lie on or behind a cycle (those come last).

    Calls are given by turn. Of several calls with an identifier, the last one of an earlier turn is meant, else the first.
    """
    places, turns = defaultdict(list), defaultdict(list)
    for i, (call, turn, _) in enumerate(needs):
        places[call].append(i)
        turns[call].append(turn)
    waits = [{places[r][max(bisect_left(turns[r], turn) - 1, 0)] for r in refs if r in places} for _, turn, refs in needs]
    after: list[list[int]] = [[] for _ in needs]
    for i, before in enumerate(waits):
        for j in before:
            after[j].append(i)
    ready = [(needs[i][1], i) for i, before in enumerate(waits) if not before]
    heapq.heapify(ready)
    left, order = [len(w) for w in waits], []
    while ready:
        _, i = heapq.heappop(ready)
        order.append(i)
        for j in after[i]:
            left[j] -= 1
            if not left[j]:
                heapq.heappush(ready, (needs[j][1], j))
    stuck = sorted(set(range(len(needs))) - set(order), key=lambda i: (needs[i][1], i))
    return order + stuck, set(stuck)


def _messages(schemas: dict[str, dict]):
    def one(rows: pd.DataFrame) -> list[tuple]:
        calls = list(rows[rows["called"]].itertuples(index=False))
        arguments = [_parsed(call.arguments) for call in calls]
        order, stuck = call_order([(c.call_id, c.turn, references(a)) for c, a in zip(calls, arguments, strict=True)])
        out = []
        for position, i in enumerate(order):
            call, given = calls[i], arguments[i]
            status = (
                "cyclic" if i in stuck
                else "unknown_tool" if call.name not in schemas
                else "invalid_arguments" if not isinstance(given, dict) or not valid(given, schemas[call.name])
                else "ok" if call.answered
                else "no_result"
            )
            message = {"id": call.call_id, "name": call.name, "arguments": given, "result": _parsed(call.content)}
            out.append((call.conv_id, position, call.call_id, status, canonical(message)))
        for position, left in enumerate(rows[~rows["called"]].itertuples(index=False), len(calls)):
            message = {"id": left.call_id, "name": None, "arguments": None, "result": _parsed(left.content)}
            out.append((left.conv_id, position, left.call_id, "no_call", canonical(message)))
        return out

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, rest = ["conv_id", "position", "call_id", "status", "message"], None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = frame["conv_id"] == frame["conv_id"].iloc[-1]
            rest = frame[last]
            yield pd.DataFrame([r for _, g in frame[~last].groupby("conv_id", sort=False) for r in one(g)], columns=columns)
        if rest is not None:
            yield pd.DataFrame(one(rest), columns=columns)

    return run


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One message per tool call: conv_id, position, call_id, status and message (canonical JSON).

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON), ``results`` has conv_id, turn, call_id
    and content; other columns are not read. ``schemas`` maps a tool's name to the JSON schema of its
    arguments. ``position`` is the place among the messages of the conversation. Where a conversation uses an
    identifier again, its calls and results pair up in the order of their turns. Results left without a
    call follow the calls, with status ``no_call``. Repeated rows count once. Rows without a conversation or identifier are
    left out. Arguments that are not a JSON object are invalid. A null turn counts as the first. Two empty
    tables give an empty result.
    """
    keys = ["conv_id", "call_id", "use"]

    def numbered(rows: DataFrame, *fields: str) -> DataFrame:
        by_turn = Window.partitionBy("conv_id", "call_id").orderBy("turn", *fields)
        return (
            rows.dropna(subset=["conv_id", "call_id"])
            .select(F.col("conv_id").cast("long").alias("conv_id"), "call_id", F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), *fields)
            .select("*", F.dense_rank().over(by_turn).alias("use"), (F.row_number().over(by_turn) > F.rank().over(by_turn)).alias("again"))
            .where("NOT again")
            .drop("again")
        )

    answers = numbered(results, "content").select(*keys, F.col("turn").alias("answer_turn"), "content")
    linked = numbered(calls, "name", "arguments").join(answers, keys, "full").select(
        "conv_id", F.coalesce("turn", "answer_turn").alias("turn"), "call_id", "use", "name", "arguments", "content",
        F.col("turn").isNotNull().alias("called"), F.col("answer_turn").isNotNull().alias("answered"),
    )
    return linked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "call_id", "use").mapInPandas(
        _messages(schemas), "conv_id long, position int, call_id string, status string, message string"
    )
