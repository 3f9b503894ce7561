"""Convert chat logs with tool calls to canonical JSON for training.

Turns have ``conv_id``, ``turn``, ``role`` and ``text``. A turn may also have ``tool_calls``, a list of
``id``, ``name`` and ``arguments`` (a JSON string). A turn with role ``tool`` holds the result of the call given by
its ``tool_call_id``. An argument ``{"$result": id}`` references the result of another call. Later turns
may reuse an id: it always resolves to the latest call with that id in the same or an earlier turn.

Logs list results in arrival order and calls in the order they were written. The output is in topological order:
a call follows its dependencies, and each result immediately follows its call. Turn order already satisfies
dependencies on earlier turns, so calls only need sorting within a turn, and no task
has to hold a whole conversation in memory.
"""

import heapq
import json
from collections.abc import Iterator, Mapping
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    ifnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortmill.llm import json_values
from cohortmill.llm.json_values import Schema
from cohortmill.llm.tasks import Columns, map_batches
from cohortmill.operators.joins import lookup, with_group_aggregates
from cohortmill.operators.numbering import rank_within_group
from cohortmill.operators.rows import union_all
from cohortmill.sources.scratch import materialize

_TURN_TYPES = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
    "tool_call_id": "string",
}

# Column order matters: these columns form the sort key for a conversation's events.
_EVENT_TYPES = {
    "turn": "bigint",
    "origin": "bigint",
    "step": "int",
    "answered_in": "bigint",
    "kind": "string",
    "role": "string",
    "call_id": "string",
    "name": "string",
    "content": "string",
    "problems": "array<string>",
}
_EVENT_ORDER_COLUMNS = ["conv_id", "turn", "origin", "step"]
_CALLS_SCHEMA = (
    "conv_id bigint, turn bigint, origin bigint, step int, call_id string, name string, content string,"
    " problems array<string>, needs array<string>"
)


def link_tool_calls(
    turns: DataFrame,
    tools: Mapping[str, Schema],
    max_depth: int = json_values.MAX_DEPTH,
) -> DataFrame:
    """Return one row per message, call and result, with ``conv_id`` and the columns of ``_EVENT_TYPES``.

    ``tools`` maps each tool to the JSON Schema of its arguments. A result inherits the ``turn`` and ``name`` of
    its call and keeps its own turn in ``answered_in``. Nothing is dropped; ``problems`` lists validation errors:

    - for a call: ``missing_id``, ``duplicate_id`` (an earlier call in the same turn has the id), ``unknown_tool``,
      ``malformed_arguments``, ``arguments_too_deep`` (nested beyond ``max_depth``), ``invalid_arguments`` with a
      path, ``cyclic_dependency``, ``unmet_dependency`` (no such call in this or an earlier turn) and ``unanswered``;
    - for a result: ``orphan``, ``before_call`` and ``duplicate_result`` (an earlier turn already answered the call).

    The two tool columns are optional, and extra columns are ignored. Null text is treated as empty, a null role
    stays null, null turns sort first, and turns with a null ``conv_id`` form one conversation. Distinct rows of the
    same turn are ordered by their ``origin`` hash. Duplicate rows produce duplicate events. Text is never
    truncated, and empty input produces no events.
    """
    for schema in tools.values():
        json_values.validate_schema(schema)
    rows = _normalize_turns(turns)
    is_result = col("role").eqNullSafe("tool")
    call_turns = rows.filter("size(tool_calls) > 0").select(
        "conv_id", "turn", "origin", "tool_calls"
    )
    calls = materialize(
        map_batches(
            call_turns,
            _CALLS_SCHEMA,
            lambda batches: _validate_calls(batches, tools, max_depth),
        )
    )
    results = (
        rows.filter(is_result)
        .drop("text", "tool_calls")
        .withColumnRenamed("tool_call_id", "call_id")
    )
    dependencies = calls.select(
        *_EVENT_ORDER_COLUMNS, explode("needs").alias("call_id")
    )
    calls, results, dependencies = _with_generations(calls, results, dependencies)
    links = materialize(_build_call_links(calls, results))

    is_message = (col("content") != "") | ~coalesce(size("tool_calls") > 0, lit(False))
    messages = rows.filter(~is_result & is_message).withColumns(
        {"step": lit(0), "kind": lit("message")}
    )
    return union_all(
        map(
            _as_events,
            [
                messages,
                _link_calls(calls, dependencies, links),
                _link_results(results, links),
            ],
        )
    )


def build_transcripts(events: DataFrame, max_events: int = 1000) -> DataFrame:
    """Aggregate the events from ``link_tool_calls`` into JSON transcripts.

    The output has ``conv_id``, ``part``, ``json``, ``n_events``, ``n_calls`` and ``n_problems``. ``json`` is
    canonical, so equal conversations produce identical strings. To keep each row small enough for a task, a
    conversation with more than ``max_events`` events is split into parts, numbered upwards from 0. Splits fall only
    between messages: a message, its calls and all their results stay in one part. Empty input produces no rows.
    """
    event_counts = events.groupBy("conv_id").count()
    oversized_ids = materialize(
        event_counts.filter(col("count") > max_events).select("conv_id")
    )
    parts = lookup(events, oversized_ids, null_safe=["conv_id"], how="anti").withColumn(
        "part", lit(0).cast("bigint")
    )
    if not oversized_ids.isEmpty():
        events_to_split = lookup(
            events, oversized_ids, null_safe=["conv_id"], how="semi"
        )
        ranked = rank_within_group(
            events_to_split, ["conv_id"], list(_EVENT_TYPES), "place"
        )
        with_start = with_group_aggregates(
            materialize(ranked),
            ["conv_id", "turn", "origin"],
            F.min("place").alias("start"),
        )
        parts = parts.unionByName(
            with_start.select(
                *events.columns, expr(f"(start - 1) DIV {max_events} AS part")
            )
        )

    # collect_list keeps every event, so partial aggregation would not reduce the shuffle size.
    grouped = parts.repartition("conv_id", "part").groupBy("conv_id", "part")
    event_lists = grouped.agg(
        sort_array(collect_list(struct(*_EVENT_TYPES))).alias("events")
    )
    schema = "conv_id bigint, part bigint, json string, n_events bigint, n_calls bigint, n_problems bigint"
    return map_batches(event_lists, schema, _serialise_transcripts)


def _normalize_turns(turns: DataFrame) -> DataFrame:
    def to_call_struct(tool_call: Column) -> Column:
        return struct(*(tool_call[name] for name in ("id", "name", "arguments")))

    columns = {name: col(name) for name in _TURN_TYPES}
    columns["tool_calls"] = transform(array_compact("tool_calls"), to_call_struct)
    columns |= {
        name: lit(None)
        for name in ("tool_calls", "tool_call_id")
        if name not in turns.columns
    }
    typed = turns.select(
        *(columns[name].cast(dtype).alias(name) for name, dtype in _TURN_TYPES.items())
    )
    return typed.withColumns(
        {"content": ifnull("text", lit("")), "origin": xxhash64(*list(_TURN_TYPES)[2:])}
    )


def _as_events(rows: DataFrame) -> DataFrame:
    defaults = {
        name: array() if name == "problems" else lit(None) for name in _EVENT_TYPES
    }
    columns = defaults | {name: col(name) for name in rows.columns}
    return rows.select(
        "conv_id",
        *(
            columns[name].cast(dtype).alias(name)
            for name, dtype in _EVENT_TYPES.items()
        ),
    )


def _with_generations(calls: DataFrame, *references: DataFrame) -> list[DataFrame]:
    """Add ``generation`` to calls and rows that reference them: how many turns have issued the ``call_id`` so far.

    Only reused ids are sorted. The sort is range-partitioned, as an id may recur in every turn of a huge conversation.
    """
    keys = ["conv_id", "call_id"]
    dfs = [calls, *references]
    calls_by_id = calls.filter("call_id IS NOT NULL").groupBy(*keys)
    reuse_flags = calls_by_id.agg(
        expr(
            "min(turn) < max(turn) OR count(turn) BETWEEN 1 AND count(*) - 1 AS recurs"
        )
    )
    reused_ids = materialize(reuse_flags.filter("recurs").select(*keys))
    if reused_ids.isEmpty():
        return [df.withColumn("generation", lit(1)) for df in dfs]

    uses = union_all(
        df.select(*keys, "turn", lit(df is calls).alias("calls")) for df in dfs
    )
    turns = (
        lookup(uses, reused_ids, null_safe=keys, how="semi")
        .groupBy(*keys, "turn")
        .agg(F.max("calls").alias("calls"))
    )
    ranked = rank_within_group(
        rank_within_group(turns, keys, ["turn"], "among_all"),
        [*keys, "calls"],
        ["turn"],
        "among_alike",
    )
    generation = expr(
        "if(calls, among_alike, greatest(among_all - among_alike, 1)) AS generation"
    )
    generations = materialize(ranked.select(*keys, "turn", generation))
    return [
        lookup(df, generations, null_safe=[*keys, "turn"]).fillna({"generation": 1})
        for df in dfs
    ]


def _build_call_links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first call (``owner``) and first result (``answer``) for each generation of a call id."""
    keys = "conv_id", "call_id", "generation"
    combined = calls.selectExpr(
        *keys, "struct(turn, origin, step, name) AS owner"
    ).unionByName(
        results.selectExpr(*keys, "struct(turn, origin) AS answer"),
        allowMissingColumns=True,
    )
    links = combined.groupBy(*keys).agg(
        F.min("owner").alias("owner"), F.min("answer").alias("answer")
    )
    return links.filter("call_id IS NOT NULL AND owner IS NOT NULL")


def _hash_join(rows: DataFrame, links: DataFrame) -> DataFrame:
    return lookup(
        rows, links.hint("shuffle_hash"), ["call_id", "generation"], ["conv_id"]
    )


def _flag_problems(**conditions: str) -> Column:
    return array_compact(
        array(*(when(expr(condition), name) for name, condition in conditions.items()))
    )


def _link_calls(
    calls: DataFrame, dependencies: DataFrame, links: DataFrame
) -> DataFrame:
    unmet = _hash_join(dependencies, links).filter(
        "owner IS NULL OR (owner.turn, owner.origin) > (turn, origin)"
    )
    unmet_flags = materialize(
        unmet.select(*_EVENT_ORDER_COLUMNS, lit(True).alias("unmet")).distinct()
    )
    linked = lookup(
        _hash_join(calls, links), unmet_flags, null_safe=_EVENT_ORDER_COLUMNS
    )
    problems = _flag_problems(
        duplicate_id="owner != struct(turn, origin, step, name)",
        unmet_dependency="unmet",
        unanswered="answer IS NULL",
    )
    updates = {
        "kind": lit("call"),
        "role": lit("assistant"),
        "problems": concat("problems", problems),
    }
    return linked.withColumns(updates)


def _link_results(results: DataFrame, links: DataFrame) -> DataFrame:
    problems = _flag_problems(
        orphan="owner IS NULL",
        before_call="turn < owner.turn",
        duplicate_result="answer != struct(turn, origin)",
    )
    parent = expr(
        "coalesce(owner, named_struct('turn', turn, 'origin', origin, 'step', 0, 'name', string(NULL)))"
    )
    updates = {name: parent[name] for name in ("turn", "origin", "name")}
    updates |= {
        "step": parent["step"] + 1,
        "answered_in": col("turn"),
        "kind": lit("result"),
        "problems": problems,
    }
    return _hash_join(results, links).withColumns(updates)


def _validate_calls(
    batches: Iterator[pa.RecordBatch], tools: Mapping[str, Schema], max_depth: int
) -> Iterator[Columns]:
    validate = partial(_validate_call, tools=tools, max_depth=max_depth)
    for batch in batches:
        rows = [
            {
                "conv_id": turn["conv_id"],
                "turn": turn["turn"],
                "origin": turn["origin"],
                "step": 2 * rank + 1,
                **call,
            }
            for turn in batch.to_pylist()
            for rank, call in enumerate(
                _sort_topologically(list(map(validate, turn["tool_calls"])))
            )
        ]
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _validate_call(
    call: Mapping[str, str | None], tools: Mapping[str, Schema], max_depth: int
) -> dict[str, Any]:
    """Validate a call and canonicalize its arguments. Unparseable arguments are kept as a JSON string."""
    problems = ["missing_id"] * (call["id"] is None) + ["unknown_tool"] * (
        call["name"] not in tools
    )
    try:
        arguments = json_values.parse(call["arguments"] or "{}", max_depth)
    except ValueError as error:
        arguments = call["arguments"]
        problems.append(
            "arguments_too_deep"
            if isinstance(error, json_values.MaxDepthExceededError)
            else "malformed_arguments"
        )
    else:
        invalid_paths = json_values.iter_violations(
            arguments, tools.get(call["name"], True)
        )
        problems += [f"invalid_arguments {path}" for path in invalid_paths]
    content = json_values.canonical(arguments)
    dependencies = sorted(json_values.references(arguments))
    return {
        "call_id": call["id"],
        "name": call["name"],
        "content": content,
        "problems": problems,
        "needs": dependencies,
    }


def _sort_topologically(calls: list[dict[str, Any]]) -> list[dict[str, Any]]:
    """Sort calls with Kahn's algorithm, breaking ties by input order. Calls in or downstream of a cycle come last.

    Each call's ``needs`` is updated in place to list only the dependencies not found in this turn.
    """
    index_by_id = {
        call["call_id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    in_degrees = [0] * len(calls)
    dependents = [[] for _ in calls]
    for index, call in enumerate(calls):
        for dependency in filter(index_by_id.__contains__, call["needs"]):
            in_degrees[index] += 1
            dependents[index_by_id[dependency]].append(index)
        call["needs"] = [
            dependency for dependency in call["needs"] if dependency not in index_by_id
        ]

    ready = [index for index, in_degree in enumerate(in_degrees) if not in_degree]
    ordered = []
    while ready:
        ordered.append(calls[index := heapq.heappop(ready)])
        for dependent in dependents[index]:
            in_degrees[dependent] -= 1
            if not in_degrees[dependent]:
                heapq.heappush(ready, dependent)
    blocked = (call for call, in_degree in zip(calls, in_degrees) if in_degree)
    return [
        *ordered,
        *(
            {**call, "problems": [*call["problems"], "cyclic_dependency"]}
            for call in blocked
        ),
    ]


def _serialise_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in (
        batch[start : start + 64]
        for batch in batches
        for start in range(0, len(batch), 64)
    ):
        conversations = chunk["events"].to_pylist()
        yield {
            "conv_id": chunk["conv_id"],
            "part": chunk["part"],
            "json": [
                json_values.canonical(
                    {"messages": list(map(_event_to_message, events))}
                )
                for events in conversations
            ],
            "n_events": list(map(len, conversations)),
            "n_calls": [
                sum(event["kind"] == "call" for event in events)
                for events in conversations
            ],
            "n_problems": [
                sum(len(event["problems"]) for event in events)
                for events in conversations
            ],
        }


def _event_to_message(event: Mapping[str, Any]) -> dict[str, Any]:
    message = {"role": event["role"], "content": event["content"]}
    if event["kind"] == "call":
        arguments = json.loads(message.pop("content"))
        message["tool_call"] = {
            "id": event["call_id"],
            "name": event["name"],
            "arguments": arguments,
        }
    elif event["kind"] == "result":
        message |= {"tool_call_id": event["call_id"], "name": event["name"]}
    return {**message, "problems": event["problems"]} if event["problems"] else message
