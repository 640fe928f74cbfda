"""Format tool-use conversations: link results to calls, order both, and emit canonical JSON.

Each turn is a row with `conv_id`, `turn`, `role` and `text`. The optional `tool_calls` column is an
array of `id`, `name` and `arguments` (a JSON string). A turn with the role `tool` holds the result
of the call identified by its `tool_call_id`. Invalid turns are kept and flagged in `problems`:

- `unknown_tool`, `malformed_arguments`, `invalid_arguments` with the violation's path and type
- `missing_result`, `duplicate_call_id`, `orphan_result`, `duplicate_result`
- `circular_reference`: calls in the same turn depend on each other's results
- `unresolved_reference`: a call depends on a result that is missing or belongs to a later turn
"""

import heapq
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from feedmill.llm import texts
from feedmill.llm.frames import (
    NULL_ID_SENTINEL,
    first_per_group,
    hint_shuffle_hash,
    materialize,
)
from feedmill.llm.ranges import choose_range_count, split_ranges
from feedmill.llm.tool_arguments import (
    canonical_json,
    check_schema,
    parse_arguments,
    find_references,
    find_violations,
)
from feedmill.operators.running import with_preceding_aggregates

_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"
_FORMATTED_SCHEMA = "message string, calls array<struct<id: string, needs: array<string>>>, problems array<string>"


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return `conv_id`, `position`, `turn`, `role`, `message`, `n_calls` and `problems` per turn.

    `tools` maps each tool name to the JSON Schema of its arguments. Positions are zero-based. Turn
    order is preserved, except that a result is moved to follow the turn containing its call. Calls,
    and therefore their results, are sorted after the calls they depend on. If several calls or
    results share an id, the first is linked. No stage collects a whole conversation in one task.

    Rows are deduplicated and extra columns are ignored. Ties on turn number are broken by a hash,
    and null turn numbers sort last. Rows with a null `conv_id` form one conversation. A null role
    or text is serialized as null, and a null call id never matches.
    """
    for schema in tools.values():
        check_schema(schema)
    formatted = materialize(
        _format_turns(_with_turn_order(turns), tools), compression="zstd"
    )
    # Link and order on metadata only, so message text is shuffled just once, for the final join.
    metadata = _number_messages(
        materialize(
            _link_results_to_calls(materialize(formatted.drop("message").distinct()))
        )
    )
    join_key = F.struct("conv", "turn", "tie").alias("key")
    return (
        first_per_group(formatted.select(join_key, "message"), "key")
        .join(hint_shuffle_hash(metadata.select(join_key, "*")), "key")
        .select(
            "conv.conv_id", "position", "turn", "role", "message", "n_calls", "problems"
        )
    )


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Mapping], messages_per_part: int = 1024
) -> DataFrame:
    """Return `conv_id`, `part`, `n_messages`, `n_calls`, `problems` and `json` per conversation.

    Messages come from `link_tool_calls`. A conversation longer than `messages_per_part` is split
    across multiple rows, with `part` numbered from 0.
    """
    part = F.floor(F.col("position") / messages_per_part).alias("part")
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", "message"))
    ).message
    payload = F.concat(
        F.lit('{"messages":['), F.array_join(sorted_messages, ","), F.lit("]}")
    )
    return (
        link_tool_calls(turns, tools)
        .groupBy("conv_id", part)
        .agg(
            F.count("*").alias("n_messages"),
            F.sum("n_calls").alias("n_calls"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems")))).alias(
                "problems"
            ),
            payload.alias("json"),
        )
    )


def _with_turn_order(turns: DataFrame) -> DataFrame:
    """Add a null-safe join key `conv`, a tiebreaker hash `tie` and a sort key `place`."""
    optional = {"tool_calls": _CALLS_TYPE, "tool_call_id": "string"}
    missing = {
        name: F.lit(None).cast(optional[name])
        for name in optional.keys() - turns.columns
    }
    calls = F.transform(
        "tool_calls", lambda c: F.struct(c["id"], c["name"], c["arguments"])
    )
    df = turns.withColumns(missing).select(
        F.struct("conv_id").alias("conv"),
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        F.col("tool_call_id").cast("string").alias("id"),
        F.col("text").cast("string"),
        calls.cast(_CALLS_TYPE).alias("tool_calls"),
    )
    sort_key = F.struct(
        F.coalesce("turn", F.lit(NULL_ID_SENTINEL)).alias("turn"),
        "tie",
        F.lit(0).alias("step"),
    )
    return df.withColumn("tie", F.xxhash64(F.to_json(F.struct("*")))).withColumn(
        "place", sort_key
    )


def _format_turns(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Replace `text` and `tool_calls` with a JSON message, sorted calls and turn-level problems."""
    base_schema = turns.drop("text", "tool_calls").schema
    added_schema = StructType.fromDDL(_FORMATTED_SCHEMA)

    def format_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_batches(batches):
            rows = batch.select(["role", "id", "text", "tool_calls"]).to_pylist()
            formatted = [_format_turn(row, tools) for row in rows]
            formatted_batch = pa.RecordBatch.from_pylist(
                formatted, to_arrow_schema(added_schema)
            )
            columns = batch.select(base_schema.names).columns + formatted_batch.columns
            yield pa.record_batch(columns, base_schema.names + added_schema.names)

    return turns.mapInArrow(
        format_batches, StructType(base_schema.fields + added_schema.fields)
    )


def _format_turn(turn: dict, tools: Mapping[str, Mapping]) -> dict:
    calls = turn["tool_calls"] or []
    dependencies = []
    problems = []
    for call in calls:
        arguments = parse_arguments(call["arguments"])
        dependencies.append(sorted(find_references(arguments or {})))
        if call["name"] not in tools:
            problems.append("unknown_tool")
        if arguments is None:
            problems.append("malformed_arguments")
        else:
            call["arguments"] = arguments
            violations = find_violations(arguments, tools.get(call["name"], True))
            problems += [f"invalid_arguments {violation}" for violation in violations]
    order = _topological_order([call["id"] for call in calls], dependencies)
    if len(order) < len(calls):
        problems.append("circular_reference")
        order += sorted(set(range(len(calls))) - set(order))

    message = {"role": turn["role"], "content": turn["text"]}
    if calls:
        message["tool_calls"] = [calls[i] for i in order]
    if turn["role"] == "tool":
        message["tool_call_id"] = turn["id"]
    sorted_calls = [{"id": calls[i]["id"], "needs": dependencies[i]} for i in order]
    return {
        "message": canonical_json(message),
        "calls": sorted_calls,
        "problems": problems,
    }


def _topological_order(call_ids: list[str], dependencies: list[list[str]]) -> list[int]:
    """Sort call indices topologically, preferring input order and omitting any a cycle blocks."""
    first_index = {call_id: i for i, call_id in reversed(list(enumerate(call_ids)))}
    graph = {
        i: [first_index[dep] for dep in deps if dep in first_index]
        for i, deps in enumerate(dependencies)
    }
    sorter = TopologicalSorter(graph)
    ready = []
    order = []
    with suppress(CycleError):
        sorter.prepare()
    while sorter.is_active():
        for i in sorter.get_ready():
            heapq.heappush(ready, i)
        order.append(heapq.heappop(ready))
        sorter.done(order[-1])
    return order


def _link_results_to_calls(messages: DataFrame) -> DataFrame:
    """Assign each result its call's sort key (`place`) and append any linking problems."""
    calls = messages.select(
        "conv", "place", F.posexplode("calls").alias("step", "call")
    ).select(
        "conv",
        "place",
        "call.*",
        F.col("place").withField("step", F.col("step") + 1).alias("at"),
    )
    is_result = F.col("role").eqNullSafe("tool")
    first_calls = calls.groupBy("conv", "id").agg(F.min("at").alias("call_at"))
    first_results = (
        messages.where(is_result)
        .groupBy("conv", "id")
        .agg(F.min("place").alias("result_at"))
    )
    links = hint_shuffle_hash(
        materialize(
            first_calls.join(hint_shuffle_hash(first_results), ["conv", "id"], "left")
        )
    )

    is_linked = F.col("place") == F.col("result_at")
    result_problem = F.when(F.col("call_at").isNull(), "orphan_result").when(
        ~is_linked, "duplicate_result"
    )
    results = messages.where(is_result).join(links, ["conv", "id"], "left")
    results = results.withColumns(
        {
            "place": F.when(is_linked, F.col("call_at")).otherwise(F.col("place")),
            "found": F.array(result_problem),
        }
    )
    non_results = messages.where(~is_result).join(
        _find_link_problems(calls, links), ["conv", "place"], "left"
    )
    problems = F.array_union(
        "problems", F.array_compact(F.coalesce("found", F.array()))
    )
    return non_results.unionByName(results.select(non_results.columns)).select(
        "conv",
        "place",
        "turn",
        "tie",
        "role",
        F.size("calls").alias("n_calls"),
        F.sort_array(problems).alias("problems"),
    )


def _find_link_problems(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Check each turn's calls and dependencies against `links`, collecting problems in `found`."""
    is_missing_result = F.col("result_at").isNull()
    is_duplicate = F.col("at") != F.col("call_at")
    problem = F.when(is_duplicate, "duplicate_call_id").when(
        is_missing_result, "missing_result"
    )
    call_problems = calls.join(links, ["conv", "id"], "left").select(
        "conv", "place", problem.alias("fault")
    )
    reference_problems = (
        calls.withColumn("id", F.explode("needs"))
        .join(links, ["conv", "id"], "left")
        .where(
            is_missing_result
            | (F.col("call_at").withField("step", F.lit(0)) > F.col("place"))
        )
        .select("conv", "place", F.lit("unresolved_reference"))
    )
    problems = call_problems.union(reference_problems).where(F.col("fault").isNotNull())
    return problems.groupBy("conv", "place").agg(F.collect_set("fault").alias("found"))


def _number_messages(messages: DataFrame) -> DataFrame:
    """Number each conversation's messages from 0, using bounded ranges regardless of its length."""
    range_key = F.col("place.turn"), F.col("place.tie")
    weighted_keys = messages.select(*range_key, F.lit(1)).toDF(
        "major", "minor", "weight"
    )
    numbered = with_preceding_aggregates(
        messages.withColumn("one", F.lit(1)),
        keys=["conv"],
        block=split_ranges(weighted_keys, choose_range_count(messages)).index(
            *range_key
        ),
        order=F.col("place"),
        columns={"position": "one"},
    )
    return numbered.select(
        *messages.columns, F.zeroifnull("position").alias("position")
    )
