"""Convert tool-use logs into training conversations using only DataFrame operations.

A log has one row per message, in any order: `conv_id`, `turn`, `role`, `text`, `call_id`, `tool`,
`arguments` (JSON text) and `depends_on` (a list of call ids). A row with the role "tool" is the
result of the call `call_id`. Any other row with a `tool` is a call; the rest are text messages.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.json_schemas import schema_violations
from touchline.operators.groups import split_by_group_size
from touchline.operators.lookups import lookup
from touchline.reporting import log_metrics
from touchline.workspace import materialize, materialize_with_metrics

MESSAGE_TYPES = {
    "turn": "long",
    "role": "string",
    "text": "string",
    "call_id": "string",
    "tool": "string",
    "arguments": "string",
    "depends_on": "array<string>",
}
# Longer conversations are split into parts of at most this many messages.
MESSAGES_PER_PART = 256

_CALL_KEY = ["conv_id", "call_id"]
_MAX_TURN = 2**63 - 1
_SPEECH, _CALL, _RESULT = range(3)


def _collect_errors(**conditions: Column) -> Column:
    errors = [
        F.when(condition, name.replace("_", " "))
        for name, condition in conditions.items()
    ]
    return F.array_compact(F.array(*errors))


def _join_calls(
    df: DataFrame, calls: DataFrame, call_id_col: str = "call_id", how: str = "left"
):
    """Shuffle hash join to `calls`, which has one row per call and so no partition skew."""
    join_keys = {"conv_id": "conv_id", call_id_col: "call_id"}
    return lookup(
        df, calls.hint("shuffle_hash"), join_keys, how, nulls_match=["conv_id"]
    )


def _placement_struct(is_circular: Column, turn: Column, step: Column) -> Column:
    """Build a call's placement: its `turn` and its dependency depth (`step`) within that turn."""
    return F.struct(
        is_circular.alias("circular"), turn.alias("turn"), step.alias("step")
    )


def _dependency_path_struct(path_length: Column, ancestor_id: Column) -> Column:
    """Build a dependency path of `path_length` edges from a call to the call `ancestor_id`."""
    return F.struct(
        path_length.cast("long").alias("links"), ancestor_id.alias("needed")
    )


def _compute_topological_order(calls: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Order every call after its dependencies using iterative longest-path relaxation.

    Pointer jumping doubles each call's longest known path per iteration, so an ordered log takes
    one iteration and a chain of n calls about log2(n). A path contains a cycle if it returns to
    its start or has more edges than any conversation.
    """
    max_edges = dependencies.groupBy("conv_id").count().agg(F.max("count")).first()[0]
    ancestor_placement = F.col("place")
    ancestor_path = F.col("chain")
    path_length = F.col("links") + ancestor_path.links
    is_circular = (
        ancestor_placement.circular
        | (ancestor_path.needed == F.col("call_id"))
        | (path_length > max_edges)
    )
    circular_placement = _placement_struct(F.lit(True), F.lit(_MAX_TURN), F.lit(0))
    after_ancestor = _placement_struct(
        F.lit(False), ancestor_placement.turn, ancestor_placement.step + F.col("links")
    )
    initial_placement = _placement_struct(
        F.lit(False), F.col("called_in"), F.lit(0).cast("long")
    )
    placements = calls.select(
        *_CALL_KEY,
        initial_placement,
        _dependency_path_struct(F.lit(0), F.col("call_id")),
    )
    placements = placements.toDF(*_CALL_KEY, "place", "chain")

    for iteration in itertools.count(1):
        shortcut_edges = placements.filter("chain.links > 1").select(
            *_CALL_KEY, "chain.*"
        )
        edges = shortcut_edges.union(
            dependencies.select(*_CALL_KEY, F.lit(1), "needed")
        )
        candidates = _join_calls(edges, placements, "needed", "inner").select(
            *_CALL_KEY,
            F.when(is_circular, circular_placement)
            .otherwise(after_ancestor)
            .alias("offer"),
            F.when(
                ~is_circular, _dependency_path_struct(path_length, ancestor_path.needed)
            ).alias("chain"),
        )
        combined = placements.unionByName(candidates, allowMissingColumns=True)
        current = F.max("place")
        best_candidate = F.max("offer")
        relaxed = combined.groupBy(*_CALL_KEY).agg(
            F.greatest(current, best_candidate).alias("place"),
            F.max("chain").alias("chain"),
            (best_candidate > current).alias("moved"),
        )
        relaxed, metrics = materialize_with_metrics(relaxed, moved=F.count_if("moved"))
        placements = relaxed.drop("moved")
        if not metrics["moved"]:
            log_metrics("tool calls", rounds=iteration)
            return placements.drop("chain")


def _build_call_index(tool_messages: DataFrame) -> DataFrame:
    """Return one row per call id with its tool, placement, and `calls` and `results` counts."""
    is_call = F.col("kind") == _CALL
    tool_messages = tool_messages.filter(F.col("call_id").isNotNull())
    call_stats = tool_messages.groupBy(*_CALL_KEY).agg(
        F.count_if(is_call).alias("calls"),
        F.count_if(~is_call).alias("results"),
        F.min(F.when(is_call, F.col("turn"))).alias("called_in"),
        F.min(F.when(is_call, F.col("tool"))).alias("called"),
    )
    calls = materialize(call_stats.filter("calls > 0"))
    dependencies = tool_messages.filter(is_call).select(
        *_CALL_KEY, F.explode("depends_on").alias("needed")
    )
    unresolved = _join_calls(dependencies, calls.select(*_CALL_KEY), "needed", "anti")
    unresolved_counts = unresolved.groupBy(*_CALL_KEY).agg(F.count("*").alias("unmet"))
    return materialize(
        _join_calls(
            _join_calls(calls, _compute_topological_order(calls, dependencies)),
            unresolved_counts,
        )
    )


def _normalise_messages(messages: DataFrame) -> DataFrame:
    typed_columns = [
        (F.col(name) if name in messages.columns else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in MESSAGE_TYPES.items()
    ]
    kind = F.when(F.col("role") == "tool", _RESULT).when(
        F.col("tool").isNotNull(), _CALL
    )
    dependency_ids = F.array_sort(F.array_distinct(F.array_compact("depends_on")))
    return messages.select("conv_id", *typed_columns).withColumns(
        {
            "kind": kind.otherwise(_SPEECH),
            "turn": F.coalesce("turn", F.lit(_MAX_TURN)),
            "depends_on": F.when(F.size(dependency_ids) > 0, dependency_ids),
        }
    )


def link_tool_calls(
    messages: DataFrame, tools: DataFrame, max_depth: int | None = None
) -> DataFrame:
    """Return each message as `conv_id` and an `entry` struct of sort key, `json` and `problems`.

    `tools` has a `name` and the JSON schema of its `parameters`. Within a turn, text messages sort
    first, then calls without dependencies, their results, the calls that depend on them, and so on.
    The JSON is canonical: sorted keys, no whitespace, no null fields, numbers in shortest form.
    """
    messages = _normalise_messages(messages)
    text_messages = messages.filter(F.col("kind") == _SPEECH)
    tool_messages = materialize(messages.filter(F.col("kind") != _SPEECH).distinct())
    schemas = tools.groupBy(F.col("name").alias("tool")).agg(
        F.min("parameters").alias("schema")
    )
    linked = lookup(
        _join_calls(tool_messages, _build_call_index(tool_messages)), schemas, ["tool"]
    ).withColumns(
        {
            "parsed": F.try_parse_json(F.coalesce("arguments", F.lit("{}"))),
            "schema": F.try_parse_json("schema"),
        }
    )

    is_call = F.col("kind") == _CALL
    placement = F.col("place")
    parsed_args = F.col("parsed")
    call_errors = _collect_errors(
        call_without_result=F.zeroifnull("results") == 0,
        id_used_by_several_calls=F.col("calls") > 1,
        several_results=F.col("results") > 1,
        unknown_dependency=F.col("unmet") > 0,
        circular_dependency=placement.circular,
        unknown_tool=F.col("schema").isNull(),
        arguments_are_not_JSON=parsed_args.isNull(),
    )
    violations = schema_violations(parsed_args, F.col("schema"), max_depth)
    result_errors = _collect_errors(result_without_call=placement.isNull())
    errors = F.when(is_call, F.concat(call_errors, violations)).otherwise(result_errors)

    content = F.col("text").alias("content")
    payload = F.struct(
        F.when(
            is_call, F.coalesce(parsed_args, F.col("arguments").cast("variant"))
        ).alias("arguments"),
        "call_id",
        content,
        F.when(is_call, F.col("depends_on")).alias("depends_on"),
        "role",
        F.when(is_call, F.col("tool"))
        .otherwise(F.coalesce("called", "tool"))
        .alias("tool"),
    )

    def build_entries(df: DataFrame, **fields: Column) -> DataFrame:
        entry = F.struct(*[column.alias(name) for name, column in fields.items()])
        return df.select("conv_id", entry.alias("entry"))

    return build_entries(
        linked,
        turn=F.when(~placement.circular, placement.turn).otherwise(F.col("turn")),
        step=F.zeroifnull(placement.step),
        kind=F.col("kind"),
        call_id=F.col("call_id"),
        logged_in=F.col("turn"),
        json=F.to_json(payload),
        problems=F.transform(errors, lambda error: F.concat_ws(": ", "call_id", error)),
    ).union(
        build_entries(
            text_messages,
            turn=F.col("turn"),
            step=F.lit(0),
            kind=F.col("kind"),
            call_id=F.lit(None).cast("string"),
            logged_in=F.col("turn"),
            json=F.to_json(F.struct(content, "role")),
            problems=F.array().cast("array<string>"),
        )
    )


def _assign_part_numbers(entries: DataFrame, part_messages: int) -> DataFrame:
    """Assign part numbers to long conversations without moving each into a single partition.

    Entries are range-partitioned, sorted and numbered within each partition. Only the
    per-partition row counts of each conversation go through a window.
    """
    sorted_entries = entries.distinct().orderBy("conv_id", "entry")
    numbered = materialize(
        sorted_entries.withColumns(
            {"task": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = numbered.groupBy("conv_id", "task").agg(
        F.min("row").alias("first"), F.count("*").alias("n")
    )
    preceding_rows = F.sum("n").over(
        Window.partitionBy("conv_id").orderBy("task")
    ) - F.col("n")
    offsets = partition_stats.select(
        "conv_id", "task", (F.col("first") - preceding_rows).alias("origin")
    )
    with_offsets = lookup(
        numbered, offsets, ["conv_id", "task"], "inner", nulls_match=["conv_id"]
    )
    part_number = F.floor((F.col("row") - F.col("origin")) / part_messages)
    return with_offsets.select("conv_id", "entry", part_number.alias("part"))


def format_conversations(
    messages: DataFrame,
    tools: DataFrame,
    part_messages: int = MESSAGES_PER_PART,
    max_depth: int | None = None,
) -> DataFrame:
    """Return one row per `conv_id` and 0-based `part`, with canonical `json`: `{"messages":[...]}`.

    `n_messages` and `n_calls` are counts for the part. `problems` lists every call or result that
    fails linking or schema validation, and `valid` is true if it is empty. Invalid messages are
    kept.

    Rows are deduplicated, and ties are broken by call id, logged turn and then JSON. Null fields
    are omitted, null arguments become `{}`, null turns sort last, and all rows with a null
    `conv_id` form one conversation. A call or result without an id is never linked. Text is never
    truncated. Missing columns are treated as null, extra columns are ignored, and empty input
    returns an empty DataFrame.
    """
    entries = materialize(link_tool_calls(messages, tools, max_depth))
    short_conversations, long_conversations = split_by_group_size(
        entries, ["conv_id"], part_messages
    )
    parts = short_conversations.withColumn("part", F.lit(0).cast("long"))
    if long_conversations is not None:
        parts = parts.unionByName(
            _assign_part_numbers(long_conversations, part_messages)
        )

    grouped = parts.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set("entry")).alias("all")
    )
    errors = F.array_distinct(F.flatten("all.problems"))
    return grouped.select(
        "conv_id",
        "part",
        F.size("all").cast("long").alias("n_messages"),
        F.size(F.filter("all.kind", lambda kind: kind == _CALL))
        .cast("long")
        .alias("n_calls"),
        (F.size(errors) == 0).alias("valid"),
        errors.alias("problems"),
        F.concat(
            F.lit('{"messages":['), F.array_join("all.json", ","), F.lit("]}")
        ).alias("json"),
    )
