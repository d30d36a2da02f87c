"""Format tool-use conversations as canonical JSON using only Spark SQL.

Calls and results are hash-joined on call id within each conversation. A message's calls are sorted topologically and
each is immediately followed by its result, wherever that was logged, so a call's dependencies always precede it.
Arguments are validated against the tool schemas. Invalid records are flagged rather than dropped.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions.text import literal
from doortime.llm.expressions import hash_range_bucket, let
from doortime.llm.json_schema import (
    NO_VIOLATIONS,
    Schema,
    collect_violations,
    schema_violations,
)
from doortime.operators.joins import (
    join_key_aggregates,
    salted_join,
    stage_with_size,
    union_all,
)
from doortime.sources.scratch import stage, stage_and_measure

MESSAGE_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, tool_call_id string, "
    "tool_calls array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
)

_NULL_TURN_SENTINEL = f"{2**63 - 1}L"


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Schema], turns_per_part: int = 1024
) -> DataFrame:
    """Serialize each conversation to canonical JSON and report its validation errors.

    The output columns are ``conv_id``, ``first_turn``, ``section``, ``n_events``, ``n_calls``, ``faults`` and ``json``.

    ``messages`` must match ``MESSAGE_SCHEMA``; a tool result has the role 'tool' or a ``tool_call_id``. ``tools`` maps
    tool names to the JSON Schemas of their arguments. ``json`` is an array of messages, calls and results, with sorted
    keys and no extra whitespace at any depth. Long conversations are split into parts of ``turns_per_part`` turns.
    Ranges with too many messages are further split by turn and section. Sort parts by ``first_turn`` and ``section``.

    ``faults`` can contain 'unknown_tool', 'malformed_arguments', any violated schema keyword, 'missing_id',
    'duplicate_id' (the earliest call keeps the id), 'missing_result', 'duplicate_result' (the earliest is linked),
    'orphan_result', 'unknown_dependency' (not in the same or an earlier message) and 'cyclic_dependency'.

    Rows with a null ``conv_id`` form one conversation, and null turns form a conversation's last part. A null role or
    text is serialized as null, and null arguments become an empty object. Messages within a turn are ordered by content
    hash, and identical rows are deduplicated. Text is never truncated. Empty input produces an empty result, and extra
    columns are ignored.
    """
    content_json = "to_json(struct(role, text, tool_call_id, tool_calls))"
    normalized = messages.selectExpr(
        *("conv_id", "role", "text", "tool_call_id AS id", "tool_calls"),
        "role <=> 'tool' OR tool_call_id IS NOT NULL AS is_result",
        f"coalesce(turn, {_NULL_TURN_SENTINEL}) AS turn",
        f"xxhash64({content_json}) AS tie",
    ).withColumn("place", F.expr("struct(turn, tie, 0 AS step)"))
    message_events = normalized.filter("NOT is_result").selectExpr(
        *("conv_id", "place", "false AS is_call", f"{NO_VIOLATIONS} AS faults"),
        f"{_json_object(content='text', role='role')} AS json",
    )
    results = normalized.filter("is_result").select("conv_id", "place", "id", "text")
    events = message_events.unionByName(
        _link_calls_to_results(_order_calls(normalized, tools), results)
    )
    return _assemble_parts(events, messages, turns_per_part)


def _order_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Explode tool calls into one row each, in topological order, and validate their arguments.

    Calls get the odd ``step`` values after their message, which reserves the even ones for their results.
    """
    call_struct = "struct(_c.id, _c.name, _c.arguments, array_compact(coalesce(_c.depends_on, array())) AS depends_on)"
    call_arrays = messages.filter("size(tool_calls) > 0").selectExpr(
        "conv_id",
        "turn",
        "tie",
        f"transform(array_compact(tool_calls), _c -> {call_struct}) AS calls",
    )
    calls = call_arrays.selectExpr(
        "conv_id",
        "turn",
        "tie",
        f"posexplode({let('_calls', 'calls', _topological_sort('_calls'))})",
    )
    calls = calls.selectExpr(
        "conv_id", "struct(turn, tie, 2 * pos + 1 AS step) AS place", "col.*"
    )
    checks = " ".join(
        f"WHEN name = {literal(name)} THEN {schema_violations('_parsed', schema)}"
        for name, schema in tools.items()
    )
    violations = f"CASE WHEN _parsed IS NULL THEN array('malformed_arguments') {checks} ELSE array('unknown_tool') END"
    with_defaults = calls.withColumn("arguments", F.expr("coalesce(arguments, '{}')"))
    return with_defaults.withColumn(
        "argument_faults",
        F.expr(let("_parsed", "try_parse_json(arguments)", violations)),
    )


def _topological_sort(calls: str) -> str:
    """Build a SQL expression that sorts ``calls`` with Kahn's algorithm. Calls blocked by a cycle sort last."""
    is_blocked = "arrays_overlap(_c.depends_on, array_compact(_state.waiting.id))"
    next_state = (
        f"struct(concat(_state.done, filter(_state.waiting, _c -> NOT {is_blocked})) AS done, "
        f"filter(_state.waiting, _c -> {is_blocked}) AS waiting, size(_state.waiting) AS n_before)"
    )
    merge = f"IF(size(_state.waiting) IN (0, _state.n_before), _state, {next_state})"
    annotated_call = (
        "struct(_c.id, _c.name, _c.arguments, _c.depends_on, _i >= size(_state.done) AS is_cyclic, "
        f"array_except(_c.depends_on, {calls}.id) AS elsewhere)"
    )
    finish = (
        f"transform(concat(_state.done, _state.waiting), (_c, _i) -> {annotated_call})"
    )
    initial_state = (
        f"struct(slice({calls}, 1, 0) AS done, {calls} AS waiting, -1 AS n_before)"
    )
    return f"aggregate({calls}, {initial_state}, (_state, _round) -> {merge}, _state -> {finish})"


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    call_index, n_references = _build_call_index(calls, results)
    tool_events = union_all(
        [
            calls.withColumn("is_call", F.lit(True)),
            results.withColumn("is_call", F.lit(False)),
        ]
    )
    joined = salted_join(
        tool_events.withColumn("key", F.expr(_call_join_key("id"))),
        call_index,
        "key",
        n_references,
        "shuffle_hash",
    )
    call_checks = {
        "missing_id": "id IS NULL",
        "duplicate_id": "place != first_call.place",
        "missing_result": "place = first_call.place AND first_result IS NULL",
        "unknown_dependency": "place = first_call.place AND lacks_dependency",
        "cyclic_dependency": "is_cyclic",
    }
    result_checks = {
        "orphan_result": "first_call IS NULL",
        "duplicate_result": "place != first_result",
    }
    violations = f"IF(is_call, concat(argument_faults, {collect_violations(call_checks)}), {collect_violations(result_checks)})"
    result_position = "struct(first_call.place.turn, first_call.place.tie, first_call.place.step + 1 AS step)"
    arguments = "coalesce(try_parse_json(arguments), CAST(arguments AS VARIANT))"
    depends_on = "sort_array(array_distinct(depends_on))"
    call_json = _json_object(
        role="'tool_call'",
        id="id",
        name="name",
        arguments=arguments,
        depends_on=depends_on,
        faults="faults",
    )
    result_json = _json_object(
        role="'tool'", id="id", name="first_call.name", content="text", faults="faults"
    )
    return joined.withColumn("faults", F.expr(violations)).selectExpr(
        "conv_id",
        f"IF(place = first_result AND first_call IS NOT NULL, {result_position}, place) AS place",
        *("is_call", "faults", f"IF(is_call, {call_json}, {result_json}) AS json"),
    )


def _build_call_index(
    calls: DataFrame, results: DataFrame
) -> tuple[DataFrame, int | None]:
    """Return an index keyed by conversation and call id, and the total number of references to those ids.

    Each entry holds the earliest call, the earliest result, and whether that call has an unresolved dependency.
    """
    dependencies = calls.selectExpr(
        "conv_id", "id", "place", "explode(elsewhere) AS needed"
    ).selectExpr(
        f"{_call_join_key('needed')} AS key",
        f"{_call_join_key('id')} AS dependant",
        "place",
    )
    references = [
        calls.selectExpr(
            f"{_call_join_key('id')} AS key", "struct(place, name) AS call"
        ),
        results.selectExpr(f"{_call_join_key('id')} AS key", "place AS result"),
        dependencies.select("key"),
    ]
    call_index = (
        union_all(references)
        .filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.min("call").alias("first_call"),
            F.min("result").alias("first_result"),
            F.count("*").alias("n"),
        )
    )
    call_index, metrics = stage_and_measure(call_index, "links", n="sum(n)")
    unresolved = salted_join(dependencies, call_index, "key", metrics["n"]).filter(
        "first_call IS NULL OR first_call.place > place"
    )
    unresolved = unresolved.groupBy(F.col("dependant").alias("key")).agg(
        F.min("place").alias("unmet_at")
    )
    flagged = call_index.join(unresolved, "key", "left").withColumn(
        "lacks_dependency", F.expr("unmet_at = first_call.place")
    )
    return stage(flagged.drop("unmet_at"), "checked-links"), metrics["n"]


def _assemble_parts(
    events: DataFrame, messages: DataFrame, turns_per_part: int
) -> DataFrame:
    """Group events into conversation parts with a bounded number of messages."""
    max_messages = 4 * turns_per_part

    def turn_range_key(turn: str) -> F.Column:
        return F.expr(
            f"struct(conv_id, {turn} DIV {turns_per_part} AS number) AS stretch"
        )

    range_counts = messages.groupBy(
        turn_range_key(f"coalesce(turn, {_NULL_TURN_SENTINEL})")
    ).agg(F.count("*").alias("n"))
    skewed_ranges = range_counts.filter(f"n > {max_messages}").withColumn(
        "n_sections", F.expr(f"ceil(n / {max_messages})")
    )
    skewed_ranges, size_bytes = stage_with_size(skewed_ranges, "crowded-stretches")
    joined = join_key_aggregates(
        events.select("*", turn_range_key("place.turn")),
        skewed_ranges,
        "stretch",
        size_bytes,
    )
    parts = joined.groupBy(
        "stretch",
        F.expr("IF(n_sections IS NULL, 0, place.turn)"),
        F.expr(
            f"coalesce({hash_range_bucket('place.tie', 'n_sections')}, 0) AS section"
        ),
    ).agg(
        F.expr(
            "sort_array(collect_set(struct(place, is_call, faults, json))) AS events"
        )
    )
    return parts.selectExpr(
        *(
            "stretch.conv_id",
            f"nullif(events[0].place.turn, {_NULL_TURN_SENTINEL}) AS first_turn",
            "section",
        ),
        "size(events) AS n_events",
        "size(filter(events, _event -> _event.is_call)) AS n_calls",
        "sort_array(array_distinct(flatten(events.faults))) AS faults",
        "concat('[', concat_ws(',', events.json), ']') AS json",
    )


def _call_join_key(call_id: str) -> str:
    return f"IF({call_id} IS NULL, NULL, struct(conv_id, {call_id} AS id))"


def _json_object(**field_exprs: str) -> str:
    """Build a SQL expression that serializes ``field_exprs`` as a JSON object with sorted keys and explicit nulls."""
    fields = ", ".join(f"'{name}', {field_exprs[name]}" for name in sorted(field_exprs))
    return f"to_json(named_struct({fields}), map('ignoreNullFields', 'false'))"
