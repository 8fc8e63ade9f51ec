"""Format tool-calling chats: match calls to their results, then order, validate and serialise them.

Input rows follow ``MESSAGE_SCHEMA``. A message may list ``tool_calls``, each of which may depend on
other calls; a message whose role is ``tool`` is the result of the call ``tool_call_id``. Calls and
results are hash-joined on conversation ID and call ID. A conversation is never collected into a
single task, so it may be of any length.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from loanloom.llm.json_values import (
    canonical,
    parse_json,
    check_schema_supported,
    iter_schema_violations,
)
from loanloom.llm.texts import sanitize_text
from loanloom.llm.transport import map_rows
from loanloom.operators.joins import salted_join
from loanloom.sources.scratch import stored

TOOL_CALL_TYPE = (
    "struct<id string, name string, arguments string, depends_on array<string>>"
)
MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls array<{TOOL_CALL_TYPE}>, tool_call_id string"
ROLES = ("system", "user", "assistant", "tool")

_PREPARED_SCHEMA = """conv_id long, turn long, role string, call_id string, json string,
    problems array<string>,
    calls array<struct<call_id string, needs array<string>, problems array<string>>>"""
_VALID_EXPR = "every(size(problems) = 0) AS valid"


def topological_order(calls: Sequence[Mapping]) -> tuple[list[int], list[int]]:
    """Return the indices of runnable calls in dependency order, and of calls blocked by a cycle.

    Ties between ready calls go to the lowest index, so an already valid order is preserved.
    """
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    in_degrees, dependants = [], [[] for _ in calls]
    for index, call in enumerate(calls):
        dependencies = {
            index_by_id[dep_id]
            for dep_id in _get_dependencies(call)
            if dep_id in index_by_id
        }
        in_degrees.append(len(dependencies))
        for dependency in dependencies:
            dependants[dependency].append(index)
    ready = [index for index, degree in enumerate(in_degrees) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for dependant in dependants[order[-1]]:
            in_degrees[dependant] -= 1
            if not in_degrees[dependant]:
                heapq.heappush(ready, dependant)
    return order, [index for index, degree in enumerate(in_degrees) if degree]


def _get_dependencies(call: Mapping) -> list[str]:
    return sorted({dep_id for dep_id in call["depends_on"] or () if dep_id is not None})


def _validate_call(
    call: Mapping, schemas: Mapping[str, Mapping]
) -> tuple[dict, list[str]]:
    """Return a call's serialisable payload and its problems. Malformed arguments stay as raw text."""
    problems = [] if call["name"] in schemas else ["unknown_tool"]
    try:
        arguments = parse_json(call["arguments"] or "{}")
        violations = iter_schema_violations(arguments, schemas.get(call["name"], True))
        problems += (f"invalid_arguments {violation}" for violation in violations)
    except ValueError:
        arguments = call["arguments"]
        problems.append("malformed_arguments")
    payload = {"id": call["id"], "name": call["name"], "arguments": arguments}
    return (
        payload
        | ({"depends_on": _get_dependencies(call)} if _get_dependencies(call) else {}),
        problems,
    )


def _prepare_message(message: Mapping, schemas: Mapping[str, Mapping]) -> dict:
    """Serialise one message and run the checks that do not depend on other messages."""
    role = message["role"]
    calls = [call for call in message["tool_calls"] or () if call]
    call_id = message["tool_call_id"] if role == "tool" else None
    body = {"role": role, "content": message["text"]}
    body |= {"tool_call_id": call_id} if role == "tool" else {}
    problems = [] if role in ROLES else ["unknown_role"]
    problems += ["call_not_by_assistant"] if calls and role != "assistant" else []

    order, blocked = topological_order(calls)
    local_ids = {call["id"] for call in calls}
    call_records = []
    for step, index in enumerate(order + blocked):
        payload, call_problems = _validate_call(calls[index], schemas)
        body.setdefault("tool_calls", []).append(payload)
        call_problems += ["dependency_cycle"] if step >= len(order) else []
        external_deps = [
            dep_id
            for dep_id in _get_dependencies(calls[index])
            if dep_id not in local_ids
        ]
        call_records.append(
            {
                "call_id": payload["id"],
                "needs": external_deps,
                "problems": call_problems,
            }
        )
    index = {"conv_id": message["conv_id"], "turn": message["turn"], "role": role}
    return index | {
        "call_id": call_id,
        "json": canonical(body),
        "problems": problems,
        "calls": call_records,
    }


def format_chats(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``step``, ``role``, ``call_id``, canonical ``json`` and ``problems``.

    Sorting by the first three columns gives transcript order. A message has step 0 and lists its
    calls in dependency order. Their results follow in that order as steps 1, 2, ... of the same turn,
    regardless of where they were logged. ``schemas`` maps each tool to the JSON Schema of its
    arguments, and a call's problems are reported on its result row.

    No rows are dropped. A call without a result gets a row with null ``json`` and ``missing_result``.
    For a duplicate call ID, the earliest call is matched to the earliest result; the other calls are
    flagged ``duplicate_call`` and the other results stay at their own turn as ``unmatched_result``,
    like results without a call. Null call IDs never match, null text is treated as empty, null turns
    sort first, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    for schema in schemas.values():
        check_schema_supported(schema)
    prepared = _prepare_messages(messages, schemas).withColumn(
        "row", monotonically_increasing_id()
    )
    prepared = stored(prepared, "chat-messages")

    base_columns = "conv_id, turn, 0 AS step, role, call_id"
    results = prepared.filter("role = 'tool'")
    unmatched_expr = f"struct({base_columns}, array_append(problems, 'unmatched_result') AS problems)"
    # Matching uses only IDs, so this is the only shuffle of the result text.
    tool_entries = (
        _match_calls_to_results(prepared, results)
        .hint("shuffle_hash")
        .join(
            results.selectExpr("row", "json", f"{unmatched_expr} AS stray"),
            "row",
            "full",
        )
        .selectExpr("coalesce(claim, stray) AS entry", "json")
    )
    non_tool_entries = prepared.filter("NOT role <=> 'tool'").selectExpr(
        f"struct({base_columns}, problems)", "json"
    )
    entries = tool_entries.union(non_tool_entries).select("entry.*", "json")
    return entries.select(
        "conv_id", "turn", "step", "role", "call_id", "json", "problems"
    )


def _match_calls_to_results(prepared: DataFrame, results: DataFrame) -> DataFrame:
    """Return each call's result ``row`` (negative if unmatched) and its output columns as ``claim``."""
    join_key_expr = "struct(conv_id, call_id) AS link"
    calls = prepared.selectExpr(
        "conv_id", "turn", "row", "json", "posexplode(calls) AS (step, call)"
    )
    calls = calls.selectExpr(
        "conv_id",
        "struct(turn, xxhash64(json) AS tie, row, step + 1 AS step) AS place",
        "call.*",
    ).selectExpr("*", join_key_expr)
    results = results.selectExpr(
        "call_id", "struct(turn, xxhash64(json) AS tie, row) AS place", join_key_expr
    )
    first_calls, first_results = (
        df.filter("call_id IS NOT NULL").groupBy("link").agg(F.min("place").alias(name))
        for df, name in ((calls, "call"), (results, "result"))
    )
    matches = first_calls.join(first_results.hint("shuffle_hash"), "link", "left")
    matches = stored(matches.select("link", "call", "result.row"), "chat-links")

    joined = salted_join(calls, matches, ["link"], "place", "left")
    joined = joined.join(_find_unmet_dependencies(calls, matches), "place", "left")
    has_result = "place = call AND row IS NOT NULL"
    problems_expr = f"""concat(problems, array_compact(array(unmet,
        if(place <> call, 'duplicate_call', NULL), if({has_result}, NULL, 'missing_result'))))"""
    return joined.selectExpr(
        f"if({has_result}, row, -1 - place.row) AS row",
        f"""struct(link.conv_id, place.turn, place.step, 'tool' AS role, link.call_id,
            {problems_expr} AS problems) AS claim""",
    )


def _prepare_messages(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    def prepare_rows(rows: Iterator[dict]) -> Iterator[dict]:
        return (_prepare_message(message, schemas) for message in rows)

    typed = messages.select(
        *(col(f.name).cast(f.dataType) for f in StructType.fromDDL(MESSAGE_SCHEMA))
    )
    return map_rows(
        typed.withColumn("text", sanitize_text()), prepare_rows, _PREPARED_SCHEMA
    )


def _find_unmet_dependencies(calls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``place`` of each call with a dependency in neither its message nor an earlier turn."""
    dependencies = calls.selectExpr("conv_id", "place", "explode(needs) AS call_id")
    dependencies = dependencies.selectExpr("place", "struct(conv_id, call_id) AS link")
    dependencies = salted_join(dependencies, matches, ["link"], "place", "left")
    unmet = (
        dependencies.filter("NOT coalesce(call.turn < place.turn, false)")
        .select("place")
        .distinct()
    )
    return unmet.withColumn("unmet", lit("unknown_dependency"))


def build_conversation_report(formatted: DataFrame) -> DataFrame:
    """Return message, call and problem counts and a ``valid`` flag for each ``conv_id``."""
    return formatted.groupBy("conv_id").agg(
        count("json").alias("n_messages"),
        expr("count_if(step > 0) AS n_calls"),
        expr("sum(size(problems)) AS n_problems"),
        expr(_VALID_EXPR),
    )


def build_transcripts(
    formatted: DataFrame, turns_per_part: int = 1024, with_problems: bool = False
) -> DataFrame:
    """Build one training record (canonical ``json`` and a ``valid`` flag) per ``conv_id`` and ``part``.

    A part spans ``turns_per_part`` turn numbers, so a long conversation is split into many records.
    Results always stay in the same part as their calls, and messages with a null turn have a null
    part. If ``with_problems`` is set, ``problems`` lists each ``problem`` of a record in order, with
    its ``turn``, ``step`` and ``call_id``.
    """
    messages_expr = (
        "array_join(sort_array(collect_list(struct(turn, step, json))).json, ',')"
    )
    record = concat(lit('{"messages":['), expr(messages_expr), lit("]}")).alias("json")
    part = floor(col("turn") / turns_per_part).alias("part")
    problems_expr = "transform(problems, problem -> struct(turn, step, call_id, problem AS problem))"
    problem_columns = [
        expr(f"sort_array(flatten(collect_list({problems_expr}))) AS problems")
    ] * with_problems
    return formatted.groupBy("conv_id", part).agg(
        record, expr(_VALID_EXPR), *problem_columns
    )
