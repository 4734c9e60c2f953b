"""Format tool-use conversations: link calls to results, then order, validate and serialise them.

The input has one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``. Assistant turns
may contain calls, and turns with the role ``tool`` contain results, in any order::

    <tool_call>{"id": "b", "name": "f", "arguments": {...}, "depends_on": ["a"]}</tool_call>
    <tool_result>{"id": "b", "content": ...}</tool_result>

Invalid items are never dropped. They are flagged with these codes in the ``errors`` column:

``malformed_block``    a block that is not a JSON object with an id; it stays in the message text
``unknown_role``       a null role, or one other than system, user, assistant or tool
``unknown_tool``       a call to a tool that has no schema
``invalid_arguments``  a schema violation, followed by the path and the failing keyword
``repeated_id``        a call that reuses an id; the n-th result for an id matches its n-th call
``missing_result``     a call with no matching result
``orphan_result``      a result with no matching call; it is not reordered
``unmet_dependency``   a dependency on a call that is in a later turn or does not exist
``dependency_cycle``   a call in or downstream of a cycle; placed last in its turn, in source order
"""

import heapq
import re
from collections import defaultdict
from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gradehouse.llm.frames import null_to_empty, split_duplicate_candidates
from gradehouse.llm.json_values import (
    Schema,
    canonical,
    parse,
    validate_schema,
    iter_violations,
)
from gradehouse.operators.numbering import number_rows_within_groups
from gradehouse.operators.skew import salted_lookup
from gradehouse.sources.scratch import scratch_table

ROLES = ("system", "user", "assistant", "tool")
MESSAGE = "message"
CALL = "tool_call"
RESULT = "tool_result"

# Matches a candidate JSON body. Tags inside strings are plain text, since tool output may quote them.
_BODY_PATTERN = r"""(?:[^"<\\]++|"(?:[^"\\]++|\\.)*+")*+"""
_BLOCK_PATTERNS = {
    tag: re.compile(f"<{tag}>({_BODY_PATTERN})</{tag}>") for tag in (CALL, RESULT)
}

_BLOCK_TAG_BY_ROLE = {"assistant": CALL, "tool": RESULT}
_ITEMS_SCHEMA = """array<struct<
    kind: string, call_id: string, json: string, errors: array<string>, needs: array<string>>>"""


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return ``conv_id``, ``position``, ``kind``, ``json``, ``errors`` per message, call or result.

    ``tools`` maps each tool name to the JSON Schema of its arguments. Positions follow turn order.
    Calls within a turn are sorted topologically and each result directly follows its call, so a
    call comes after the results it depends on. No conversation has to fit in a single task.

    Input rows are deduplicated. Null turn numbers sort last, and ties are broken by role and then
    by a hash of the text. Text is never truncated, and null text is treated as empty. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored, and empty input returns no
    rows.
    """
    return _link_items(turns, tools).select(
        "chat.conv_id", "position", "kind", "json", "errors"
    )


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Schema], part_items: int = 1000
) -> DataFrame:
    """Serialise the items from ``link_tool_calls`` as one canonical JSON array per conversation.

    Returns ``conv_id``, ``part``, ``json``, ``n_items``, ``n_calls`` and the sorted ``errors``. To
    bound row size, a conversation with more than ``part_items`` items continues in parts 1, 2 and
    so on. A call and its result are always in the same part.
    """
    is_matched_result = (F.col("kind") == RESULT) & ~F.array_contains(
        "errors", "orphan_result"
    )
    part = F.floor(
        (F.col("position") - 1 - is_matched_result.cast("int")) / part_items
    ).alias("part")
    sorted_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    # Row numbering already partitioned by chat, so grouping by the same column avoids a shuffle.
    grouped = _link_items(turns, tools).groupBy("chat", part)
    formatted = grouped.agg(
        F.concat(F.lit("["), F.array_join(sorted_json, ","), F.lit("]")).alias("json"),
        F.count("*").alias("n_items"),
        F.count_if(F.col("kind") == CALL).alias("n_calls"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("errors")))).alias(
            "errors"
        ),
    )
    return formatted.select("chat.conv_id", *formatted.columns[1:])


def _link_items(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    items = scratch_table(_extract_items(turns, tools))
    key_cols = ["chat", "call_id", "kind"]
    unique, duplicate_candidates = split_duplicate_candidates(
        items.where(F.col("kind") != MESSAGE), *key_cols
    )
    numbered = unique.withColumn("occurrence", F.lit(1).cast("long")).unionByName(
        number_rows_within_groups(
            duplicate_candidates, key_cols, ["place"], "occurrence"
        )
    )
    keyed = numbered.select(
        F.struct("chat", "call_id", "occurrence").alias("key"),
        F.struct("place", "kind", "json", "errors").alias("item"),
        "needs",
    )
    calls = keyed.where(F.col("item.kind") == CALL).withColumnRenamed("item", "call")
    results = keyed.where(F.col("item.kind") == RESULT).select(
        "key", F.col("item").alias("result")
    )
    checked_calls = calls.join(_find_unmet_dependencies(calls), "key", "left")
    pairs = checked_calls.join(results.hint("shuffle_hash"), "key", "full")

    error_conditions = {
        "repeated_id": (F.col("item.kind") == CALL) & (F.col("key.occurrence") > 1),
        "unmet_dependency": (F.col("item.kind") == CALL) & F.col("is_unmet"),
        "missing_result": F.col("result").isNull(),
        "orphan_result": F.col("call").isNull(),
    }
    errors = F.array_compact(
        F.array(
            *(F.when(condition, code) for code, condition in error_conditions.items())
        )
    )
    linked = pairs.withColumn(
        "item", F.explode(F.array_compact(F.array("call", "result")))
    ).select(
        "key.chat",
        F.coalesce("call.place", "result.place").alias("place"),
        "item.kind",
        "item.json",
        F.concat("item.errors", errors).alias("errors"),
    )
    all_items = linked.unionByName(
        items.where(F.col("kind") == MESSAGE).select(linked.columns)
    )
    return number_rows_within_groups(
        all_items, ["chat"], ["place", "kind"], census=items
    )


def _extract_items(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Parse turns into items. ``chat`` wraps ``conv_id`` in a struct as a null-safe join key."""
    for schema in tools.values():
        validate_schema(schema)
    spark_type = DataType.fromDDL(_ITEMS_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def parse_turns(roles: pa.Array, texts: pa.Array) -> pa.Array:
        rows = zip(roles.to_pylist(), texts.to_pylist(), strict=True)
        return pa.array(
            [_parse_turn(role, text, tools) for role, text in rows], arrow_type
        )

    text = F.make_valid_utf8(null_to_empty("text")).alias("text")
    sort_key = F.struct(
        F.isnull("turn").alias("last"), "turn", "role", F.xxhash64("text").alias("tie")
    )
    cleaned = turns.select("conv_id", "turn", "role", text)
    unique, duplicate_candidates = split_duplicate_candidates(cleaned, *cleaned.columns)
    parsed = unique.union(duplicate_candidates.distinct()).select(
        F.struct("conv_id").alias("chat"),
        sort_key.alias("turn"),
        F.posexplode(F.arrow_udf(parse_turns, spark_type)("role", "text")).alias(
            "step", "item"
        ),
    )
    return parsed.select("chat", F.struct("turn", "step").alias("place"), "item.*")


def _find_unmet_dependencies(calls: DataFrame) -> DataFrame:
    """Return the ``key`` of each call with a dependency that is missing or in a later turn."""

    def build_join_key(call_id: Column) -> Column:
        return F.struct("key.chat", call_id.alias("call_id")).alias("needed")

    exploded = calls.select("key", "call.place", F.explode("needs").alias("need"))
    dependencies = exploded.select("key", "place", build_join_key(F.col("need")))
    first_calls = calls.where(F.col("key.occurrence") == 1)
    call_positions = first_calls.select(
        build_join_key(F.col("key.call_id")), F.col("call.place").alias("made_at")
    )
    is_unmet = F.col("made_at").isNull() | (F.col("made_at") > F.col("place"))
    unmet = salted_lookup(dependencies, call_positions, "needed").where(is_unmet)
    return unmet.select("key").distinct().withColumn("is_unmet", F.lit(True))


def _parse_turn(
    role: str | None, text: str, tools: Mapping[str, Schema]
) -> list[tuple]:
    kind = _BLOCK_TAG_BY_ROLE.get(role)
    content, blocks = _extract_blocks(text, kind) if kind else (text, [])
    items = (
        _sort_calls_topologically(blocks, tools)
        if kind == CALL
        else [_build_result_item(b) for b in blocks]
    )
    if blocks and not content:
        return items
    errors = [] if role in ROLES else ["unknown_role"]
    if kind == RESULT or (kind == CALL and f"<{CALL}>" in content):
        errors.append("malformed_block")
    message = canonical({"type": MESSAGE, "role": role, "content": content})
    return [(MESSAGE, None, message, errors, []), *items]


def _extract_blocks(text: str, tag: str) -> tuple[str, list[dict[str, Any]]]:
    """Return the text outside well-formed blocks, stripped if any were found, and those blocks."""
    text_parts = []
    blocks = []
    text_start = 0
    search_start = 0
    while match := _BLOCK_PATTERNS[tag].search(text, search_start):
        block = _try_parse(match[1])
        if isinstance(block, dict) and _has_valid_ids(block):
            blocks.append(block)
            text_parts.append(text[text_start : match.start()])
            text_start = search_start = match.end()
        else:
            search_start = match.start(1)
    return "".join([*text_parts, text[text_start:]]).strip() if blocks else text, blocks


def _has_valid_ids(block: dict[str, Any]) -> bool:
    dep_ids = block.get("depends_on", [])
    return isinstance(dep_ids, list) and all(
        isinstance(i, str) for i in [block.get("id"), *dep_ids]
    )


def _try_parse(text: str) -> Any:
    try:
        return parse(text)
    except ValueError:
        return text


def _build_result_item(block: dict[str, Any]) -> tuple:
    return RESULT, block["id"], canonical({**block, "type": RESULT}), [], []


def _sort_calls_topologically(
    calls: list[dict[str, Any]], tools: Mapping[str, Schema]
) -> list[tuple]:
    """Sort one turn's calls with Kahn's algorithm, breaking ties by source order."""
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    pending_deps, dependents = [], defaultdict(list)
    for index, call in enumerate(calls):
        pending_deps.append(
            {
                index_by_id[dep]
                for dep in call.get("depends_on", [])
                if dep in index_by_id
            }
        )
        for dep_index in pending_deps[index]:
            dependents[dep_index].append(index)

    ready = [index for index, deps in enumerate(pending_deps) if not deps]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for dependent in dependents[order[-1]]:
            pending_deps[dependent].remove(order[-1])
            if not pending_deps[dependent]:
                heapq.heappush(ready, dependent)
    order += [index for index, deps in enumerate(pending_deps) if deps]

    items = []
    for index in order:
        call, errors = _validate_call(calls[index], tools)
        errors += ["dependency_cycle"] if pending_deps[index] else []
        external_deps = [dep for dep in call["depends_on"] if dep not in index_by_id]
        items.append((CALL, call["id"], canonical(call), errors, external_deps))
    return items


def _validate_call(
    block: dict[str, Any], tools: Mapping[str, Schema]
) -> tuple[dict, list[str]]:
    """Return the normalised call and its errors, parsing arguments given as a JSON string."""
    name, arguments = block.get("name"), block.get("arguments", {})
    if isinstance(arguments, str):
        arguments = _try_parse(arguments)
    dep_ids = sorted(set(block.get("depends_on", [])))
    call = {**block, "type": CALL, "arguments": arguments, "depends_on": dep_ids}
    if not isinstance(name, str) or name not in tools:
        return call, ["unknown_tool"]
    return call, [
        f"invalid_arguments {violation}"
        for violation in iter_violations(arguments, tools[name])
    ]
