"""Repair chat logs into an optional system turn followed by alternating user and assistant turns.

Input rows are ``conv_id, turn, role, text``. Turns are grouped into bounded-size blocks, and ``turn_alignment``
computes the edits for each block. It receives only two characters per turn; the texts stay in the JVM.

Most conversations fit in one block and need one shuffle. Longer ones are never collected into a single row: each
block computes its minimum edit cost between every pair of grammar states, a tree reduction over those costs resolves
the state at each block boundary, and the blocks are then repaired independently. The result is the same as aligning
the whole conversation at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from placegauge.llm.texts import map_batches, sanitized_text
from placegauge.llm.turn_alignment import (
    END,
    FLAWED,
    SOUND,
    START,
    UNUSABLE,
    EditCosts,
    Route,
    align,
    chain_routes,
    find_best_routes,
)
from placegauge.operators.lookups import skew_safe_join
from placegauge.operators.ranking import rank_rows
from placegauge.storage.scratch import materialize

BLOCK_TURNS = 32

# Roles that a repair can assign to a turn, keyed by initial.
ROLES = {"u": "user", "a": "assistant"}

DEFECT_TYPES = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

_ROUTES_TYPE = "array<struct<states: string, cost: long>>"
_EDITS_TYPE = (
    "struct<cost: long, audit: string, kept: array<struct<source: int, role: string>>>"
)
_SUMMARY_ROWS = 1000


def _apply_block_udf(
    func: Callable[..., object], result_type: str, *cols: Column | str
) -> Column:
    """Apply ``func`` to each row of ``cols`` through an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batch: pa.Array) -> pa.Array:
        columns = batch.flatten()
        # Most blocks share a few common patterns, so memoize the results within each batch.
        row_func = (
            func
            if any(pa.types.is_nested(column.type) for column in columns)
            else cache(func)
        )
        return pa.array(
            list(map(row_func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return F.arrow_udf(apply, result_type)(F.struct(*cols))


def _collect_block_turns(turns_df: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", "is_seen"))
    ).alias("turns")
    return turns_df.groupBy("key", "block", "blocks").agg(sorted_turns)


def _build_long_conversation_blocks(turns_df: DataFrame, block_turns: int) -> DataFrame:
    """Split conversations into blocks, flag turns seen in earlier blocks, and add the preceding turn as ``before``."""
    ranked_df = rank_rows(
        turns_df,
        [F.asc("turn"), F.asc("role"), F.asc("text"), F.asc("serial")],
        by=["key"],
        total="rows",
    )
    content_hash = F.unhex(F.sha2(F.concat(F.sha2("role", 256), "text"), 256)).alias(
        "content"
    )
    block_cols = [
        F.expr(f"(rank - 1) div {block_turns} AS block"),
        F.expr(f"(rows - 1) div {block_turns} + 1 AS blocks"),
    ]
    assigned_df = ranked_df.select(
        "key", "turn", "role", "text", content_hash, *block_cols
    )
    block_ranges_df = assigned_df.groupBy("key", "content").agg(
        F.min("block").alias("first"), F.max("block").alias("last")
    )
    joined_df = skew_safe_join(
        assigned_df,
        materialize(block_ranges_df.where("first < last")),
        ["key", "content"],
    )
    blocks_df = materialize(
        _collect_block_turns(
            joined_df.withColumn("is_seen", F.expr("(block > first) IS TRUE"))
        )
    )
    last_turn = F.element_at("turns", -1).dropFields("text", "is_seen").alias("before")
    return blocks_df.join(
        blocks_df.select("key", F.expr("block + 1 AS block"), last_turn),
        ["key", "block"],
        "left",
    )


def _flag_defects(blocks_df: DataFrame) -> DataFrame:
    """Classify each turn by its first defect, then add per-block counts and the two input strings for ``align``."""
    defect_sql = r"""CASE
        WHEN NOT t.text RLIKE '[^\\x20\\x09-\\x0D]' THEN 'blank'
        WHEN t.is_seen OR array_position(contents, contents[i]) <= i THEN 'duplicate'
        WHEN right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM t.text), 1) NOT IN ('.', '!', '?') THEN 'truncated' END"""
    status_sql = f"CASE WHEN f IS NULL THEN '{SOUND}' WHEN f = 'truncated' THEN '{FLAWED}' ELSE '{UNUSABLE}' END"

    def sum_over_turns(template: str) -> str:
        previous = {
            name: f"if(i = 0, before.{name}, turns[i - 1].{name})"
            for name in ("turn", "role")
        }
        return f"aggregate(transform(turns, (t, i) -> {template.format(**previous)}), 0L, (sum, n) -> sum + coalesce(n, 0))"

    contents_df = blocks_df.withColumn(
        "contents", F.arrays_zip("turns.role", "turns.text")
    )
    return contents_df.withColumn(
        "faults", F.expr(f"transform(turns, (t, i) -> {defect_sql})")
    ).selectExpr(
        *blocks_df.drop("before").columns,
        sum_over_turns("greatest(t.turn - {turn} - 1, 0)") + " AS gaps",
        *(
            f"bigint(size(filter(faults, f -> f = '{name}'))) AS {name}"
            for name in DEFECT_TYPES
        ),
        sum_over_turns(
            "int(left({role}, 1) || left(t.role, 1) NOT IN ('su', 'ua', 'au'))"
        )
        + " AS illegal",
        "array_join(transform(turns, t -> rpad(t.role, 1, ' ')), '') AS roles",
        f"array_join(transform(faults, f -> {status_sql}), '') AS texts",
    )


def _resolve_boundary_states(routes_df: DataFrame, fan_in: int) -> DataFrame:
    """Return ``key, block, ends``: each block's entry and exit states in the optimal repair, given its ``routes``.

    Runs a tree reduction that merges ``fan_in`` blocks per level until one remains for each conversation.
    """

    def merge_routes(members: list[dict]) -> list[Route]:
        return chain_routes(
            [[Route(**route) for route in member["routes"]] for member in members]
        )

    parent_exprs = (
        f"block div {fan_in} AS block",
        f"(blocks - 1) div {fan_in} + 1 AS blocks",
    )
    groups_df = materialize(
        routes_df.selectExpr("key", "struct(block, routes) AS member", *parent_exprs)
        .groupBy("key", "block", "blocks")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .select(
            "key",
            "block",
            "blocks",
            _apply_block_udf(merge_routes, _ROUTES_TYPE, "members").alias("routes"),
        )
    )
    resolved_df = groups_df.where("blocks = 1").withColumn("ends", F.lit(START + END))
    if not (pending_df := groups_df.where("blocks > 1")).isEmpty():
        resolved_df = resolved_df.unionByName(
            pending_df.join(
                _resolve_boundary_states(pending_df, fan_in), ["key", "block"]
            )
        )
    route_sql = "filter(routes.states, states -> left(states, 1) || right(states, 1) = ends)[0] AS states"
    steps_df = resolved_df.selectExpr("key", "block", route_sql).selectExpr(
        "*", "explode(sequence(1, length(states) - 1)) AS at"
    )
    return steps_df.selectExpr(
        "key", f"block * {fan_in} + at - 1 AS block", "substr(states, at, 2) AS ends"
    )


def _repair_blocks(blocks_df: DataFrame, costs: EditCosts) -> DataFrame:
    def compute_edits(roles: str, text_statuses: str, boundary_states: str) -> tuple:
        cost, audit, target_roles = align(roles, text_statuses, costs, *boundary_states)
        source_indices = accumulate((edit != "I" for edit in audit[:-1]), initial=0)
        output_edits = [
            (edit, source_idx)
            for edit, source_idx in zip(audit, source_indices, strict=True)
            if edit != "D"
        ]
        output_turns = [
            (
                None if edit == "I" else source_idx,
                None if edit == "K" else ROLES[role_initial],
            )
            for (edit, source_idx), role_initial in zip(
                output_edits, target_roles, strict=True
            )
        ]
        return cost, audit, output_turns

    repaired_sql = """transform(edits.kept, k -> named_struct(
        'turn', turns[k.source].turn,
        'role', coalesce(k.role, turns[k.source].role),
        'text', coalesce(turns[k.source].text, ''))) AS repaired"""
    edits_df = blocks_df.withColumn(
        "edits", _apply_block_udf(compute_edits, _EDITS_TYPE, "roles", "texts", "ends")
    )
    return edits_df.selectExpr(
        "key.conv_id", "block", *COUNTS[:-1], "edits.cost", "edits.audit", repaired_sql
    )


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Return the ``COUNTS``, ``audit`` and ordered ``repaired`` turns per ``conv_id`` and zero-based ``block``.

    Each turn is classified by the first defect that applies: ``blank``, ``duplicate`` (same role and text as an
    earlier turn), or ``truncated`` (not ending in ``.``, ``!`` or ``?``). Blank and duplicate turns are deleted.
    ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid role transitions between adjacent turns. Roles
    are identified by their initial. Each repaired turn has its original ``turn`` number, a ``role`` and a ``text``;
    inserted turns have a null number and empty text. Counts and audits are additive across blocks, and the block size
    does not affect the repair.

    Turns are ordered by number, nulls first, with ties broken by role and text. Null roles and texts are treated as
    empty, repeated rows count as duplicates, and rows with a null ``conv_id`` form one conversation. Texts may be of
    any length. Other columns are ignored, and empty input produces empty output.
    """
    if block_turns < 2:
        raise ValueError("a block must hold at least two turns")
    role = F.make_valid_utf8(F.coalesce(F.col("role").cast("string"), F.lit("")))
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns_df.select(
        F.struct("conv_id"), F.col("turn").cast("long"), role, sanitized_text()
    )
    keyed_df = keyed_df.toDF("key", "turn", "role", "text")
    long_counts_df = materialize(
        keyed_df.groupBy("key").count().where(F.col("count") > block_turns)
    )
    counted_df = skew_safe_join(
        keyed_df, long_counts_df, ["key"], counted=long_counts_df, weight="count"
    )

    single_block_df = counted_df.where("count IS NULL").selectExpr(
        "*", "0L AS block", "1L AS blocks", "false AS is_seen"
    )
    blocks_df = _collect_block_turns(single_block_df).withColumn(
        "before", F.lit(None).cast("struct<turn: long, role: string>")
    )
    blocks_df = _flag_defects(blocks_df).withColumn("ends", F.lit(START + END))
    if not long_counts_df.isEmpty():

        def compute_routes(
            roles: str, text_statuses: str, is_first: bool, is_last: bool
        ) -> list[Route]:
            return find_best_routes(roles, text_statuses, costs, is_first, is_last)

        long_turns_df = counted_df.where("count IS NOT NULL").withColumn(
            "serial", F.monotonically_increasing_id()
        )
        long_blocks_df = _flag_defects(
            _build_long_conversation_blocks(materialize(long_turns_df), block_turns)
        )
        routes = _apply_block_udf(
            compute_routes,
            _ROUTES_TYPE,
            "roles",
            "texts",
            F.expr("block = 0"),
            F.expr("block = blocks - 1"),
        )
        routes_df = long_blocks_df.select(
            "key", "block", "blocks", routes.alias("routes")
        )
        blocks_df = blocks_df.unionByName(
            long_blocks_df.join(
                _resolve_boundary_states(routes_df, block_turns), ["key", "block"]
            )
        )
    return _repair_blocks(blocks_df, costs)


def summarize_repairs(blocks_df: DataFrame) -> DataFrame:
    """Return each conversation's ``COUNTS``, full ``audit``, and ``repaired_sha256`` over its ``role:text`` lines.

    The digest cannot be merged from partial results, so each conversation's blocks are streamed through it in order.
    A task holds only one batch of blocks in memory, plus the audit string (one character per edit).
    """

    def summarize_conversation(conv_id: object, blocks: Iterator[dict]) -> dict:
        counts, audits, digest, separator = (
            dict.fromkeys(COUNTS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for block in blocks:
            counts = {name: total + block[name] for name, total in counts.items()}
            audits.append(block["audit"])
            if block["lines"]:
                digest.update(separator + block["lines"])
                separator = b"\n"
        return {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        summaries = (
            summarize_conversation(*conversation)
            for conversation in groupby(blocks, itemgetter("conv_id"))
        )
        while chunk := list(islice(summaries, _SUMMARY_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    schema = blocks_df.selectExpr(
        "conv_id", *COUNTS, "audit", "audit AS repaired_sha256"
    ).schema
    arrow_type = to_arrow_type(schema)
    lines_sql = r"binary(array_join(transform(repaired, t -> t.role || ':' || t.text), '\n')) AS lines"
    lines_df = blocks_df.selectExpr("conv_id", "block", *COUNTS, "audit", lines_sql)
    return map_batches(
        lines_df.repartition("conv_id").sortWithinPartitions("conv_id", "block"),
        summarize_partition,
        schema.toDDL(),
    )
