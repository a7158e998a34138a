"""Tests for conversation repair, checked against exhaustive search. All chat turns are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placegauge.llm import queries, turn_alignment
from placegauge.llm.conversations import repair_conversations, summarize_repairs
from placegauge.llm.turn_alignment import (
    FLAWED,
    SOUND,
    UNUSABLE,
    EditCosts,
    align,
    chain_routes,
    find_best_routes,
)
from placegauge.storage.tables import create_small_df
from tests.helpers import (
    force_large_table_plans,
    collect_sorted_rows,
    read_sample_table,
)
from tests.llm.corpora import sort_nulls_last
from tests.llm.plain_repairs import reference_summaries

TURN_STRATEGY = st.tuples(
    st.sampled_from("suuaat"), st.sampled_from([SOUND, SOUND, FLAWED, UNUSABLE])
)
COSTS_STRATEGY = st.just(EditCosts()) | st.builds(
    EditCosts, *[st.integers(1, 5)] * 3, st.integers(0, 6)
)


def encode_turns(turns):
    return "".join(role for role, _ in turns), "".join(status for _, status in turns)


def enumerate_repairs(turns, costs, cost=0, audit="", output_roles=""):
    """Yield every edit sequence that satisfies the role grammar, with at most two consecutive insertions."""
    if not re.fullmatch("s?(ua)*u?", output_roles):
        return
    if not turns and re.fullmatch("(s?(ua)+)?", output_roles):
        yield cost, audit, output_roles
    for role in "" if audit.endswith("II") else "ua":
        yield from enumerate_repairs(
            turns, costs, cost + costs.insert, audit + "I", output_roles + role
        )
    for input_role, status in turns[:1]:
        yield from enumerate_repairs(
            turns[1:], costs, cost + costs.delete, audit + "D", output_roles
        )
        for role in () if status == UNUSABLE else {input_role, "u", "a"}:
            edit_cost = costs.truncated * (status == FLAWED) + costs.rerole * (
                role != input_role
            )
            yield from enumerate_repairs(
                turns[1:],
                costs,
                cost + edit_cost,
                audit + "KR"[role != input_role],
                output_roles + role,
            )


@settings(deadline=None, max_examples=300)
@given(st.lists(TURN_STRATEGY, max_size=4), COSTS_STRATEGY)
def test_align_returns_lexicographically_first_min_cost_repair(turns, costs):
    assert align(*encode_turns(turns), costs) == min(enumerate_repairs(turns, costs))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(TURN_STRATEGY, min_size=1, max_size=4), min_size=1, max_size=6),
    COSTS_STRATEGY,
)
def test_blockwise_repair_matches_full_repair(blocks, costs):
    routes = [
        find_best_routes(*encode_turns(block), costs, i == 0, i == len(blocks) - 1)
        for i, block in enumerate(blocks)
    ]
    (route,) = chain_routes(routes)
    audits = [
        align(*encode_turns(block), costs, *route.states[i : i + 2]).audit
        for i, block in enumerate(blocks)
    ]
    assert (route.cost, "".join(audits)) == align(
        *encode_turns(sum(blocks, [])), costs
    )[:2]


def test_cost_bound_prunes_lengths_and_narrows_bands(monkeypatch):
    band_widths = []
    original_align_to = turn_alignment._align_to
    monkeypatch.setattr(
        turn_alignment,
        "_align_to",
        lambda *args: band_widths.append(len(args[3])) or original_align_to(*args),
    )
    roles = "ua" * 20 + "a" + "ua" * 20 + "u"
    assert align(roles, SOUND * len(roles), EditCosts())[:2] == (
        6,
        "K" * 40 + "I" + "K" * 42 + "I",
    )
    assert len(band_widths) <= 4 and max(band_widths[1:]) <= 3


def table(spark, rows):
    extra_columns = {
        name: F.lit("extra")
        for name in ("key", "block", "turns", "count", "rank", "cost", "_salt", "a.b")
    }
    turns_df = create_small_df(
        spark, rows, "conv_id long, turn int, role string, text string"
    )
    return turns_df.repartition(3).withColumns(extra_columns)


def generate_conversation(conv_id, num_turns):
    rng, rows = random.Random(conv_id), []
    for turn in range(num_turns):
        role = rng.choice(
            [("user", "assistant")[turn % 2]] * 12
            + ["system", "user", "tool", "agent", "", None]
        )
        text = rng.choice(
            [f"Line {turn}."] * 9
            + [f"Cut {turn}", "Yes!\v\f\r\n", "Sure?\xa0", " \t", "", None]
        )
        rows += [
            (conv_id, rng.choice([turn] * 20 + [turn + 1, None]), role, text)
        ] * rng.choice([1] * 9 + [0, 2])
    return rows


def test_repairs_example_conversation(spark):
    turns = [
        (0, "system", "Help."),
        (1, "assistant", "Hi."),
        (2, "user", "Why"),
        (5, "user", "Why"),
        (6, "x", "So."),
    ]
    (block,) = repair_conversations(
        table(spark, [(7, *turn) for turn in turns])
    ).collect()
    assert block[:-1] == (7, 0, 2, 0, 1, 1, 3, 3 + 3 + 4 + 3, "KIKKDR")
    assert block.repaired == [
        turns[0],
        (None, "user", ""),
        turns[1],
        turns[2],
        (6, "assistant", "So."),
    ]


@pytest.mark.parametrize(
    ("block_turns", "costs"),
    [(32, EditCosts()), (5, EditCosts()), (200, EditCosts(2, 1, 2, 1))],
)
def test_edge_cases_match_reference_for_any_block_size(spark, block_turns, costs):
    rows = [
        row
        for conv_id in range(60)
        for row in generate_conversation(conv_id, conv_id % 12)
    ] + generate_conversation(99, 130)
    rows += [(None, *row[1:]) for row in generate_conversation(100, 40)]
    rows += [(101, None, None, None)] * 40 + [
        (102, -3, "user", "é🙂 " * 100_000),
        (103, 0, "system", "Alone."),
    ]
    summaries = summarize_repairs(
        repair_conversations(table(spark, rows), costs, block_turns)
    )
    assert collect_sorted_rows(summaries) == sort_nulls_last(
        reference_summaries(rows, costs)
    )


def test_skewed_conversation_is_spread_across_partitions(spark):
    rows = [
        row for conv_id in range(1, 400) for row in generate_conversation(conv_id, 8)
    ] + generate_conversation(0, 1200)
    rows += [(0, 7, "user", "Again.")] * 400
    with force_large_table_plans(spark):
        blocks = repair_conversations(table(spark, rows))
        block_stats = blocks.select(
            "conv_id", F.spark_partition_id(), F.length(F.translate("audit", "I", ""))
        ).collect()
        assert collect_sorted_rows(summarize_repairs(blocks)) == sort_nulls_last(
            reference_summaries(rows)
        )
    assert (
        len({partition for conv_id, partition, _ in block_stats if conv_id == 0}) >= 7
        and max(size for *_, size in block_stats) == 32
    )


def test_empty_input_returns_no_rows(spark):
    assert summarize_repairs(repair_conversations(table(spark, []))).collect() == []


def test_audit_conversations_matches_reference(spark, larger_data_dir):
    rows = [
        tuple(row.values())
        for row in read_sample_table(larger_data_dir, "conversations").to_pylist()
    ]
    assert collect_sorted_rows(
        queries.audit_conversations(spark, larger_data_dir)
    ) == sort_nulls_last(reference_summaries(rows))
