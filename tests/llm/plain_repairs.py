"""Pure-Python reference implementation of conversation repair, without DataFrames, banding or blocking."""

import hashlib
import heapq
from collections import defaultdict
from itertools import pairwise

from placegauge.llm.turn_alignment import EditCosts

WHITESPACE = " \t\n\v\f\r"


def find_initial_faults(turns):
    """Return the first failed check, or None, for each of the ordered ``(turn, role, text)`` tuples."""
    faults, seen = [], set()
    for _, role, text in turns:
        checks = {
            "blank": not text.strip(WHITESPACE),
            "duplicate": (role, text) in seen,
            "truncated": not text.rstrip(WHITESPACE).endswith((".", "!", "?")),
        }
        faults.append(next((name for name, failed in checks.items() if failed), None))
        seen.add((role, text))
    return faults


def find_min_cost_repair(turns, faults, costs):
    """Return the cost, audit string and output lines of the first complete repair found by best-first search."""
    frontier, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, pos, last_role, lines = heapq.heappop(frontier)
        if pos == len(turns) and last_role in ("", "a"):
            return cost, audit, lines
        if (pos, last_role) in visited:
            continue
        visited.add((pos, last_role))
        expected_role = "assistant" if last_role == "u" else "user"
        transitions = [
            (costs.insert, "I", pos, expected_role[0], (f"{expected_role}:",))
        ]
        if pos < len(turns):
            (_, role, text), penalty = turns[pos], costs.truncated * (
                faults[pos] == "truncated"
            )
            transitions.append((costs.delete, "D", pos + 1, last_role, ()))
            if faults[pos] not in ("blank", "duplicate"):
                transitions.append(
                    (
                        costs.rerole + penalty,
                        "R",
                        pos + 1,
                        expected_role[0],
                        (f"{expected_role}:{text}",),
                    )
                )
                if role[:1] == expected_role[0] or (role[:1] == "s" and not last_role):
                    transitions.append(
                        (penalty, "K", pos + 1, role[0], (f"{role}:{text}",))
                    )
        for edit_cost, op, next_pos, role_code, new_lines in transitions:
            heapq.heappush(
                frontier,
                (cost + edit_cost, audit + op, next_pos, role_code, lines + new_lines),
            )


def reference_summary(turns, costs=EditCosts()):
    """Return the expected ``summarize_repairs`` values for one conversation's ``(turn, role, text)`` tuples."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    faults = find_initial_faults(turns)
    cost, audit, lines = find_min_cost_repair(turns, faults, costs)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def reference_summaries(rows, costs=EditCosts()):
    """Group ``(conv_id, turn, role, text)`` rows by conversation and apply ``reference_summary`` to each."""
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    return [
        (conv_id, *reference_summary(turns, costs))
        for conv_id, turns in conversations.items()
    ]
