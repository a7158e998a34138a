"""Minimum-cost edits that make a sequence of turns match the grammar ``(s?(ua)+)?`` over role initials.

Between two states of the grammar there is at most one string of each length. The turns are aligned to each of
these targets with the Wagner-Fischer algorithm (1974), in order of their lower bound on cost. The best cost so far
prunes most other lengths and restricts the remaining DP tables to a diagonal band (Ukkonen, 1985).

An ``audit`` is an edit script with one letter per operation: Delete, Insert, Keep or Rerole. Cost ties go to the
lexicographically smallest script. An insertion is attributed to the following turn, so no script for a segment of
turns is a prefix of another, and scripts for consecutive segments can be compared one segment at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

# A state is either the initial of the previous role or one of these two sentinels.
START, END = "^", "$"
STATES = (START, "s", "u", "a")

# Status of a turn's text: valid, kept only with a penalty, or always deleted.
SOUND, FLAWED, UNUSABLE = "-", "?", "x"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation and the penalty for keeping a truncated turn. Keeping a valid turn costs 0."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost something, and the surcharge must not be negative"
            )


class Repair(NamedTuple):
    """An edit script with its cost and the resulting role initials. Better repairs sort first."""

    cost: int
    audit: str
    target: str


class Route(NamedTuple):
    """The states before, between and after consecutive segments of turns, and the total cost of that path."""

    states: str
    cost: int


def _target_role_sequences(
    entry_state: str, exit_state: str, max_length: int
) -> Iterator[str]:
    """Yield the strings of role initials that lead from ``entry_state`` to ``exit_state``."""
    alternating = ("au" if entry_state == "u" else "ua") * max_length
    for sequence in (
        (alternating, "s" + alternating) if entry_state == START else (alternating,)
    ):
        for length in range(sequence[0] == "s", max_length + 1):
            if (entry_state + sequence)[length] in (
                (START, "a") if exit_state == END else exit_state
            ):
                yield sequence[:length]


def _align_to(
    target: str, roles: str, texts: str, band: range, is_last: bool, costs: EditCosts
) -> Repair | None:
    """Return the best alignment to ``target`` within the ``band`` of diagonals, or None if there is none.

    Each DP cell stores the remaining cost, so the backtrace runs forwards and can break ties alphabetically at each
    step. Unusable turns are not counted when computing a cell's diagonal.
    """
    usable_before = list(
        accumulate((status != UNUSABLE for status in texts), initial=0)
    )
    end_cell = (len(roles), len(target))
    unreachable = (math.inf, "")
    dp = {end_cell: (0, "")}
    for i in reversed(range(len(roles) + is_last)):
        for j in reversed(
            range(
                max(usable_before[i] + band.start, 0),
                min(usable_before[i] + band.stop, len(target) + 1),
            )
        ):
            target_role = target[j : j + 1]
            best = dp.get((i, j), unreachable)
            if target_role and target_role != "s":
                best = min(
                    best, (dp.get((i, j + 1), unreachable)[0] + costs.insert, "I")
                )
            if i < len(roles):
                best = min(
                    best, (dp.get((i + 1, j), unreachable)[0] + costs.delete, "D")
                )
            if i < len(roles) and target_role and texts[i] != UNUSABLE:
                keep_cost = dp.get((i + 1, j + 1), unreachable)[0] + costs.truncated * (
                    texts[i] == FLAWED
                )
                if roles[i] == target_role:
                    best = min(best, (keep_cost, "K"))
                elif target_role != "s":
                    best = min(best, (keep_cost + costs.rerole, "R"))
            dp[i, j] = best

    cost = dp.get((0, 0), unreachable)[0]
    edit_script = ""
    cell = (0, 0)
    if cost == math.inf:
        return None
    while cell != end_cell:
        edit_script += dp[cell][1]
        cell = cell[0] + (edit_script[-1] != "I"), cell[1] + (edit_script[-1] != "D")
    return Repair(cost, edit_script, target)


def align(
    roles: str,
    texts: str,
    costs: EditCosts,
    entry_state: str = START,
    exit_state: str = END,
) -> Repair | None:
    """Return the best repair from ``entry_state`` to ``exit_state``, or None if there is none.

    ``roles`` and ``texts`` have one character per turn: its role initial and its text status, respectively.
    """
    num_usable = len(texts) - texts.count(UNUSABLE)
    flawed_cost = min(costs.truncated, costs.delete)
    base_cost = costs.delete * texts.count(UNUSABLE) + flawed_cost * texts.count(FLAWED)
    min_delete_cost = costs.delete - flawed_cost * (FLAWED in texts)

    def lower_bound(target: str) -> int:
        return base_cost + max(
            (len(target) - num_usable) * costs.insert,
            (num_usable - len(target)) * min_delete_cost,
        )

    best = None
    for target in sorted(
        _target_role_sequences(entry_state, exit_state, 2 * num_usable + 2),
        key=lower_bound,
    ):
        if best and lower_bound(target) > best.cost:
            break
        # Each diagonal beyond those between the start and end cells costs one more insertion and one more deletion.
        slack = (
            (best.cost - lower_bound(target)) // (costs.insert + min_delete_cost)
            if best
            else num_usable
        )
        length_diff = len(target) - num_usable
        band = range(min(length_diff, 0) - slack, max(length_diff, 0) + slack + 1)
        if repair := _align_to(target, roles, texts, band, exit_state == END, costs):
            best = min(repair, best or repair)
    return best


def find_best_routes(
    roles: str, texts: str, costs: EditCosts, is_first: bool, is_last: bool
) -> list[Route]:
    """Return a segment's best route for each feasible pair of entry and exit states, sorted by edit script."""
    entries = (START,) if is_first else STATES
    exits = (END,) if is_last else STATES
    repairs = {
        entry + exit_: align(roles, texts, costs, entry, exit_)
        for entry in entries
        for exit_ in exits
    }
    feasible = sorted(
        (repair.audit, states, repair.cost)
        for states, repair in repairs.items()
        if repair
    )
    return [Route(states, cost) for _, states, cost in feasible]


def chain_routes(segments: Sequence[Sequence[Route]]) -> list[Route]:
    """Combine the ``find_best_routes`` results of consecutive segments into the best end-to-end routes.

    Each route includes the state at every segment boundary.
    """
    routes = [Route(state, 0) for state in STATES]
    for segment in segments:
        candidates = [
            Route(route.states + step.states[-1], route.cost + step.cost)
            for route in routes
            for step in segment
            if step.states[0] == route.states[-1]
        ]
        best_by_endpoints: dict[str, Route] = {}
        for route in sorted(candidates, key=lambda route: route.cost):
            best_by_endpoints.setdefault(route.states[0] + route.states[-1], route)
        routes = [route for route in candidates if route in best_by_endpoints.values()]
    return routes
