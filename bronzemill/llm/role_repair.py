"""Minimum-cost repair of invalid conversation role sequences using dynamic programming.

Valid sequences are defined by a state machine whose state is the role of the last message. Each turn
can be kept, relabelled, merged into the previous message, or preceded by inserted empty messages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

START, END = "start", "end"
ROLES = ("user", "assistant", "system", "tool")
STATES = (START, *ROLES, END)
ALLOWED_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant",),
    END: (),
}


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each edit operation. Relabelling costs the most because it can misattribute a message."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 4.0


class RepairStep(NamedTuple):
    """The edit applied to one turn. ``inserted`` holds the roles of empty messages inserted before it."""

    role: str
    merged: bool
    inserted: tuple[str, ...]


class Repair(NamedTuple):
    cost: float
    steps: tuple[RepairStep, ...]


@lru_cache(maxsize=1024)
def find_min_cost_repairs(
    roles: tuple[str | None, ...], entry: str, costs: RepairCosts
) -> dict[str, Repair]:
    """Return the minimum-cost repair of ``roles`` for each final state reachable from ``entry``.

    ``None`` is an unknown role and must be relabelled. ``END`` terminates the conversation.
    Ties are broken deterministically in favour of the first repair found.
    """
    state_costs, backpointers = {entry: 0.0}, []
    for input_role in roles:
        next_costs: dict[str, float] = {}
        predecessors: dict[str, tuple[str, RepairStep]] = {}
        for state, path_cost in state_costs.items():
            for step_cost, step in _candidate_steps(state, input_role, costs):
                if path_cost + step_cost < next_costs.get(step.role, math.inf):
                    next_costs[step.role], predecessors[step.role] = (
                        path_cost + step_cost,
                        (state, step),
                    )
        state_costs = next_costs
        backpointers.append(predecessors)
    return {
        state: Repair(path_cost, _backtrack(backpointers, state))
        for state, path_cost in state_costs.items()
    }


def find_min_cost_boundary_states(
    part_costs: Sequence[Sequence[Sequence[float]]],
) -> list[str]:
    """Return the states before, between and after a conversation's parts on the minimum-cost path.

    ``part_costs[p][i][j]`` is the cost of part ``p`` from ``STATES[i]`` to ``STATES[j]``.
    """
    indices = range(len(STATES))
    state_costs, backpointers = [
        0.0 if state == START else math.inf for state in STATES
    ], []
    for costs in part_costs:
        best = [
            min((state_costs[i] + costs[i][j], i) for i in indices) for j in indices
        ]
        state_costs = [path_cost for path_cost, _ in best]
        backpointers.append([predecessor for _, predecessor in best])
    path = [STATES.index(END)]
    for predecessors in reversed(backpointers):
        path.append(predecessors[path[-1]])
    return [STATES[index] for index in reversed(path)]


def _candidate_steps(
    state: str, input_role: str | None, costs: RepairCosts
) -> Iterator[tuple[float, RepairStep]]:
    for role in (END,) if input_role == END else ROLES:
        relabel_cost = 0.0 if role == input_role else costs.relabel
        if role == state != END:
            yield relabel_cost + costs.merge, RepairStep(role, True, ())
        if (inserted := _find_roles_to_insert(state, role)) is not None:
            yield relabel_cost + costs.insert * len(inserted), RepairStep(
                role, False, inserted
            )


@cache
def _find_roles_to_insert(state: str, role: str) -> tuple[str, ...] | None:
    """Return the fewest roles to insert between ``state`` and ``role``, or ``None`` if unreachable."""
    paths = [(state,)]
    for path in paths:
        if role in ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        paths.extend(
            (*path, next_state)
            for next_state in ALLOWED_TRANSITIONS[path[-1]]
            if next_state not in path
        )
    return None


def _backtrack(
    backpointers: list[dict[str, tuple[str, RepairStep]]], state: str
) -> tuple[RepairStep, ...]:
    steps = []
    for predecessors in reversed(backpointers):
        state, step = predecessors[state]
        steps.append(step)
    return tuple(reversed(steps))
