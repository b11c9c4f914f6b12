"""A state machine for valid chat role sequences, and minimum-cost repair of turns that violate it."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

START = "start"
ROLES = ("system", "user", "assistant", "tool")
STATES = (START, *ROLES)
# Allowed next roles for each state (the role of the last message). A conversation must end with the assistant.
TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
FINAL_STATE = "assistant"
# The only roles a repair may insert or assign, so it never fabricates a system prompt or tool output.
SPEAKERS = ("user", "assistant")


class RepairStep(NamedTuple):
    """An edit for one turn: assign it ``role``, after any ``inserted`` empty messages or ``merged`` into the last."""

    cost: int
    role: str
    inserted: tuple[str, ...] = ()
    merged: bool = False


class Message(NamedTuple):
    """A span of ``n_turns`` turns from index ``first``. ``continues`` is set if it began before the repaired turns."""

    role: str
    first: int
    n_turns: int
    continues: bool = False


class Repair(NamedTuple):
    """The repaired messages, with the total cost and edit counts."""

    messages: list[Message]
    cost: int
    n_merged: int
    n_relabelled: int
    n_inserted: int


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each edit. ``relabel`` applies to every turn whose role changes, unless its role was unknown."""

    merge: int = 3
    insert: int = 4
    relabel: int = 5

    def repair(
        self,
        roles: Sequence[str | None],
        entry_state: str = START,
        exit_state: str | None = None,
    ) -> Repair:
        """Return the minimum-cost repair from ``entry_state`` to ``exit_state``, or to a valid ending by default."""
        totals, backpointers = self._search(roles, entry_state)
        state = exit_state or min(
            totals, key=lambda last: totals[last] + self._closing_cost(last)
        )
        closing_roles = () if exit_state else _find_closing_roles(state)
        cost = totals[state] + self.insert * len(closing_roles)
        steps = []
        for predecessors in reversed(backpointers):
            state, step = predecessors[state]
            steps.append(step)
        steps.reverse()
        return Repair(
            _build_messages(steps)
            + [Message(role, len(steps), 0) for role in closing_roles],
            cost,
            n_merged=sum(step.merged for step in steps),
            n_relabelled=sum(step.role != role for step, role in zip(steps, roles)),
            n_inserted=sum(len(step.inserted) for step in steps) + len(closing_roles),
        )

    def crossing_costs(self, roles: Sequence[str | None]) -> list[list[float]]:
        """Return the repair cost matrix by entry and exit state, in ``STATES`` order, with infinity if unreachable."""
        totals_by_entry = (
            self._search(roles, entry_state)[0] for entry_state in STATES
        )
        return [
            [float(totals.get(exit_state, math.inf)) for exit_state in STATES]
            for totals in totals_by_entry
        ]

    def join_parts(
        self, cost_matrices: Sequence[Sequence[Sequence[float]]]
    ) -> list[tuple[str, str | None]]:
        """Return the optimal entry and exit state for each part of a conversation, given their ``crossing_costs``."""
        state_ids = range(len(STATES))
        remaining_costs, best_next = [self._closing_cost(state) for state in STATES], []
        for costs in reversed(cost_matrices):
            best_exits = [
                min(
                    (row[exit_id] + remaining_costs[exit_id], exit_id)
                    for exit_id in state_ids
                )
                for row in costs
            ]
            remaining_costs = [cost for cost, _ in best_exits]
            best_next.append([exit_id for _, exit_id in best_exits])
        path = [STATES.index(START)]
        for successors in reversed(best_next[1:]):
            path.append(successors[path[-1]])
        entry_states = [STATES[state_id] for state_id in path]
        return list(zip(entry_states, [*entry_states[1:], None]))

    def _search(
        self, roles: Sequence[str | None], entry_state: str
    ) -> tuple[dict[str, int], list[dict]]:
        """Run a Viterbi search. Return the minimum cost per end state and per-turn ``(state, step)`` backpointers."""
        totals, backpointers = {entry_state: 0}, []
        for role in roles:
            next_totals, predecessors = {}, {}
            for state, total in totals.items():
                for step in self._steps[state, role]:
                    if total + step.cost < next_totals.get(step.role, math.inf):
                        next_totals[step.role], predecessors[step.role] = (
                            total + step.cost,
                            (state, step),
                        )
            totals = next_totals
            backpointers.append(predecessors)
        return totals, backpointers

    @cached_property
    def _steps(self) -> dict[tuple[str, str | None], list[RepairStep]]:
        return {
            (state, role): list(self._ways(state, role))
            for state in STATES
            for role in (*ROLES, None)
        }

    def _ways(self, state: str, original_role: str | None) -> Iterator[RepairStep]:
        for role in dict.fromkeys(
            (original_role, *SPEAKERS) if original_role else SPEAKERS
        ):
            cost = self.relabel if original_role not in (role, None) else 0
            if (inserted := _find_filler_roles(state, role)) is not None:
                yield RepairStep(cost + self.insert * len(inserted), role, inserted)
            if role == state:
                yield RepairStep(cost + self.merge, role, merged=True)

    def _closing_cost(self, state: str) -> int:
        return self.insert * len(_find_closing_roles(state))


def _find_filler_roles(state: str, role: str) -> tuple[str, ...] | None:
    """Return the roles of the fewest empty messages needed between ``state`` and ``role``, or None if unreachable."""
    inserted = []
    while role not in TRANSITIONS[state]:
        state = next(
            next_role for next_role in TRANSITIONS[state] if next_role in SPEAKERS
        )
        if state in inserted:
            return None
        inserted.append(state)
    return tuple(inserted)


def _find_closing_roles(state: str) -> tuple[str, ...]:
    return (
        ()
        if state == FINAL_STATE
        else (*_find_filler_roles(state, FINAL_STATE), FINAL_STATE)
    )


def _build_messages(steps: Sequence[RepairStep]) -> list[Message]:
    messages: list[Message] = []
    for turn, step in enumerate(steps):
        messages += [Message(role, turn, 0) for role in step.inserted]
        if step.merged and messages:
            messages[-1] = messages[-1]._replace(n_turns=messages[-1].n_turns + 1)
        else:
            messages.append(Message(step.role, turn, 1, continues=step.merged))
    return messages
