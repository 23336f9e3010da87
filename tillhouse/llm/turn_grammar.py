"""Viterbi steps for repairing a conversation to match the grammar: an optional system turn, then user/assistant pairs.

Each turn is encoded as a one-byte *symbol*: its role index plus ``len(ROLES)`` times its fault index. A *cost
vector* holds, for each grammar state, the minimum cost of completing the conversation from a given position.
Vectors that differ only by a constant produce the same edits, so they share one id. Insertions bound the cost
differences between states, so there are few distinct ids and each step is a table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

# Role initials: system, user, assistant, and None for any other role.
ROLES = ("s", "u", "a", None)
FAULTS = SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

# Grammar states: the start of the conversation, or the role of the previous turn.
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Id of the cost vector at the end of a conversation.
AT_END = 0

_SYMBOL_IDS = range(len(ROLES) * len(FAULTS))
_CostVector = tuple[int, ...]


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class _Transition(NamedTuple):
    """The ``edits`` for one turn, including any insertions before it, with their ``cost`` and the next ``state``."""

    edits: str
    cost: int
    state: int


def _next_expected_state(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _closing_insertions(state: int) -> str:
    """Return the insertions needed to complete a conversation that ends in ``state``."""
    return {AFTER_SYSTEM: "II", AFTER_USER: "I"}.get(state, "")


def _iter_transitions(
    state: int, symbol: int, costs: EditCosts
) -> Iterator[_Transition]:
    """Yield every transition for a turn. A third consecutive insertion would only return to an earlier state."""
    fault, role = divmod(symbol, len(ROLES))
    for insertions in ("", "I", "II"):
        base_cost = costs.insert * len(insertions)
        yield _Transition(f"{insertions}D", base_cost + costs.delete, state)
        if fault in (SOUND, TRUNCATED):
            base_cost += costs.truncated * (fault == TRUNCATED)
            yield _Transition(
                f"{insertions}R", base_cost + costs.rerole, _next_expected_state(state)
            )
            if ROLES[role] == ("a" if state == AFTER_USER else "u"):
                yield _Transition(
                    f"{insertions}K", base_cost, _next_expected_state(state)
                )
            if ROLES[role] == "s" and state == START:
                yield _Transition("K", base_cost, AFTER_SYSTEM)
        state = _next_expected_state(state)


class Trellis:
    """Lookup tables of the backward step and the best transition for every symbol and reachable cost vector."""

    def __init__(self, costs: EditCosts) -> None:
        if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
            raise ValueError("every edit must cost something")
        vectors: list[_CostVector] = [
            tuple(costs.insert * len(_closing_insertions(state)) for state in STATES)
        ]
        vector_ids = {vectors[0]: AT_END}
        self._before: list[list[int]] = [[] for _ in _SYMBOL_IDS]
        self._best: list[list[list[_Transition]]] = [[] for _ in _SYMBOL_IDS]
        transitions = [
            [list(_iter_transitions(state, symbol, costs)) for state in STATES]
            for symbol in _SYMBOL_IDS
        ]
        # Breadth-first search: the list is extended during iteration until no new vectors are reachable.
        for costs_after in vectors:
            for symbol in _SYMBOL_IDS:
                # A transition ends in its only letter other than I, so none is a prefix of another and
                # breaking ties locally gives the lexicographically smallest edit script.
                best = [
                    min((t.cost + costs_after[t.state], t) for t in options)
                    for options in transitions[symbol]
                ]
                costs_before = tuple(total - min(best)[0] for total, _ in best)
                if vector_ids.setdefault(costs_before, len(vectors)) == len(vectors):
                    vectors.append(costs_before)
                self._before[symbol].append(vector_ids[costs_before])
                self._best[symbol].append([t for _, t in best])
        self.vectors = vectors

    def speculate(self, symbols: bytes) -> list[int]:
        """Return the id of the cost vector before a chunk, for each possible cost vector after it.

        Candidates are merged once they differ only by a constant, which usually takes a few turns.
        """
        active_ids = list(range(len(self.vectors)))
        candidate_slots = active_ids
        for symbol in reversed(symbols):
            stepped_ids = [self._before[symbol][vector_id] for vector_id in active_ids]
            active_ids = list(dict.fromkeys(stepped_ids))
            if len(active_ids) < len(stepped_ids):
                candidate_slots = [
                    active_ids.index(stepped_ids[slot]) for slot in candidate_slots
                ]
        return [active_ids[slot] for slot in candidate_slots]

    def trace(self, symbols: bytes, state: int, vector_after: int) -> list[_Transition]:
        """Return the minimum-cost transitions through a chunk starting in ``state``, breaking ties in ASCII order."""
        best_per_turn = []
        for symbol in reversed(symbols):
            best_per_turn.append(self._best[symbol][vector_after])
            vector_after = self._before[symbol][vector_after]
        path = []
        for best_by_state in reversed(best_per_turn):
            path.append(best_by_state[state])
            state = best_by_state[state].state
        return path

    def repair(
        self, symbols: bytes, state: int, vector_after: int, is_last: bool
    ) -> tuple[str, int, list[tuple]]:
        """Return a chunk's edit script, its cost, and a (source index, new role) pair for each output turn.

        The index is None for an inserted turn, and the role is None if it is unchanged.
        """
        path = self.trace(symbols, state, vector_after)
        edits = "".join(t.edits for t in path)
        cost = sum(t.cost for t in path)
        if is_last:
            edits = edits + _closing_insertions(path[-1].state)
            cost = cost + self.vectors[AT_END][path[-1].state]
        plan, turn_index = [], 0
        for edit in edits:
            role = "assistant" if state == AFTER_USER else "user"
            if edit == "I":
                plan.append((None, role))
                state = _next_expected_state(state)
                continue
            if edit != "D":
                plan.append((turn_index, role if edit == "R" else None))
            state = path[turn_index].state
            turn_index = turn_index + 1
        return edits, cost, plan
