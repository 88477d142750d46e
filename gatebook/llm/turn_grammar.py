"""Minimum-cost edits that make a turn sequence match the grammar ``(system? (user assistant)+)?``.

A sequence is a string with one *symbol* per turn: ``s``, ``u`` or ``a`` for system, user or
assistant and ``o`` for any other role, uppercase if the text is truncated, or ``x`` if the turn
must be deleted. A *cost vector* holds the minimum remaining cost from each grammar state.
Adding a constant to it changes no decision, so vectors are normalized to a minimum of 0.
"""

from __future__ import annotations

from typing import NamedTuple

STATES = START, PRIMED, ASKED, ANSWERED = range(4)
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
INFINITE_COST = 1 << 50

# The role expected in each state, and the state that role transitions to.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (ASKED, ASKED, ANSWERED, ASKED)

# Per-state costs at the end of a conversation, and the initial estimate at other chunk boundaries.
CLOSING_COSTS = (0, 2 * INSERT, INSERT, 0)
INITIAL_COST_ESTIMATE = (0, 0, 0, 0)

Costs = tuple[int, ...]


class Edit(NamedTuple):
    """An edit's operation letter and cost, the offset of its turn, and any role it assigns."""

    letter: str
    cost: int
    offset: int | None
    role: str | None


def _candidate_edits(state: int, symbol: str) -> list[tuple[str, int, int]]:
    """Return the edits that consume a turn, as ``(letter, cost, next_state)`` tuples."""
    candidates = [("D", DELETE, state)]
    if symbol != "x":
        truncation_penalty = TRUNCATED * symbol.isupper()
        role_initial = symbol.lower()
        candidates.append(("R", REROLE + truncation_penalty, NEXT_STATE[state]))
        if role_initial == EXPECTED_ROLE[state][0]:
            candidates.append(("K", truncation_penalty, NEXT_STATE[state]))
        elif (state, role_initial) == (START, "s"):
            candidates.append(("K", truncation_penalty, PRIMED))
    return candidates


CANDIDATE_EDITS = {
    symbol: [_candidate_edits(state, symbol) for state in STATES]
    for symbol in "suaoSUAOx"
}


def backward_step(symbol: str, after: Costs) -> Costs:
    """Compute the cost vector before a turn from the cost vector after it."""
    start, primed, asked, answered = (
        min(cost + after[state] for _, cost, state in candidates)
        for candidates in CANDIDATE_EDITS[symbol]
    )
    asked = min(asked, INSERT + answered)
    insert_user_cost = INSERT + asked
    return (
        min(start, insert_user_cost),
        min(primed, insert_user_cost),
        asked,
        min(answered, insert_user_cost),
    )


def normalize_costs(costs: Costs) -> Costs:
    """Subtract the minimum cost from every element."""
    min_cost = min(costs)
    return tuple(cost - min_cost for cost in costs)


def backward(symbols: str, after: Costs) -> list[Costs]:
    """Return the cost vector before each turn in the sequence, followed by ``after``."""
    costs = [tuple(after)]
    for symbol in reversed(symbols):
        costs.append(backward_step(symbol, costs[-1]))
    return costs[::-1]


def fix_up(symbols: str, after: Costs, assumed: Costs, before: Costs) -> Costs:
    """Recompute the cost vector before a sequence from an updated ``after`` vector.

    ``before`` is the result of the previous run, which started from ``assumed``. It is returned
    early as soon as the two runs differ only by a constant.
    """
    for symbol in reversed(symbols):
        after = normalize_costs(backward_step(symbol, after))
        assumed = normalize_costs(backward_step(symbol, assumed))
        if after == assumed:
            return before
    return after


def single_state_costs(state: int) -> Costs:
    """Return a cost vector that is 0 for ``state`` and infinite for all other states."""
    return tuple(0 if other == state else INFINITE_COST for other in STATES)


def trace_min_cost_edits(
    symbols: str, after: Costs, state: int, closes: bool
) -> tuple[list[Edit], int]:
    """Return the minimum-cost edits for a sequence starting in ``state``, and the final state.

    An edit's letter determines the next state, so breaking ties by lowest letter gives the
    lexicographically smallest optimal edit script for the whole conversation. If the sequence
    ``closes`` the conversation, turns are inserted to complete the last user-assistant pair.
    """
    costs, edits, offset = backward(symbols, after), [], 0
    while offset < len(symbols):
        candidates = [
            (cost + costs[offset + 1][next_state], letter, cost, next_state)
            for letter, cost, next_state in CANDIDATE_EDITS[symbols[offset]][state]
        ]
        candidates.append(
            (INSERT + costs[offset][NEXT_STATE[state]], "I", INSERT, NEXT_STATE[state])
        )
        _, letter, cost, next_state = min(candidates)
        role = EXPECTED_ROLE[state] if letter in "IR" else None
        edits.append(Edit(letter, cost, None if letter == "I" else offset, role))
        offset, state = offset + (letter != "I"), next_state
    while closes and CLOSING_COSTS[state]:
        edits.append(Edit("I", INSERT, None, EXPECTED_ROLE[state]))
        state = NEXT_STATE[state]
    return edits, state
