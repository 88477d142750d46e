"""Search-based reference implementation of conversation repair, used to verify the operator."""

from __future__ import annotations

import hashlib
import heapq
import re
from itertools import pairwise

SCHEMA = "conv_id long, turn long, role string, text string"


def find_turn_violations(turns):
    """Return the first violation for each (role, text) turn, or None for a valid turn."""
    violations, seen = [], set()
    for role, text in turns:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return violations


def find_min_cost_repair(turns):
    """Return the cheapest repair's cost, edit script and turns, using uniform-cost search."""
    violations = find_turn_violations(turns)
    heap = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, edit_script, index, role_initials, repaired = heapq.heappop(heap)
        if (index, role_initials[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        visited.add((index, role_initials[-1:]))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, list(repaired)
        edits = [("I", 2, 0, (role, "")) for role in ("user", "assistant")]
        if index < len(turns):
            heapq.heappush(
                heap, (cost + 3, edit_script + "D", index + 1, role_initials, repaired)
            )
            if violations[index] in (None, "truncated"):
                is_truncated, text = violations[index] == "truncated", turns[index][1]
                edits.append(("K", is_truncated, 1, turns[index]))
                edits += [
                    ("R", 2 + is_truncated, 1, (role, text))
                    for role in ("user", "assistant")
                ]
        for op, edit_cost, step, turn in edits:
            extended = role_initials + (turn[0][:1] or "?"), (*repaired, turn)
            heapq.heappush(
                heap, (cost + edit_cost, edit_script + op, index + step, *extended)
            )


def get_ordered_turns(rows, conv_id):
    """Return one conversation's turn numbers and (role, text) pairs, in turn order."""
    conv_rows = [
        (turn, role or "", text or "")
        for key, turn, role, text in rows
        if key == conv_id
    ]
    conv_rows.sort(key=lambda row: (row[0] is not None, row))
    return [row[0] for row in conv_rows], [row[1:] for row in conv_rows]


def report(rows, conv_ids):
    """Return the operator's expected report rows for the given conversations."""
    report_rows = []
    for conv_id in conv_ids:
        turn_numbers, turns = get_ordered_turns(rows, conv_id)
        turn_numbers, violations = set(turn_numbers) - {None}, find_turn_violations(
            turns
        )
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        counts = [
            violations.count(name) for name in ("blank", "duplicate", "truncated")
        ]
        role_initials = [role[:1] for role, _ in turns]
        invalid_transitions = sum(
            prev + curr not in ("su", "ua", "au")
            for prev, curr in pairwise(role_initials)
        )
        cost, edit_script, repaired = find_min_cost_repair(turns)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        report_rows.append(
            (conv_id, gaps, *counts, invalid_transitions, cost, edit_script, digest)
        )
    return report_rows
