"""Sequential reference implementation of conversation repair, used to verify the parallel version."""

import re
from itertools import pairwise

# Valid transitions between role initials. The empty key is the start of the conversation.
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def find_faults(turns):
    faults, seen = [], set()
    for role, text in turns:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        is_truncated = non_whitespace and non_whitespace[-1] not in ".!?"
        checks = {
            "blank": not non_whitespace,
            "duplicate": (role, text) in seen,
            "truncated": is_truncated,
        }
        faults.append(
            next((name for name, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    return faults


def min_cost_repair(turns):
    """Return the cost, audit string and turns of the minimum-cost repair.

    Uses backward dynamic programming, tracking the best repaired suffix for each preceding role.
    """
    best_suffixes = {}
    for turn, fault in [
        (None, None),
        *reversed(list(zip(turns, find_faults(turns), strict=True))),
    ]:
        candidates = {
            prev_role: [(0, "", ())] if turn is None and prev_role in ("", "a") else []
            for prev_role in ALLOWED_NEXT_ROLES
        }
        for prev_role in ALLOWED_NEXT_ROLES if turn else ():
            cost, audit, suffix = best_suffixes[prev_role]
            candidates[prev_role].append((cost + 4, f"D{audit}", suffix))
            for edit, edit_cost, role in (
                ("K", 0, turn[0]),
                ("R", 3, "user"),
                ("R", 3, "assistant"),
            ):
                if (
                    role
                    and role[0] in ALLOWED_NEXT_ROLES[prev_role]
                    and fault not in ("blank", "duplicate")
                ):
                    cost, audit, suffix = best_suffixes[role[0]]
                    candidates[prev_role].append(
                        (
                            cost + edit_cost + 3 * bool(fault),
                            edit + audit,
                            ((role, turn[1]), *suffix),
                        )
                    )
        for prev_role in [*ALLOWED_NEXT_ROLES] * 3:
            role = "assistant" if prev_role == "u" else "user"
            if candidates[role[0]]:
                cost, audit, suffix = min(candidates[role[0]])
                candidates[prev_role].append(
                    (cost + 3, f"I{audit}", ((role, ""), *suffix))
                )
        best_suffixes = {
            prev_role: min(repairs) for prev_role, repairs in candidates.items()
        }
    return best_suffixes[""]


def reference_report(rows):
    """Return the expected report for one conversation's ``(turn, role, text)`` rows.

    The report holds the counts of gaps, blank, duplicate and truncated turns, and invalid role transitions,
    followed by the repair cost, audit string and repaired turns.
    """
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_numbers = {turn for has_number, turn, *_ in rows if has_number}
    turns = [row[2:] for row in rows]
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(turns)
    )
    return (
        n_gaps,
        *map(find_faults(turns).count, ("blank", "duplicate", "truncated")),
        n_invalid_transitions,
        *min_cost_repair(turns),
    )
