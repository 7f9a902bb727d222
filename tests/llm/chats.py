"""Brute-force reference implementation of conversation repair."""

import re
from collections import defaultdict
from itertools import pairwise

ROLE_SEQUENCE_PATTERN = re.compile("(s?(ua)+)?")


def detect_turn_defects(turns):
    seen = set()
    for role, text in turns:
        stripped_text = (text or "").rstrip(" \t\n\x0b\x0c\r")
        is_truncated = not stripped_text.endswith((".", "!", "?"))
        yield (
            "blank"
            if not stripped_text
            else (
                "duplicate"
                if (role, text) in seen
                else "truncated" if is_truncated else None
            )
        )
        seen.add((role, text))


def find_min_cost_repair(turns, exhaustive=False):
    """Return (cost, audit, repaired turns). Unless `exhaustive`, keep only the best candidate for each final role."""

    def encode_roles(repaired_turns):
        return "".join((role or "?")[0] for role, _ in repaired_turns)

    def extend_candidates(candidates, edits):
        best_by_key = {}
        for candidate in (
            tuple(acc + delta for acc, delta in zip(prefix, edit))
            for prefix in candidates
            for edit in edits
        ):
            if re.fullmatch("s?(ua)*u?", role_sequence := encode_roles(candidate[2])):
                key = candidate if exhaustive else role_sequence[-1:]
                best_by_key[key] = min(best_by_key.get(key, candidate), candidate)
        return list(best_by_key.values())

    inserts = [(0, "", ()), (3, "I", (("user", ""),)), (3, "I", (("assistant", ""),))]
    candidates = [(0, "", ())]
    for (role, text), defect in zip(turns, detect_turn_defects(turns)):
        edits, penalty = [(4, "D", ())], 3 if defect else 0
        if defect in (None, "truncated"):
            edits += [(penalty, "K", ((role, text),))]
            edits += [
                (3 + penalty, "R", ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
        candidates = extend_candidates(
            extend_candidates(extend_candidates(candidates, inserts), inserts), edits
        )
    return min(
        candidate
        for candidate in extend_candidates(
            extend_candidates(candidates, inserts), inserts
        )
        if ROLE_SEQUENCE_PATTERN.fullmatch(encode_roles(candidate[2]))
    )


def brute_force_repairs(rows):
    """Map each conv_id to (gaps, blank, duplicate, truncated, illegal, cost, audit, repaired (role, text) pairs)."""
    conversations, repairs = defaultdict(list), {}
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    for conv_id, conv_rows in conversations.items():
        conv_rows.sort(key=lambda row: [(value is not None, value) for value in row])
        turn_indices, turns = {turn_index for turn_index, *_ in conv_rows} - {None}, [
            (role, text) for _, role, text in conv_rows
        ]
        n_gaps = (
            max(turn_indices) - min(turn_indices) + 1 - len(turn_indices)
            if turn_indices
            else 0
        )
        role_codes = [(role or "?")[0] for role, _ in turns]
        n_illegal_transitions = sum(
            prev_role + next_role not in ("su", "ua", "au")
            for prev_role, next_role in pairwise(role_codes)
        )
        defect_counts = map(
            list(detect_turn_defects(turns)).count, ("blank", "duplicate", "truncated")
        )
        repairs[conv_id] = (
            n_gaps,
            *defect_counts,
            n_illegal_transitions,
            *find_min_cost_repair(turns),
        )
    return repairs
