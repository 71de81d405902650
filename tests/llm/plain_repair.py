"""Pure-Python reference implementation of conversation repair. Messages are ``(conv_id, turn, role, text)``."""

import re
from collections import defaultdict
from itertools import pairwise

from starsift.llm.dialogue_grammar import EditCosts
from tests.llm.brute_force import sha256

WELL_FORMED = re.compile("(s?(ua)+)?")
WELL_FORMED_PREFIX = re.compile("s?(ua)*u?")


def find_message_faults(messages: list[tuple[str, str]]) -> list[str | None]:
    def detect_fault(i: int) -> str | None:
        text = messages[i][1].strip(" \t\n\x0b\x0c\r")
        if not text:
            return "blank"
        return (
            "duplicate"
            if messages[i] in messages[:i]
            else None if text[-1] in ".!?" else "truncated"
        )

    return [detect_fault(i) for i in range(len(messages))]


def find_min_cost_repair(
    messages: list[tuple[str, str]], costs: EditCosts, exhaustive: bool = False
) -> tuple:
    """Return the cost, audit string and repaired lines of the minimum-cost edit script.

    With ``exhaustive``, every script is evaluated. Otherwise, each step keeps only the best script per final role.
    """

    def append_edit(
        script: tuple, edit: str, edit_cost: int, role: str, text: str
    ) -> tuple:
        cost, audit, role_initials, lines = script
        return (
            cost + edit_cost,
            audit + edit,
            role_initials + (role[:1] or "?"),
            (*lines, f"{role}:{text}"),
        )

    def prune(scripts: list[tuple]) -> list[tuple]:
        scripts = [
            script for script in scripts if WELL_FORMED_PREFIX.fullmatch(script[2])
        ]
        return (
            scripts
            if exhaustive
            else list({s[2][-1:]: s for s in sorted(scripts, reverse=True)}.values())
        )

    def with_insertions(scripts: list[tuple]) -> list[tuple]:
        frontier = scripts
        for _ in range(2):
            frontier = prune(
                [
                    append_edit(s, "I", costs.insert, role, "")
                    for s in frontier
                    for role in roles
                ]
            )
            scripts = scripts + frontier
        return scripts

    roles, scripts = ("user", "assistant"), [(0, "", "", ())]
    for (role, text), fault in zip(messages, find_message_faults(messages)):
        prefixes, penalty = with_insertions(scripts), costs.truncated * (
            fault == "truncated"
        )
        scripts = [
            (cost + costs.delete, audit + "D", *rest) for cost, audit, *rest in prefixes
        ]
        if fault not in ("blank", "duplicate"):
            scripts += [append_edit(s, "K", penalty, role, text) for s in prefixes]
            scripts += [
                append_edit(s, "R", penalty + costs.rerole, new_role, text)
                for s in prefixes
                for new_role in roles
            ]
        scripts = prune(scripts)
    cost, audit, _, lines = min(
        script
        for script in with_insertions(scripts)
        if WELL_FORMED.fullmatch(script[2])
    )
    return cost, audit, lines


def build_repair_summaries(
    rows: list[tuple], costs: EditCosts = EditCosts(), expected=()
) -> list[tuple]:
    """Return the expected output rows of ``summarise_repairs``."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    summaries = []
    for conv_id, conv_rows in conversations.items():
        messages = [row[2:] for row in sorted(conv_rows)]
        turns = {turn for has_turn, turn, *_ in conv_rows if has_turn}
        faults = find_message_faults(messages)
        cost, audit, lines = find_min_cost_repair(messages, costs)
        summaries.append(
            (
                conv_id,
                max(turns) - min(turns) + 1 - len(turns) if turns else 0,
                *map(faults.count, ("blank", "duplicate", "truncated")),
                sum(
                    a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                    for a, b in pairwise(messages)
                ),
                cost,
                audit,
                sha256("\n".join(lines)),
            )
        )
    return summaries
