"""Define the valid role order of a conversation and find the minimum-cost edits that restore it.

A well-formed conversation is either empty, or an optional system message followed by one or more
user/assistant exchanges. An edit is encoded as two characters: the initial of Keep, Rerole, Delete or
Insert, then the initial of the resulting role (a dash for deletions). A step is a message's own edit
plus any adjacent insertions, such as ``IuKa``. The edit sequence determines the roles, so comparing
steps is equivalent to comparing their edit initials.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import chain

from starsift.llm.viterbi import Transitions, SurvivorPaths

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
KEEP, REROLE, DELETE, INSERT = EDITS = ("keep", "rerole", "delete", "insert")
SPEAKER_ROLES = {"u": "user", "a": "assistant"}

# A state is the initial of the most recent role. Each state maps to the roles that may follow it.
START, END = "^", "$"
_ALLOWED_TRANSITIONS = {START: "su", "s": "u", "u": "a", "a": "u"}
_ACCEPTING_STATES = (START, "a")

# A path through a chunk of messages: (entry state, exit state, cost, steps).
ChunkPath = tuple[str, str, int, str]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for retaining a ``truncated`` message. A keep edit costs zero."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class DialogueGrammar:
    """State transitions for each kind of message, and a Viterbi search for the minimum-cost path."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._moves = {
            (initial, fault): {
                state: _best_move_per_state(self._edits(state, initial, fault))
                for state in _ALLOWED_TRANSITIONS
            }
            for initial in ("s", *SPEAKER_ROLES, None)
            for fault in (*FAULTS, None)
        }
        self._closing = {
            state: _best_move_per_state(
                (END, *rest)
                for final_state, *rest in self._insertions(state)
                if final_state in _ACCEPTING_STATES
            )
            for state in _ALLOWED_TRANSITIONS
        }
        # Pruning bounds: the inner key's state can emulate any path from the outer key's state at no more
        # than this extra cost, by inserting messages and deleting a system message.
        insert_cost = costs.insert
        delete_cost = costs.delete
        self._leads = {
            START: {
                "s": delete_cost + 2 * insert_cost,
                "u": delete_cost + insert_cost,
                "a": delete_cost,
            },
            "s": {START: 0, "u": insert_cost, "a": 0},
            "u": {START: insert_cost, "s": insert_cost, "a": insert_cost},
            "a": {START: 0, "s": 2 * insert_cost, "u": insert_cost},
        }

    def _insertions(self, state: str) -> Iterator[tuple[str, int, str]]:
        """Yield ``(state, cost, step)`` for zero, one and two insertions. A third would only revisit a state."""
        step = ""
        for count in range(3):
            yield state, count * self._costs.insert, step
            state = _ALLOWED_TRANSITIONS[state][-1]
            step += f"I{state}"

    def _edits(
        self, start_state: str, role_initial: str | None, fault: str | None
    ) -> Iterator[tuple[str, int, str]]:
        penalty = self._costs.truncated if fault == TRUNCATED else 0
        for state, cost, insertions in self._insertions(start_state):
            yield state, cost + self._costs.delete, f"{insertions}D-"
            for role in (
                "" if fault in (BLANK, DUPLICATE) else _ALLOWED_TRANSITIONS[state]
            ):
                if role == role_initial:
                    yield role, cost + penalty, f"{insertions}K{role}"
                elif role in SPEAKER_ROLES:
                    yield role, cost + penalty + self._costs.rerole, f"{insertions}R{role}"

    def moves(self, role_initial: str, fault: str | None) -> Transitions:
        """Return the transitions available for a message with the given role initial and fault."""
        return self._moves.get((role_initial, fault)) or self._moves[None, fault]

    def survivors(self, state: str = START) -> SurvivorPaths:
        return SurvivorPaths(state, self._leads)

    def cheapest_steps(self, conversation: Iterable[Transitions]) -> Iterator[str]:
        """Decode a complete conversation, yielding one label per item as the survivor paths converge.

        Trailing insertions are appended to the last label.
        """
        survivors, buffer = self.survivors(), deque()
        for moves in chain(conversation, [self._closing]):
            buffer += survivors.advance(moves)
            while len(buffer) > 2:
                yield buffer.popleft()
        if len(buffer) == 2:
            yield "".join(buffer)

    def passages(self, messages: Sequence[Transitions]) -> Iterator[ChunkPath]:
        """Yield the best paths through a conversation chunk from each possible entry state."""
        for entry_state in _ALLOWED_TRANSITIONS:
            survivors = self.survivors(entry_state)
            resolved_steps = [
                step for moves in messages for step in survivors.advance(moves)
            ]
            for exit_state, cost, pending_steps in survivors.unresolved():
                yield entry_state, exit_state, cost, " ".join(
                    resolved_steps + pending_steps
                )


def paths_to_moves(paths: Iterable[ChunkPath]) -> Transitions:
    """Group a chunk's paths by entry state, so that ``cheapest_steps`` can treat the chunk as one item."""
    moves = {}
    for entry_state, *move in paths:
        moves.setdefault(entry_state, []).append(move)
    return moves


def _best_move_per_state(
    moves: Iterable[tuple[str, int, str]],
) -> list[tuple[str, int, str]]:
    return list({move[0]: move for move in sorted(moves, reverse=True)}.values())
