"""Online Viterbi decoding that emits each label as soon as it is final.

Every state keeps one survivor path: its lowest-cost path so far, with ties broken by the
lexicographically smallest labels. The survivors are the leaves of a backpointer tree. Nodes are
reference counted, so a branch is freed with its last survivor. Once the oldest level has a single
node left, all survivors descend from it, so its label is emitted and removed from the tree. Only the
unresolved suffixes stay in memory, and no decision relies on a fixed look-ahead.
"""

from collections import deque
from collections.abc import Hashable, Iterable, Iterator, Mapping
from math import inf

State = Hashable
# Each state's ``(target, cost, label)`` transitions. The labels of one state must be prefix-free.
Transitions = Mapping[State, Iterable[tuple[State, int, str]]]
# ``margins[a][b]``: upper bound on how much cheaper any continuation is from ``a`` than from ``b``.
PruningMargins = Mapping[State, Mapping[State, int]]


class _Node:
    __slots__ = ("parent", "label", "references")

    def __init__(self, parent: "_Node | None", label: str):
        self.parent = parent
        self.label = label
        self.references = 1
        if parent is not None:
            parent.references += 1

    def release(self) -> None:
        node = self
        while node is not None:
            node.references -= 1
            node = None if node.references else node.parent


class SurvivorPaths:
    """Tracks the lowest-cost path from ``start`` to each state.

    A survivor whose cost exceeds the best one's by more than its pruning margin can never win or tie,
    and is pruned. Otherwise a state with only a self-loop would keep the tree from ever coalescing.
    """

    def __init__(self, start: State, margins: PruningMargins):
        self._leads = margins
        # Sorted by each path's full label sequence, so comparing ranks compares the unresolved suffixes.
        self._alive = [(start, 0, _Node(None, ""))]
        self._levels: deque[list[_Node]] = deque()

    @property
    def unresolved_steps(self) -> int:
        return len(self._levels)

    def advance(self, transitions: Transitions) -> list[str]:
        """Advance one step and return the labels that have become final."""
        best = {}
        for rank, (state, cost, _) in enumerate(self._alive):
            for target, transition_cost, label in transitions.get(state, ()):
                candidate = (cost + transition_cost, rank, label)
                if target not in best or candidate < best[target]:
                    best[target] = candidate

        best_state = min(best, key=best.get)
        survivors = sorted(
            (rank, label, state, cost)
            for state, (cost, rank, label) in best.items()
            if cost - best[best_state][0]
            <= self._leads.get(state, {}).get(best_state, inf)
        )
        previous = self._alive
        self._alive = [
            (state, cost, _Node(previous[rank][2], label))
            for rank, label, state, cost in survivors
        ]
        self._levels.append([node for _, _, node in self._alive])
        for _, _, node in previous:
            node.release()
        return self._coalesced()

    def unresolved(self) -> Iterator[tuple[State, int, list[str]]]:
        """Yield each survivor's state, its cost and its labels that are not yet final."""
        for state, cost, node in self._alive:
            labels = []
            for _ in self._levels:
                labels.append(node.label)
                node = node.parent
            yield state, cost, labels[::-1]

    def _coalesced(self) -> list[str]:
        labels = []
        while self._levels:
            ancestor, *others = (node for node in self._levels[0] if node.references)
            if others:
                break
            self._levels.popleft()
            ancestor.parent = None
            labels.append(ancestor.label)
        return labels
