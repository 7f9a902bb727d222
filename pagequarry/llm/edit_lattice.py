"""Find the minimum-cost edits that make roles alternate, using bidirectional Dijkstra (Pohl, 1971) over a lattice.

A node pairs the number of rows consumed with a state of the automaton for `(s?(ua)+)?`, which the role initials must
match. Each arc is an edit, and each path defines an edit script with one letter per edit.

Long conversations are searched in runs of rows, and the same search is then repeated with each run's routes as arcs.
Inserts belong to the following row, so no script of a run is a prefix of another unless the conversation ends there.
A route's rank in script order, encoded as one lowercase letter, therefore breaks ties exactly as its script would.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from operator import attrgetter
from string import ascii_lowercase
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)

# Edit script codes. Audit strings use I for both inserts and R for both role changes, which preserves the sort order.
DELETE, INSERT_USER, INSERT_ASSISTANT, KEEP, MAKE_USER, MAKE_ASSISTANT = "DIJKRS"
# Inserts needed to complete a conversation that ends in each state.
_CLOSING_EDITS = {
    START: "",
    AFTER_SYSTEM: INSERT_USER + INSERT_ASSISTANT,
    AFTER_USER: INSERT_ASSISTANT,
    AFTER_ASSISTANT: "",
}

Node = tuple[int, int]
Arc = tuple[Node, Node, int, str]
# The ordered routes of each consecutive run. Only their entry, exit and cost are read.
Runs = Sequence[Iterable[Sequence]]


class Costs(NamedTuple):
    """The cost of each edit. Keeping a row is free; `truncated` is a penalty for not deleting a truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Turn(NamedTuple):
    """The search input for one row: its role initial and its fault ('blank', 'duplicate', 'truncated' or None)."""

    initial: str
    fault: str | None


class Route(NamedTuple):
    """The minimum-cost path through a run of rows, from an entry state to an exit state."""

    entry: int
    exit: int
    cost: int
    script: str


class Lattice:
    """A directed graph of (tail, head, cost, label) arcs. Zero-cost arcs must advance to a later row."""

    def __init__(self, arcs: Iterable[Arc]):
        self.leaving = defaultdict(list)
        self.entering = defaultdict(list)
        for tail, head, cost, label in arcs:
            self.leaving[tail].append((head, cost, label))
            self.entering[head].append((tail, cost, label))

    def cheapest(self, source: Node, target: Node) -> tuple[int, str] | None:
        """Return the minimum (cost, script) over all paths between two distinct nodes, or None if there is no path."""
        forward = _Frontier(source, self.leaving, 1)
        reverse = _Frontier(target, self.entering, -1)
        best = min([(math.inf, ""), *forward.settle(reverse), *reverse.settle(forward)])
        # Keep searching on cost ties, since a later meeting point may give a lexicographically smaller script.
        while (
            forward.heap and reverse.heap and forward.radius + reverse.radius <= best[0]
        ):
            active, opposite = (
                (forward, reverse)
                if forward.radius <= reverse.radius
                else (reverse, forward)
            )
            best = min([best, *active.settle(opposite)])
        return best if best[0] < math.inf else None


class _Frontier:
    """One direction of the search. Cost ties are popped in row order, so a settled node has its smallest script."""

    def __init__(self, origin: Node, arcs: dict[Node, list], direction: int):
        self.arcs, self.direction = arcs, direction
        self.heap = [(0, 0, origin)]
        self.reached = {origin: (0, "")}
        self.settled = set()

    @property
    def radius(self) -> int:
        return self.heap[0][0]

    def settle(self, opposite: "_Frontier") -> Iterator[tuple[int, str]]:
        """Settle the nearest node and yield each complete path that connects it to the opposite frontier."""
        *_, node = heapq.heappop(self.heap)
        if node in self.settled:
            return
        self.settled.add(node)
        for neighbour, *step in self.arcs[node]:
            path = self._extend(self.reached[node], step)
            best_known = self.reached.get(neighbour, (math.inf, ""))
            self.reached[neighbour] = min(path, best_known)
            if path[0] < best_known[0]:
                heapq.heappush(
                    self.heap, (path[0], self.direction * neighbour[0], neighbour)
                )
            if neighbour in opposite.settled:
                yield self._extend(path, opposite.reached[neighbour])

    def _extend(self, path: Sequence, extension: Sequence) -> tuple[int, str]:
        return path[0] + extension[0], (
            path[1] + extension[1] if self.direction > 0 else extension[1] + path[1]
        )


@lru_cache(maxsize=4096)
def routes_through(
    turns: tuple[Turn, ...], costs: Costs, opens: bool, closes: bool
) -> tuple[Route, ...]:
    """Return the routes through a run of rows, sorted by script.

    Fewer routes are needed if the run is known to start (`opens`) or end (`closes`) its conversation. A single route
    is returned only when both are true.
    """
    entries = [START] if opens else STATES
    exits = _ACCEPTING_STATES if closes else STATES
    routes = _find_routes(
        Lattice(_edit_arcs(turns, costs, closes)), len(turns), entries, exits
    )
    return (
        (min(routes, key=attrgetter("cost", "script")),) if opens and closes else routes
    )


def merge_routes(runs: Runs) -> tuple[Route, ...]:
    """Merge consecutive runs into one and return its routes. Each script has one lowercase letter per run."""
    return _find_routes(Lattice(_route_arcs(runs)), len(runs), STATES, STATES)


def join_routes(runs: Runs, costs: Costs) -> Route:
    """Return the best route through a whole conversation, as one lowercase letter per run plus any closing inserts."""
    n_runs, sink = len(runs), (len(runs) + 1, START)
    end_arcs = (
        ((n_runs, state), sink, costs.insert * len(codes), codes)
        for state, codes in _CLOSING_EDITS.items()
    )
    return Route(
        START,
        START,
        *Lattice([*_route_arcs(runs), *end_arcs]).cheapest((0, START), sink)
    )


def _find_routes(
    lattice: Lattice, length: int, entries: Sequence[int], exits: Sequence[int]
) -> tuple[Route, ...]:
    # No edit leads back to START or AFTER_SYSTEM, the two states before the first user turn.
    state_pairs = (
        (entry, exit_)
        for entry in entries
        for exit_ in exits
        if exit_ >= min(entry, AFTER_USER)
    )
    paths = (
        (entry, exit_, lattice.cheapest((0, entry), (length, exit_)))
        for entry, exit_ in state_pairs
    )
    return tuple(
        sorted(
            (Route(entry, exit_, *path) for entry, exit_, path in paths if path),
            key=attrgetter("script"),
        )
    )


def _route_arcs(runs: Runs) -> Iterator[Arc]:
    for index, routes in enumerate(runs):
        for label, (entry, exit_, cost, *_) in zip(ascii_lowercase, routes):
            yield (index, entry), (index + 1, exit_), cost, label


def _edit_arcs(turns: Sequence[Turn], costs: Costs, closes: bool) -> Iterator[Arc]:
    for state in STATES:
        expected = "a" if state == AFTER_USER else "u"
        insert_code, role_code = (
            (INSERT_ASSISTANT, MAKE_ASSISTANT)
            if expected == "a"
            else (INSERT_USER, MAKE_USER)
        )
        for row in range(len(turns) + closes):
            yield (row, state), (
                row,
                _TRANSITIONS[state, expected],
            ), costs.insert, insert_code
        for row, (initial, fault) in enumerate(turns):
            yield (row, state), (row + 1, state), costs.delete, DELETE
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                if initial != expected:
                    yield (row, state), (
                        row + 1,
                        _TRANSITIONS[state, expected],
                    ), costs.rerole + penalty, role_code
                if (state, initial) in _TRANSITIONS:
                    yield (row, state), (
                        row + 1,
                        _TRANSITIONS[state, initial],
                    ), penalty, KEEP
