"""Deterministic weighted finite-state transducers with additive path weights (Mohri, 1997)."""

from collections.abc import Callable, Hashable
from functools import cache

# Transition function: (state, input symbol) -> (next state, output symbol, weight).
Rule = Callable[[Hashable, Hashable], tuple[Hashable, Hashable, float]]


class Transducer:
    """Reads and writes one symbol per step. States are numbered in discovery order, with 0 as the start state.

    Each `arc` is computed lazily and cached, since a composition has far more arcs than any corpus uses.
    """

    def __init__(self, rule: Rule, start: Hashable):
        self._rule = rule
        self._states = [start]
        self._numbers = {start: 0}
        self.arc = cache(self._make_arc)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into `other` and sums their weights."""

        def composed_rule(
            states: tuple[int, int], symbol: Hashable
        ) -> tuple[Hashable, Hashable, float]:
            left_state, intermediate_symbol, left_weight = self.arc(states[0], symbol)
            right_state, output, right_weight = other.arc(
                states[1], intermediate_symbol
            )
            return (left_state, right_state), output, left_weight + right_weight

        return Transducer(composed_rule, (0, 0))

    def _make_arc(self, state: int, symbol: Hashable) -> tuple[int, Hashable, float]:
        next_state, output, weight = self._rule(self._states[state], symbol)
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
        return self._numbers[next_state], output, weight
