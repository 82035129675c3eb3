"""Infer a probabilistic automaton from example strings, by merging the compatible states of their prefix tree.

This is ALERGIA; see Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a State Merging Method"
(1994). The tree branches on character class so that random characters do not fragment the examples. Each state still
counts individual characters, so a fixed prefix remains distinguishable from what follows it.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator

CHARACTER_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    *"_-+/.=",
)
ALPHABET = "".join(CHARACTER_CLASSES)
CLASS_OF = {char: char_class for char_class in CHARACTER_CLASSES for char in char_class}

_END = ""
# Additive smoothing pseudocount, so that allowed but unseen events have nonzero probability.
_UNSEEN_SMOOTHING = 0.05


class FormatAutomaton:
    """A probabilistic automaton that models the format of a non-empty collection of strings over `ALPHABET`.

    Two states are merged unless Hoeffding's test distinguishes them, or any of their descendants, at ``significance``.
    """

    def __init__(self, examples: Iterable[str], significance: float = 0.01):
        states = _merge_states(_build_prefix_tree(examples), significance)
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        self._steps, self._endings = [], []
        for state in states:
            costs = state.bits()
            self._endings.append(costs.pop(_END))
            self._steps.append(
                {
                    char: (state_ids[state.children[CLASS_OF[char]]], cost)
                    for char, cost in costs.items()
                }
            )

    def __len__(self) -> int:
        return len(self._steps)

    def bits(self, candidate: str) -> float:
        """Return the negative log2 probability of the string, or infinity if the automaton has no path for it."""
        state, total = self.follow(0, candidate)
        return total + self.ending(state)

    def follow(self, state: int, characters: str) -> tuple[int, float]:
        """Return the state reached and the cost in bits, infinite if there is no path. The initial state is 0."""
        total = 0.0
        for char in characters:
            if char not in self._steps[state]:
                return state, math.inf
            state, cost = self._steps[state][char]
            total += cost
        return state, total

    def least_bits(self, characters: str) -> Iterator[float]:
        """Yield the cost in bits of the most likely string over ``characters`` for each length, starting at 1."""
        edge_costs = [
            _min_costs(edges[char] for char in characters if char in edges)
            for edges in self._steps
        ]
        totals = {0: 0.0}
        while True:
            next_costs = [
                (dst, total + cost)
                for state, total in totals.items()
                for dst, cost in edge_costs[state].items()
            ]
            totals = _min_costs(next_costs)
            yield min(
                (total + self.ending(state) for state, total in totals.items()),
                default=math.inf,
            )

    def ending(self, state: int) -> float:
        """Return the cost in bits of terminating in ``state``."""
        return self._endings[state]


class _State:
    """An automaton state: its visit count, character and end-of-string counts, and transitions by character class."""

    def __init__(self):
        self.visits = 0
        self.events: Counter[str] = Counter()
        self.children: dict[str, _State] = {}

    def bits(self) -> dict[str, float]:
        """Return the cost in bits of terminating, and of each character whose class has a transition."""
        allowed = [_END, *"".join(self.children)]
        total = self.visits + _UNSEEN_SMOOTHING * len(allowed)
        return {
            event: math.log2(total / (self.events[event] + _UNSEEN_SMOOTHING))
            for event in allowed
        }

    def distance(self, other: _State) -> float:
        """Return the largest difference in relative frequency of any character, character class or end of string."""
        diffs, class_diffs = [], Counter()
        for event in sorted(self.events.keys() | other.events.keys()):
            diffs.append(
                self.events[event] / self.visits - other.events[event] / other.visits
            )
            class_diffs[CLASS_OF.get(event)] += diffs[-1]
        return max(map(abs, [*diffs, *class_diffs.values()]))

    def surprise(self, other: _State) -> float:
        """Return the negative log2 likelihood of the other state's events under this state's distribution."""
        costs = self.bits()
        unseen_cost = math.log2(self.visits / _UNSEEN_SMOOTHING)
        return sum(
            count * costs.get(event, unseen_cost)
            for event, count in other.events.items()
        )


def _min_costs(costs: Iterable[tuple[int, float]]) -> dict[int, float]:
    return dict(sorted(costs, reverse=True))


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for event in (*example, _END):
            state.visits += 1
            state.events[event] += 1
            if event != _END:
                state = state.children.get(
                    CLASS_OF[event]
                ) or state.children.setdefault(CLASS_OF[event], _State())
    return root


def _merge_states(root: _State, significance: float) -> list[_State]:
    """Merge compatible states, most visited frontier state first. Return the remaining states, starting at the root."""
    confidence = math.sqrt(math.log(2 / significance) / 2)
    retained = {root: None}
    while frontier := [
        (state, edge)
        for state in retained
        for edge, child in state.children.items()
        if child not in retained
    ]:
        parent, edge = max(
            frontier,
            key=lambda transition: transition[0].children[transition[1]].visits,
        )
        candidate = parent.children[edge]
        if compatible := [
            state for state in retained if _are_compatible(state, candidate, confidence)
        ]:
            parent.children[edge] = min(
                compatible, key=lambda state: state.surprise(candidate)
            )
            _merge_subtree(candidate, parent.children[edge])
        else:
            retained[candidate] = None
    return list(retained)


def _are_compatible(state: _State, subtree: _State, confidence: float) -> bool:
    pairs = [(state, subtree)]
    while pairs:
        left, right = pairs.pop()
        bound = confidence * (left.visits**-0.5 + right.visits**-0.5)
        if bound < 1:
            if left.distance(right) > bound:
                return False
            pairs += [
                (left.children[edge], child)
                for edge, child in right.children.items()
                if edge in left.children
            ]
    return True


def _merge_subtree(subtree: _State, state: _State) -> None:
    """Add a subtree's counts to the states on the same paths, so that the automaton stays deterministic."""
    pairs = [(subtree, state)]
    while pairs:
        source, target = pairs.pop()
        target.visits += source.visits
        target.events.update(source.events)
        for edge, child in source.children.items():
            pairs.append(
                (
                    child,
                    target.children.get(edge)
                    or target.children.setdefault(edge, _State()),
                )
            )
