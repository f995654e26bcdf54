"""Epsilon-free weighted finite-state transducers over the sum-product semiring.

See Mohri, "Weighted automata algorithms" (2009).
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A weighted transition that emits ``output``."""

    output: str
    target: Hashable
    weight: float = 1.0


class Transducer(NamedTuple):
    """A lazy transducer: ``arcs(state, symbol)`` returns the transitions and ``final(state)`` the final weight."""

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0


class Automaton(NamedTuple):
    """A weighted transition table with start state 0. ``moves[state][symbol]`` lists (target, weight) pairs."""

    moves: list[dict[str, list[tuple[int, float]]]]
    finals: list[float]

    def total_weight(self, lattice: Iterable[Sequence[tuple[str, float]]]) -> float:
        """Sum the weights of all paths for a lattice with one or more weighted symbols at each position."""
        state_weights = {0: 1.0}
        for candidates in lattice:
            prev_weights, state_weights = state_weights, defaultdict(float)
            for state, prefix_weight in prev_weights.items():
                for symbol, symbol_weight in candidates:
                    for target, weight in self.moves[state][symbol]:
                        state_weights[target] += prefix_weight * symbol_weight * weight
        return sum(
            weight * self.finals[state] for state, weight in state_weights.items()
        )


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` to ``second`` and multiplying their weights."""

    def arcs(state: tuple, symbol: str) -> Iterator[Arc]:
        for first_arc in first.arcs(state[0], symbol):
            for second_arc in second.arcs(state[1], first_arc.output):
                yield Arc(
                    second_arc.output,
                    (first_arc.target, second_arc.target),
                    first_arc.weight * second_arc.weight,
                )

    return Transducer(
        (first.start, second.start),
        arcs,
        lambda state: first.final(state[0]) * second.final(state[1]),
    )


def build_automaton(transducer: Transducer, alphabet: Sequence[str]) -> Automaton:
    """Enumerate the states reachable over ``alphabet`` and build their transition table."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    transitions = []
    for state in states:
        arcs = {symbol: list(transducer.arcs(state, symbol)) for symbol in alphabet}
        for arc in (
            arc
            for outgoing in arcs.values()
            for arc in outgoing
            if arc.target not in state_ids
        ):
            state_ids[arc.target] = len(states)
            states.append(arc.target)
        transitions.append(
            {
                symbol: [(state_ids[arc.target], arc.weight) for arc in outgoing]
                for symbol, outgoing in arcs.items()
            }
        )
    return Automaton(transitions, list(map(transducer.final, states)))
