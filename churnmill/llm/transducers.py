"""Deterministic weighted finite-state transducers, whose weights multiply along a path."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

TransitionFunction = Callable[[Hashable, Hashable], tuple[Hashable, Hashable, float]]


@dataclass(frozen=True)
class Transducer:
    """A transition table: ``arcs[state][symbol]`` is (next state, output symbol, weight). The initial state is 0."""

    arcs: list[dict[Hashable, tuple[int, Hashable, float]]]

    @classmethod
    def of(
        cls,
        initial_state: Hashable,
        transition: TransitionFunction,
        alphabet: Iterable[Hashable],
    ) -> "Transducer":
        """Build a transducer by evaluating ``transition(state, symbol)`` for all states reachable from ``initial_state``."""
        alphabet = list(alphabet)
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][symbol] = state_ids[next_state], output, weight
        return cls(arcs)

    @property
    def outputs(self) -> list[Hashable]:
        return list(
            dict.fromkeys(
                output for arcs in self.arcs for _, output, _ in arcs.values()
            )
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(states: tuple[int, int], symbol: Hashable):
            left_state, intermediate, left_weight = self.arcs[states[0]][symbol]
            right_state, output, right_weight = other.arcs[states[1]][intermediate]
            return (left_state, right_state), output, left_weight * right_weight

        return Transducer.of((0, 0), transition, self.arcs[0])

    def run(self, symbols: Iterable[Hashable]) -> Iterator[tuple[Hashable, float]]:
        """Yield the output symbol and arc weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
