"""Composable deterministic weighted finite-state transducers that emit one output symbol per input symbol.

Composition multiplies weights, so each stage can scale the previous stage's matches up or down.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Arc(NamedTuple):
    """Weighted transition from ``source`` to ``target`` on any of ``reads``. Emits ``writes``, or the input if unset."""

    source: str
    reads: Collection[int]
    target: str
    weight: float = 1.0
    writes: int | None = None


@dataclass(frozen=True)
class Transducer:
    """Transition, output and weight tables indexed by state and input symbol. State 0 is the start state."""

    targets: np.ndarray
    outputs: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, num_symbols: int, arcs: Sequence[Arc]) -> "Transducer":
        """Build a transducer starting at the first arc's source. Later arcs take precedence; missing arcs reset to the start."""
        states = list(
            dict.fromkeys(state for arc in arcs for state in (arc.source, arc.target))
        )
        shape = (len(states), num_symbols)
        transducer = cls(
            np.zeros(shape, int),
            np.broadcast_to(np.arange(num_symbols), shape).copy(),
            np.ones(shape),
        )
        for arc in arcs:
            indices = states.index(arc.source), list(arc.reads)
            transducer.targets[indices], transducer.weights[indices] = (
                states.index(arc.target),
                arc.weight,
            )
            transducer.outputs[indices] = (
                indices[1] if arc.writes is None else arc.writes
            )
        return transducer

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, feeding it this transducer's output. Each resulting state is a pair of their states."""
        self_states, other_states = np.divmod(
            np.arange(len(self.targets) * len(other.targets)), len(other.targets)
        )
        other_indices = other_states[:, None], self.outputs[self_states]
        targets = (
            self.targets[self_states] * len(other.targets)
            + other.targets[other_indices]
        )
        return Transducer(
            targets,
            other.outputs[other_indices],
            self.weights[self_states] * other.weights[other_indices],
        )

    def run(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and weight for each input symbol in concatenated sequences of the given lengths."""
        targets = self.targets.tolist()
        inputs = symbols.tolist()
        states = []
        for end, length in zip(np.cumsum(lengths).tolist(), lengths.tolist()):
            if length:
                states += accumulate(
                    inputs[end - length : end - 1],
                    lambda state, symbol: targets[state][symbol],
                    initial=0,
                )
        transitions = np.array(states, np.intp), symbols
        return self.outputs[transitions], self.weights[transitions]
