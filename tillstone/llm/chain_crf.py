"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorised across sequences.

Sequences are concatenated in flat arrays and delimited by ``lengths``. Each pass advances all of
them one timestep at a time, so no padding is needed.
"""

from dataclasses import dataclass

import numpy as np

from tillstone.llm.training import minimise_with_adam


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores each item's label by ``features @ emission`` and each adjacent label pair by ``transition``."""

    emission: np.ndarray
    transition: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the best labelling of each sequence using Viterbi decoding. Ties go to the smaller label."""
        best_scores = features @ self.emission
        timesteps = _indices_by_timestep(lengths)
        backpointers = np.zeros(best_scores.shape, np.intp)
        for indices in timesteps:
            path_scores = best_scores[indices - 1, :, None] + self.transition
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(timesteps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def expectations(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-item label marginals and expected transition counts with the forward-backward algorithm."""
        scores = features @ self.emission
        timesteps = _indices_by_timestep(lengths)
        unary = np.exp(scores - scores.max(axis=1, keepdims=True))
        pairwise = np.exp(self.transition)
        forward = unary.copy()
        backward = np.ones_like(unary)
        transitions = np.zeros_like(pairwise)
        for indices in timesteps:
            forward[indices] = _normalise_rows(
                forward[indices - 1] @ pairwise * unary[indices]
            )
        for indices in reversed(timesteps):
            evidence = unary[indices] * backward[indices]
            message = evidence @ pairwise.T
            transitions += (
                forward[indices - 1]
                / (forward[indices - 1] * message).sum(axis=1, keepdims=True)
            ).T @ evidence
            backward[indices - 1] = _normalise_rows(message)
        return _normalise_rows(forward * backward), transitions * pairwise


def fit_chain_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    classes: int,
    penalty: float = 1.0,
    steps: int = 150,
) -> ChainCrf:
    """Fit a CRF by maximum conditional likelihood, with an L2 term of ``penalty`` times half the squared weights."""
    observed = np.eye(classes)[labels]
    successor_indices = np.concatenate(
        [np.empty(0, np.intp), *_indices_by_timestep(lengths)]
    )
    observed_transitions = (
        observed[successor_indices - 1].T @ observed[successor_indices]
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        expected, transitions = ChainCrf(*np.split(weights, [-classes])).expectations(
            features, lengths
        )
        return (
            np.vstack(
                [features.T @ (expected - observed), transitions - observed_transitions]
            )
            + penalty * weights
        )

    weights = minimise_with_adam(
        np.zeros((features.shape[1] + classes, classes)),
        compute_gradient,
        steps,
        rate=0.1,
    )
    return ChainCrf(*np.split(weights, [-classes]))


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the flat indices of all sequences' items at each timestep, starting from the second."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    return [starts[:count] + step for step, count in enumerate(active_counts, 1)]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
