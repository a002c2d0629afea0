"""A linear-chain conditional random field with two labels and named, binary features."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

from churnmill.llm.fitting import minimize

Features = Sequence[str]


@dataclass(frozen=True)
class LinearChainCRF:
    """A trained CRF. ``weights`` are emission weights for label 1; ``transitions[a][b]`` scores label b after a."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, sequence: Sequence[Features]) -> list[bool]:
        """Return the most likely label sequence using the Viterbi algorithm."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0, score_1, backpointers = 0.0, 0.0, []
        for i, features in enumerate(sequence):
            if i:
                backpointers.append(
                    (
                        score_1 + trans_10 > score_0 + trans_00,
                        score_1 + trans_11 > score_0 + trans_01,
                    )
                )
                score_0, score_1 = max(score_0 + trans_00, score_1 + trans_10), max(
                    score_0 + trans_01, score_1 + trans_11
                )
            score_1 += sum(map(self.weights.get, features, repeat(0.0)))
        labels = [score_1 > score_0] if sequence else []
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def train_crf(
    examples: Sequence[tuple[Sequence[Features], Sequence[bool]]], penalty: float = 0.3
) -> LinearChainCRF:
    """Fit a CRF to labelled sequences by maximum likelihood with an L2 ``penalty``."""
    objective = CRFObjective(examples, penalty)
    params = minimize(objective, np.zeros(len(objective.names) + 4))
    return LinearChainCRF(
        dict(zip(objective.names, params[:-4].tolist())),
        params[-4:].reshape(2, 2).tolist(),
    )


class CRFObjective:
    """Regularized negative log-likelihood and its gradient, using forward-backward vectorized over all sequences."""

    def __init__(
        self,
        examples: Sequence[tuple[Sequence[Features], Sequence[bool]]],
        penalty: float,
    ):
        examples = [example for example in examples if example[0]]
        if not examples:
            raise ValueError("There is no labelled position to learn from.")
        positions = [features for sequence, _ in examples for features in sequence]
        self.names = sorted(set(chain.from_iterable(positions)))
        feature_index = {name: index for index, name in enumerate(self.names)}
        self._feature = np.array(
            [feature_index[name] for name in chain.from_iterable(positions)], int
        )
        self._position = np.repeat(
            np.arange(len(positions)), [len(features) for features in positions]
        )
        self._labels = np.array(
            [label for _, labels in examples for label in labels], int
        )
        lengths = np.array([len(labels) for _, labels in examples])
        starts = np.cumsum(lengths) - lengths
        self._sequence = np.repeat(np.arange(len(lengths)), lengths)
        self._lasts = starts + lengths - 1
        self._steps = [
            starts[lengths > step] + step for step in range(1, lengths.max())
        ]
        self._later = np.setdiff1d(np.arange(len(positions)), starts)
        self._pairs = np.bincount(
            2 * self._labels[self._later - 1] + self._labels[self._later], minlength=4
        )
        self._penalty = penalty

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = parameters[-4:].reshape(2, 2)
        emissions = np.zeros((len(self._labels), 2))
        emissions[:, 1] = np.bincount(
            self._position, parameters[self._feature], len(emissions)
        )
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in self._steps:
            forward[idx] += np.logaddexp(
                forward[idx - 1, :1] + transitions[0],
                forward[idx - 1, 1:] + transitions[1],
            )
        for idx in reversed(self._steps):
            suffix_scores = emissions[idx] + backward[idx]
            backward[idx - 1] = np.logaddexp(
                suffix_scores[:, :1] + transitions[:, 0],
                suffix_scores[:, 1:] + transitions[:, 1],
            )
        log_z = np.logaddexp(*forward[self._lasts].T)
        position_log_z = log_z[self._sequence]
        non_initial = self._later
        residuals = (
            np.exp(forward[:, 1] + backward[:, 1] - position_log_z) - self._labels
        )
        suffix_scores = (
            emissions[non_initial]
            + backward[non_initial]
            - position_log_z[non_initial, None]
        )
        expected_transitions = np.exp(
            forward[non_initial - 1, :, None] + transitions + suffix_scores[:, None, :]
        ).sum(axis=0)
        loss = (
            log_z.sum() - emissions[:, 1] @ self._labels - parameters[-4:] @ self._pairs
        )
        weight_gradient = np.bincount(
            self._feature, residuals[self._position], len(self.names)
        )
        gradient = np.concatenate(
            (weight_gradient, expected_transitions.ravel() - self._pairs)
        )
        return (
            loss + self._penalty * (parameters @ parameters) / 2,
            gradient + self._penalty * parameters,
        )
