"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with binary labels."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

from tillbook.llm.arrays import minimize_with_adam

Features = Collection[str]


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF. Feature weights score the label ``True``; ``transitions[a][b]`` scores label b after label a."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, sequence: Iterable[Features]) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to ``False``."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions
        )
        false_score = 0.0
        true_score = 0.0
        backpointers = []
        for pos, features in enumerate(sequence):
            backpointers.append(
                (
                    true_score + true_to_false > false_score + false_to_false,
                    true_score + true_to_true > false_score + false_to_true,
                )
            )
            if pos:
                false_score, true_score = max(
                    false_score + false_to_false, true_score + true_to_false
                ), max(false_score + false_to_true, true_score + true_to_true)
            true_score += sum(map(self.weights.get, features, repeat(0.0)))
        label, labels = true_score > false_score, []
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def fit_crf(
    sequences: Sequence[Sequence[tuple[Features, bool]]],
    n_steps: int = 120,
    l2: float = 0.5,
) -> ChainCrf:
    """Fit a CRF to labelled sequences by L2-regularised maximum likelihood. Empty input gives all-zero weights."""
    items = [item for sequence in sequences for item in sequence]
    feature_names = sorted({name for features, _ in items for name in features})
    feature_to_index = {name: index for index, name in enumerate(feature_names)}
    feature_indices = np.fromiter(
        (
            index
            for features, _ in items
            for index in sorted(map(feature_to_index.get, features))
        ),
        np.intp,
    )
    item_indices = np.repeat(
        np.arange(len(items)), [len(features) for features, _ in items]
    )
    labels = np.array([label for _, label in items], np.intp)
    # Vectorise across sequences by grouping the item indices by time step.
    lengths = np.array([len(sequence) for sequence in sequences], np.intp)
    indices_by_step = [
        (np.cumsum(lengths) - lengths)[lengths > step] + step
        for step in range(1, lengths.max(initial=0))
    ]
    observed_counts = np.zeros((2, 2))
    for indices in indices_by_step:
        np.add.at(observed_counts, (labels[indices - 1], labels[indices]), 1)
    weights = np.zeros(len(feature_names))
    transitions = np.zeros((2, 2))

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        marginals, expected_counts = compute_marginals(
            np.bincount(item_indices, weights[feature_indices], len(items)),
            transitions,
            indices_by_step,
        )
        weight_gradient = np.bincount(
            feature_indices, (marginals - labels)[item_indices], len(feature_names)
        )
        return (
            weight_gradient + l2 * weights,
            expected_counts - observed_counts + l2 * transitions,
        )

    minimize_with_adam([weights, transitions], compute_gradients, n_steps, rate=0.2)
    return ChainCrf(dict(zip(feature_names, weights.tolist())), transitions.tolist())


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, indices_by_step: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get each item's marginal probability of ``True`` and the expected transition counts."""
    emissions = np.exp(
        np.stack([-np.logaddexp(0, scores), -np.logaddexp(0, -scores)], axis=1)
    )
    transition_potentials = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for indices in indices_by_step:
        forward[indices] = _normalise_rows(
            forward[indices - 1] @ transition_potentials * emissions[indices]
        )
    expected_counts = np.zeros((2, 2))
    for indices in reversed(indices_by_step):
        weighted_backward = emissions[indices] * backward[indices]
        backward[indices - 1] = _normalise_rows(
            weighted_backward @ transition_potentials.T
        )
        normaliser = (
            forward[indices - 1] @ transition_potentials * weighted_backward
        ).sum(axis=1, keepdims=True)
        expected_counts += transition_potentials * (
            forward[indices - 1].T @ (weighted_backward / normaliser)
        )
    return _normalise_rows(forward * backward)[:, 1], expected_counts


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
