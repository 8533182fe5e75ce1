"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# This byte never occurs in UTF-8. It pads the last window of each text, and padded positions are masked out.
PADDING = 0xFF


def split_into_windows(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows of ``width`` bytes. Return the windows and the source text index of each."""
    window_counts = [-(-len(text) // width) for text in texts]
    padded = b"".join(
        text.ljust(count * width, bytes([PADDING]))
        for text, count in zip(texts, window_counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, width), np.repeat(
        np.arange(len(texts)), window_counts
    )


@dataclass(frozen=True)
class BiGru:
    """A bidirectional GRU, with weights stacked so that one array operation updates both directions.

    The three gates are update, reset and candidate, in that order.
    """

    embedding: np.ndarray  # axes: (gate, direction * 256 + byte, unit)
    recurrence: np.ndarray  # axes: (gate, direction, unit, unit)
    readout: np.ndarray  # axes: (direction, label, unit)
    bias: np.ndarray  # axes: (label, 1)

    @classmethod
    def untrained(cls, units: int, n_labels: int, rng: np.random.Generator) -> BiGru:
        """Initialise with small random weights. Update gate offsets give each unit a different memory timescale."""
        embedding = rng.normal(0, 0.1, (3, 512, units))
        embedding[0] -= np.linspace(0, 1.5, units)
        recurrence = rng.normal(0, 0.5 / units**0.5, (3, 2, units, units))
        readout = rng.normal(0, 1 / units**0.5, (2, n_labels, units))
        return cls(
            *(
                param.astype(np.float32)
                for param in (embedding, recurrence, readout, np.zeros((n_labels, 1)))
            )
        )

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.embedding, self.recurrence, self.readout, self.bias

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with axes (position, label, window). Padded positions are zero."""
        return self._label(
            windows, (state for state, *_ in self._run(_bidirectional_indices(windows)))
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute gradients of the mean cross-entropy over unpadded positions by backpropagation through time."""
        input_ids = _bidirectional_indices(windows)
        mask = windows.T != PADDING
        states, gates, gated_hidden_proj = map(np.stack, zip(*self._run(input_ids)))
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        grad_logits = self._label(windows, states)
        grad_logits[:, labels, np.arange(len(labels))] -= mask
        grad_logits /= int(mask.sum())
        grad_logits_by_direction = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_output = grad_logits_by_direction.mT @ self.readout

        grad_input = np.empty_like(gates)
        grad_hidden_proj = np.empty_like(gates)
        grad_from_next = np.zeros_like(states[0])
        recurrence_transposed = self.recurrence.mT.copy()
        for step in reversed(range(len(input_ids))):
            (update, reset, candidate), grad_state = (
                gates[step],
                grad_from_next + grad_output[step],
            )
            grad_input[step, 0] = (
                grad_state * (candidate - prev_states[step]) * 2 * update * (1 - update)
            )
            grad_input[step, 2] = grad_state * update * (1 - candidate * candidate)
            grad_input[step, 1] = (
                grad_input[step, 2] * gated_hidden_proj[step] * 2 * (1 - reset)
            )
            grad_hidden_proj[step] = grad_input[step]
            grad_hidden_proj[step, 2] *= reset
            grad_from_next = grad_state * (1 - update) + (
                grad_hidden_proj[step] @ recurrence_transposed
            ).sum(axis=0)

        _, n_embeddings, units = self.embedding.shape
        flat_indices = (input_ids[..., None] * units + np.arange(units)).ravel()
        grad_embedding = [
            np.bincount(flat_indices, grad_input[:, gate].ravel(), n_embeddings * units)
            for gate in range(3)
        ]
        return (
            np.reshape(grad_embedding, self.embedding.shape),
            (prev_states.mT[:, None] @ grad_hidden_proj).sum(axis=0),
            (grad_logits_by_direction @ states).sum(axis=0),
            grad_logits.sum(axis=(0, 2))[:, None],
        )

    def _run(
        self, input_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each time step's hidden state, gate activations and reset-gated projection of the previous state."""
        state = np.zeros(
            (*input_ids.shape[1:], self.embedding.shape[-1]), self.embedding.dtype
        )
        for step_ids in input_ids:
            gates = self.embedding.take(step_ids, axis=1, mode="clip")
            hidden_proj = state @ self.recurrence
            sigmoid_gates, (update, reset, candidate) = gates[:2], gates
            sigmoid_gates += hidden_proj[:2]
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and can be computed without a division.
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            hidden_proj[2] *= reset
            candidate += hidden_proj[2]
            np.tanh(candidate, out=candidate)
            next_state = candidate - state
            next_state *= update
            next_state += state
            state = next_state
            yield state, gates, hidden_proj[2]

    def _label(self, windows: np.ndarray, states: Iterator[np.ndarray]) -> np.ndarray:
        logits = np.stack([self.readout @ state.mT for state in states])
        probs = logits[:, 0] + logits[::-1, 1] + self.bias
        probs -= probs.max(axis=1, keepdims=True)
        np.exp(probs, out=probs)
        probs *= ((windows.T != PADDING) / probs.sum(axis=1))[:, None]
        return probs


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return embedding indices with axes (step, direction, window)."""
    byte_ids = windows.T.astype(np.intp, order="C")
    return np.stack([byte_ids, byte_ids[::-1] + 256], axis=1)
