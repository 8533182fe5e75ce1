"""NumPy helpers that several operators use inside their tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into consecutive slices whose sizes sum to at most ``limit``. A larger item stands alone."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return (
        owner,
        np.arange(len(owner)) - (np.cumsum(counts, dtype=np.int64) - counts)[owner],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def minimize_with_adam(
    weights: Sequence[np.ndarray],
    gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place by Adam (Kingma and Ba, 2015), at a rate that falls to zero in the second half."""
    means, squares = ([np.zeros_like(weight) for weight in weights] for _ in range(2))
    for step in range(1, steps + 1):
        size = (
            rate
            * min(1.0, 2 * (steps + 1 - step) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, mean, square in zip(weights, gradients(), means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            weight -= size * mean / (np.sqrt(square) + 1e-8)
