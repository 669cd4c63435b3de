"""Logistic regression for training classifiers on samples of bounded size."""

from collections.abc import Iterator

import numpy as np

_MIN_IMPROVEMENT = 1e-6
# Cast rows to float64 one block at a time to avoid copying the whole sample during fitting.
_BLOCK_ROWS = 1024


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def logits(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the log odds for each row. The first weight is the intercept."""
    return weights[0] + features @ weights[1:]


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights by Newton's method, L2-regularised towards ``prior`` (default: zero). Empty input gives the prior."""
    prior = (
        np.zeros(features.shape[1] + 1) if prior is None else np.asarray(prior, float)
    )

    def iter_blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(labels), _BLOCK_ROWS):
            targets = labels[start : start + _BLOCK_ROWS]
            yield np.column_stack(
                [np.ones(len(targets)), features[start : start + _BLOCK_ROWS]]
            ), targets

    def compute_loss(weights: np.ndarray) -> float:
        log_loss = sum(
            np.logaddexp(0, (design @ weights) * (1 - 2 * targets)).sum()
            for design, targets in iter_blocks()
        )
        return log_loss + penalty / 2 * np.square(weights - prior).sum()

    weights = prior
    while True:
        gradient = penalty * (weights - prior)
        hessian = penalty * np.eye(len(weights))
        for design, targets in iter_blocks():
            probabilities = sigmoid(design @ weights)
            gradient += design.T @ (probabilities - targets)
            hessian += (design.T * (probabilities * (1 - probabilities))) @ design
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if not current_loss - compute_loss(weights) > _MIN_IMPROVEMENT:
            return weights
