"""Logistic regression fitted on an in-memory sample and applied as a column expression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, tanh, zip_with

L2_PENALTY = 0.3
MAX_ITERATIONS = 50
TOLERANCE = 1e-6
BATCH_SIZE = 1024


@dataclass(frozen=True)
class LinearModel:
    """A model that predicts log-odds as a weighted sum of features."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def column(self, features: Column) -> Column:
        """Return the log-odds for an array column of features."""
        weights = expr(f"array({', '.join(f'{weight}D' for weight in self.weights)})")
        terms = zip_with(features, weights, lambda value, weight: value * weight)
        return aggregate(terms, lit(self.bias), lambda acc, term: acc + term)

    def followed_by(self, scaling: LinearModel) -> LinearModel:
        """Compose this model with a single-feature model of its output, such as a calibration."""
        factor = float(scaling.weights[0])
        return LinearModel(self.weights * factor, self.bias * factor + scaling.bias)


def probability(log_odds: Column) -> Column:
    """Apply the logistic function, in a form that cannot overflow."""
    return (1 + tanh(log_odds / 2)) / 2


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit a logistic regression using Newton's method.

    L2 regularization keeps the weights finite on separable, single-class or empty data.
    """
    weights = np.zeros(features.shape[1] + 1)

    def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield design matrices and labels, upcasting a float32 sample one batch at a time."""
        for start in range(0, len(features), BATCH_SIZE):
            rows, targets = (
                array[start : start + BATCH_SIZE] for array in (features, labels)
            )
            yield np.column_stack([rows, np.ones(len(rows))]), targets

    def compute_loss(candidate: np.ndarray) -> float:
        scored = ((design @ candidate, targets) for design, targets in iter_batches())
        log_loss = sum(
            np.sum(np.logaddexp(0, logits) - targets * logits)
            for logits, targets in scored
        )
        return log_loss + L2_PENALTY * candidate @ candidate / 2

    for _ in range(MAX_ITERATIONS):
        gradient = L2_PENALTY * weights
        hessian = L2_PENALTY * np.eye(len(weights))
        for design, targets in iter_batches():
            probabilities = (1 + np.tanh(design @ weights / 2)) / 2
            gradient += design.T @ (probabilities - targets)
            design *= np.sqrt(probabilities * (1 - probabilities))[:, None]
            hessian += design.T @ design
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < TOLERANCE:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return LinearModel(weights[:-1], float(weights[-1]))
