"""Train a linear classifier on positive and unlabelled examples (Kiryo et al., 2017).

Unlabelled examples are a mix of both classes. Given the class prior, the negative risk is estimated
by treating all unlabelled examples as negatives and subtracting the positives' contribution:

    risk = prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives))

A flexible model can push that difference below zero by overfitting the positives. The estimator
therefore clips it at zero, and training switches to gradient ascent on it while it is negative.
"""

from dataclasses import dataclass

import numpy as np

# Adam learning rate and the decay rates of its first and second moment estimates.
_RATE, _DECAYS = 0.05, (0.9, 0.999)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with ``values`` at ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class PuRisk:
    """Non-negative PU risk under the sigmoid loss. ``is_positive`` marks the labelled examples."""

    def __init__(self, is_positive: np.ndarray, prior: float):
        self._as_positive = prior * is_positive / np.count_nonzero(is_positive)
        self._as_negative = (
            ~is_positive / np.count_nonzero(~is_positive) - self._as_positive
        )

    def parts(self, margins: np.ndarray) -> tuple[float, float]:
        """Return the positive risk and the estimated negative risk, which may be below zero."""
        scores = sigmoid(margins)
        return (self._as_positive * (1 - scores)).sum(), (
            self._as_negative * scores
        ).sum()

    def value(self, margins: np.ndarray) -> float:
        positive_risk, negative_risk = self.parts(margins)
        return positive_risk + max(0.0, negative_risk)

    def slopes(self, margins: np.ndarray) -> np.ndarray:
        """Return the gradient of the risk with respect to the margins.

        While the negative risk is below zero, return its negated gradient to push it back up.
        """
        scores = sigmoid(margins)
        is_overfitted = self.parts(margins)[1] < 0
        score_gradient = (
            -self._as_negative
            if is_overfitted
            else self._as_negative - self._as_positive
        )
        return score_gradient * scores * (1 - scores)


def fit_linear(
    features: SparseMatrix,
    is_positive: np.ndarray,
    prior: float,
    penalty: float,
    steps: int,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize the PU risk with an L1 ``penalty``.

    Weights are constrained to be non-negative: a feature can only be evidence for the positive
    class, and no other feature in the example can offset it.
    """
    risk = PuRisk(is_positive, prior)
    params = np.append(np.zeros(features.shape[1]), np.log(prior / (1 - prior)))
    weights = params[:-1]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        margin_gradient = risk.slopes(features.times(weights) + params[-1])
        gradient = np.append(
            features.transposed_times(margin_gradient) + penalty, margin_gradient.sum()
        )
        first_moment += (1 - _DECAYS[0]) * (gradient - first_moment)
        second_moment += (1 - _DECAYS[1]) * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - _DECAYS[1] ** step)) + 1e-12
        params -= _RATE * first_moment / (1 - _DECAYS[0] ** step) / denominator
        np.maximum(weights, 0, out=weights)
    return float(params[-1]), weights
