"""Positive-unlabelled (PU) learning: training a linear classifier without negative examples."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

TRAINING_STEPS = 300
LEARNING_RATE = 0.05
L2_PENALTY = 1e-3

# Failure probability of the confidence bound used in best-bin estimation.
PRIOR_BOUND_DELTA = 0.1


@dataclass
class LinearClassifier:
    """A logistic model and the estimated positive class prior that it was fitted with."""

    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return a score from 0 to 1 for each feature row. Higher means more likely positive."""
        return _sigmoid((features * self.weights).sum(axis=1) + self.bias)


def fit_classifier(positives: np.ndarray, unlabelled: np.ndarray) -> LinearClassifier:
    """Minimise the non-negative unbiased risk (Kiryo et al., 2017) under the sigmoid loss.

    The negative-class risk cannot be measured directly, so it is estimated as the risk on all
    unlabelled rows minus the positives' contribution. An estimate below 0 indicates overfitting,
    and the step then performs gradient ascent on it instead. If either input is empty, the model
    always scores 0.5.
    """
    if not len(positives) or not len(unlabelled):
        return LinearClassifier(np.zeros(positives.shape[1]), 0.0, 0.5)
    centre = positives.mean(axis=0)
    scale = unlabelled.std(axis=0) + 1e-2
    x_pos, x_unl = (
        np.column_stack([(rows - centre) / scale, np.ones(len(rows))])
        for rows in (positives, unlabelled)
    )
    ranking_weights = _fit_logistic_regression(x_pos, x_unl)
    prior = estimate_prior(x_pos @ ranking_weights, x_unl @ ranking_weights)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        pos_scores = _sigmoid(x_pos @ weights)
        unl_scores = _sigmoid(x_unl @ weights)
        pos_grad = prior * (pos_scores * (1 - pos_scores)) @ x_pos / len(x_pos)
        neg_grad = (unl_scores * (1 - unl_scores)) @ x_unl / len(x_unl) - pos_grad
        if unl_scores.mean() < prior * pos_scores.mean():
            return -neg_grad
        return neg_grad - pos_grad

    initial_weights = np.zeros(x_pos.shape[1])
    initial_weights[-1] = np.log((prior + 0.01) / (1.01 - prior))
    fitted_weights = _optimize_adam(compute_gradient, initial_weights)
    weights = fitted_weights[:-1] / scale
    return LinearClassifier(
        weights, float(fitted_weights[-1] - weights @ centre), prior
    )


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Estimate the positive fraction of unlabelled rows by best-bin estimation (Garg et al., 2021).

    Above a threshold that only positives reach, the ratio of the unlabelled to the positive tail
    probability equals that fraction. The threshold minimises an upper confidence bound on the ratio.
    """
    thresholds = np.unique(positive_scores)
    samples = (positive_scores, unlabelled_scores)
    pos_tail, unl_tail = (
        1 - np.searchsorted(np.sort(scores), thresholds) / len(scores)
        for scores in samples
    )
    margin = sum(
        np.sqrt(np.log(4 / PRIOR_BOUND_DELTA) / (2 * len(scores))) for scores in samples
    )
    best_index = np.argmin((unl_tail + margin) / pos_tail)
    return float(min(1.0, unl_tail[best_index] / pos_tail[best_index]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic_regression(x_pos: np.ndarray, x_unl: np.ndarray) -> np.ndarray:
    """Fit a positive-vs-unlabelled logistic regression, usable for ranking but not classification."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        unl_grad = _sigmoid(x_unl @ weights) @ x_unl / len(x_unl)
        return unl_grad - _sigmoid(-x_pos @ weights) @ x_pos / len(x_pos)

    return _optimize_adam(compute_gradient, np.zeros(x_pos.shape[1]), penalty=0.1)


def _optimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    penalty: float = L2_PENALTY,
) -> np.ndarray:
    """Run Adam with linear learning rate decay. The L2 penalty excludes the last weight, the bias."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, TRAINING_STEPS + 1):
        grad = gradient_fn(weights) + penalty * np.append(weights[:-1], 0)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
    return weights
