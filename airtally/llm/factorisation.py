"""A factorisation machine (Rendle, ICDM 2010) for sparse examples.

Every pair of features interacts through the inner product of their latent vectors. The sum over all pairs is half of
(the square of the sum minus the sum of the squares), so the cost per example is linear in its number of features.
"""

from collections.abc import Sequence

import numpy as np

from airtally.llm.learning import sigmoid, sum_by_row

# A sparse example as (feature indices, feature values).
Example = tuple[np.ndarray, np.ndarray]


def init_weights(num_features: int, rank: int, seed: int) -> np.ndarray:
    """Initialise one row per feature (linear weight, then latent vector) and a last row that starts with the bias."""
    weights = np.zeros((num_features + 1, rank + 1), np.float32)
    weights[:-1, 1:] = np.random.default_rng(seed).normal(0, 0.01, (num_features, rank))
    return weights


def predict_log_odds(weights: np.ndarray, example: Example) -> float:
    return _forward(weights, example)[0]


def compute_gradient(
    weights: np.ndarray,
    examples: Sequence[Example],
    labels: Sequence[float],
    decay: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active weight rows and their log-loss gradient, including an L2 penalty per feature occurrence."""
    rows, gradients = [], []
    for (indices, values), label in zip(examples, labels, strict=True):
        log_odds, terms, sums = _forward(weights, (indices, values))
        error = sigmoid(log_odds) - label
        coeffs = sums - terms
        coeffs[:, 0] = 1
        rows += [indices, [len(weights) - 1]]
        gradients += [
            error * values[:, None] * coeffs + decay * weights[indices],
            error * np.eye(1, weights.shape[1]),
        ]
    return sum_by_row(
        np.concatenate(rows), np.concatenate(gradients, dtype=weights.dtype)
    )


def _forward(
    weights: np.ndarray, example: Example
) -> tuple[float, np.ndarray, np.ndarray]:
    indices, values = example
    feature_weights = weights.take(indices, axis=0)
    terms = feature_weights * values[:, None]
    sums = values @ feature_weights
    sum_of_squares = np.einsum("ij,ij->j", terms, terms)
    return (
        float(
            weights[-1, 0] + sums[0] + 0.5 * (sums[1:] ** 2 - sum_of_squares[1:]).sum()
        ),
        terms,
        sums,
    )
