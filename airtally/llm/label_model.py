"""Estimate labeler reliability from labeler agreement by expectation-maximisation (Dawid and Skene, 1979)."""

import numpy as np

from airtally.llm.learning import sigmoid

_PRIOR_VOTES = 50.0
_MAX_STEPS = 200


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    known_positive: np.ndarray,
    priors: np.ndarray,
) -> np.ndarray:
    """Estimate the probability that each labeler is correct when it does not abstain.

    `votes` has one row per observed pattern of 1, -1 and 0, with its frequency in `counts`. `known_positive` flags the
    patterns whose label is known to be true. The prior reliabilities in `priors` carry the weight of 50 votes. Labelers
    are never fully independent, so each estimated error rate is clipped to at least a third of the prior error rate.
    """
    reliabilities = priors
    for _ in range(_MAX_STEPS):
        posteriors = np.where(
            known_positive, 1, sigmoid(votes @ compute_vote_weights(reliabilities))
        )
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_VOTES * priors) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities, previous = (
            estimate.clip(0.5, 1 - (1 - priors) / 3),
            reliabilities,
        )
        if np.allclose(reliabilities, previous, rtol=0, atol=1e-7):
            break
    return reliabilities


def compute_vote_weights(reliabilities: np.ndarray) -> np.ndarray:
    """Return the contribution of each labeler's vote to the log odds of a positive label."""
    return np.log(reliabilities / (1 - reliabilities))
