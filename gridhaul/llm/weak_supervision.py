"""Train a classifier from the votes of noisy labeling functions, without ground-truth labels.

Both accuracy estimation and classifier training take distinct rows and their counts, pre-aggregated in Spark.
A vote is 1 (positive), -1 (negative) or 0 (abstain).
"""

import numpy as np

# Prior accuracy of a labeling function, and the strength of that prior as a pseudo-count of votes.
_PRESUMED_ACCURACY, _PRESUMED_VOTES = 0.8, 20
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 2_000


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy by expectation-maximisation (Dawid and Skene, 1979).

    Assumes independent errors and accuracies no worse than chance. Abstentions are excluded.
    A single vote carries no information about accuracy, so only rows with multiple votes are used.
    """
    has_overlap = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    accuracies = np.full(votes.shape[1], _PRESUMED_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        soft_labels = compute_soft_labels(votes, accuracies)
        correct_votes = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        total_votes = counts @ (votes != 0)
        updated = np.maximum(
            (correct_votes + _PRESUMED_VOTES * _PRESUMED_ACCURACY)
            / (total_votes + _PRESUMED_VOTES),
            0.5,
        )
        if np.abs(updated - accuracies).max() < _TOLERANCE:
            break
        accuracies = updated
    return accuracies


def log_odds(probs: np.ndarray) -> np.ndarray:
    """Convert probabilities to log-odds. For a labeling function's accuracy, this gives its vote weight."""
    return np.log(probs / (1 - probs))


def compute_soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each row is positive, given its votes."""
    return logistic(votes @ log_odds(accuracies))


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels by Newton's method, with an L2 penalty towards ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + (weights - prior) @ (weights - prior) / 2
        )

    weights = prior
    for _ in range(_MAX_ITERATIONS):
        probs = logistic(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + weights - prior
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            break
        weights = weights - step
    return weights


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities; the inverse of :func:`log_odds`."""
    return np.exp(-np.logaddexp(0, -logits))
