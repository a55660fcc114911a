"""A weak supervision label model that needs no ground truth (after Dawid and Skene, 1979, and Ratner et al., 2016).

All functions operate on distinct vote patterns and their counts, so the input size does not grow with the data.
"""

from dataclasses import dataclass

import numpy as np

from hirefunnel.llm.numerics import fit_logistic, logit, sigmoid


@dataclass(frozen=True)
class LabelModelPriors:
    """Prior parameters of the label model.

    ``prevalence`` is the probability that a candidate with no votes is positive. ``reliability`` is each labeler's
    prior accuracy, weighted as ``strength`` pseudo-observations. With the defaults, one vote is not enough for a
    positive label but two are, even from labelers whose accuracy has dropped to ``least_reliability``.
    """

    prevalence: float = 0.15
    reliability: float = 0.8
    least_reliability: float = 0.72
    strength: float = 20.0


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: LabelModelPriors
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it votes and each pattern's posterior by expectation-maximization.

    Accuracies are clipped to stay below 1 and above chance; the lower bound prevents label switching.
    """
    reliabilities = np.full(votes.shape[1], priors.reliability)
    for _ in range(500):
        posterior = sigmoid(logit(priors.prevalence) + votes @ logit(reliabilities))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        estimate = (expected_correct + priors.strength * priors.reliability) / (
            counts @ (votes != 0) + priors.strength
        )
        previous = reliabilities
        reliabilities = np.clip(estimate, priors.least_reliability, 0.99)
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return reliabilities, posterior


def train_classifier(
    votes: np.ndarray,
    extra_features: np.ndarray,
    counts: np.ndarray,
    priors: LabelModelPriors,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the reliabilities and logistic weights (intercept, votes, extra features) fitted to the posterior.

    The weights are regularized towards the priors, so a labeler that never voted keeps its prior weight.
    """
    reliabilities, posterior = estimate_reliabilities(votes, counts, priors)
    features = np.column_stack([np.ones(len(votes)), votes, extra_features])
    prior_probs = [
        priors.prevalence,
        *[priors.reliability] * votes.shape[1],
        *[0.5] * extra_features.shape[1],
    ]
    return reliabilities, fit_logistic(
        features, posterior, counts, logit(np.array(prior_probs)), penalty=1.0
    )
