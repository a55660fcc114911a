"""Statistical routines that NumPy does not provide."""

import math

import numpy as np


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a logistic regression to soft targets between 0 and 1, with L2 regularization towards ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return counts @ (
            np.logaddexp(0, logits) - targets * logits
        ) + penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(100):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + penalty * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def chi2_cdf(value: float, dof: int) -> float:
    shape, half_value = dof / 2, value / 2
    exponents = (shape + n for n in range(int(value) + 100))
    return sum(
        math.exp(
            exponent * math.log(half_value) - half_value - math.lgamma(exponent + 1)
        )
        for exponent in exponents
    )


def chi2_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 10 * dof
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi2_cdf(middle, dof) < probability else (low, middle)
        )
    return high


def binomial_lower_bound(trials: int, success_prob: float, alpha: float) -> int:
    """Return the largest k such that the probability of fewer than k successes is at most ``alpha``."""
    if success_prob >= 1:
        return trials
    cdf = 0.0
    for k in range(trials + 1):
        log_comb = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        cdf += math.exp(
            log_comb
            + k * math.log(success_prob)
            + (trials - k) * math.log1p(-success_prob)
        )
        if cdf > alpha:
            return k
    return trials
