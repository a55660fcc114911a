"""A small byte-level CNN that classifies a candidate value together with its surrounding context.

Byte embeddings are concatenated with character class flags, convolved, and pooled separately over the left context,
the candidate and the right context. One hidden layer maps the pooled features to a logit. Candidates longer than
``VALUE`` bytes are split into multiple windows and scored by their maximum logit.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hirefunnel.llm.numerics import sigmoid

BEFORE, VALUE, AFTER = 32, 64, 8

_WIDTH = 5
_EMBEDDING = 10
_FILTERS = 48
_HIDDEN = 24
_TRAINING_BATCH, _SCORING_BATCH = 64, 256
_REGIONS = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + VALUE),
    slice(BEFORE + VALUE, BEFORE + VALUE + AFTER),
)
_CONV_PADDING = _WIDTH // 2

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.hexdigits,
    string.punctuation,
    "\0",
)
_CHAR_CLASS_FLAGS = np.array(
    [[chr(byte) in members for members in _CHAR_CLASSES] for byte in range(256)],
    np.float32,
)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Finding(NamedTuple):
    before: str
    value: str
    after: str


@dataclass(frozen=True)
class CharCnn:
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "CharCnn":
        def he_normal(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, fan_out))

        weights = {
            "embedding": rng.normal(0, 0.5, (256, _EMBEDDING)),
            "filters": he_normal(_WIDTH * (_EMBEDDING + len(_CHAR_CLASSES)), _FILTERS),
            "filter_bias": np.zeros(_FILTERS),
            "hidden": he_normal((len(_REGIONS) + 1) * _FILTERS, _HIDDEN),
            "hidden_bias": np.zeros(_HIDDEN),
            "output": he_normal(_HIDDEN, 1),
            "output_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def train(
        cls, findings: Sequence[Finding], labels: np.ndarray, steps: int, seed: int
    ) -> "CharCnn":
        """Train a model by minimizing cross-entropy with Adam and linear learning rate decay to 0."""
        rng = np.random.default_rng(seed)
        model, (windows, finding_indices) = cls.untrained(rng), to_windows(findings)
        targets = labels[finding_indices].astype(np.float32)
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(values) for name, values in model.weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(len(windows), size=_TRAINING_BATCH)
            step_size = (
                0.01
                * (1 - step / (steps + 1))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in model.gradients(
                windows[batch], targets[batch]
            ).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
                model.weights[name] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )
        return model

    def logits(self, findings: Sequence[Finding]) -> np.ndarray:
        windows, finding_indices = to_windows(findings)
        max_logits = np.full(len(findings), -np.inf)
        for start in range(0, len(windows), _SCORING_BATCH):
            batch = slice(start, start + _SCORING_BATCH)
            np.maximum.at(
                max_logits, finding_indices[batch], self.forward(windows[batch])[-1]
            )
        return max_logits

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return the activations of every layer, with the logits last."""
        weights = self.weights
        embedded = np.hstack(
            [weights["embedding"][_LOWERCASE_TABLE], _CHAR_CLASS_FLAGS]
        )[windows]
        channels = embedded.shape[2]
        patches = sliding_window_view(
            embedded.reshape(len(windows), -1), _WIDTH * channels, axis=1
        )[:, ::channels]
        patches = patches.reshape(-1, _WIDTH * channels)
        convolved = patches @ weights["filters"] + weights["filter_bias"]
        features = np.maximum(convolved, 0).reshape(len(windows), -1, _FILTERS)
        max_pools = [features[:, region].max(axis=1) for region in _REGIONS]
        pooled = np.hstack([*max_pools, features[:, _REGIONS[1]].mean(axis=1)])
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        return (
            patches,
            features,
            pooled,
            hidden,
            (hidden @ weights["output"] + weights["output_bias"]).ravel(),
        )

    def gradients(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss by backpropagation."""
        weights, (patches, features, pooled, hidden, logits) = (
            self.weights,
            self.forward(windows),
        )
        grad_logits = ((sigmoid(logits) - targets) / len(windows))[:, None]
        grad_hidden = grad_logits @ weights["output"].T * (hidden > 0)
        *grad_max_pools, grad_mean = np.split(
            (grad_hidden @ weights["hidden"].T)[:, None], len(_REGIONS) + 1, axis=2
        )

        grad_features = np.zeros_like(features)
        for region, grad_max in zip(_REGIONS, grad_max_pools):
            np.put_along_axis(
                grad_features[:, region],
                features[:, region].argmax(axis=1)[:, None],
                grad_max,
                axis=1,
            )
        grad_features[:, _REGIONS[1]] += grad_mean / VALUE
        grad_features = (grad_features * (features > 0)).reshape(-1, _FILTERS)

        grad_patches = (grad_features @ weights["filters"].T).reshape(
            *features.shape[:2], _WIDTH, -1
        )
        grad_embedded = np.zeros((*windows.shape, _EMBEDDING), features.dtype)
        for shift in range(_WIDTH):
            grad_embedded[:, shift : shift + features.shape[1]] += grad_patches[
                :, :, shift, :_EMBEDDING
            ]
        byte_ids = _LOWERCASE_TABLE[windows].ravel()
        grads_by_dim = grad_embedded.reshape(-1, _EMBEDDING).T
        return {
            "embedding": np.column_stack(
                [np.bincount(byte_ids, grad, 256) for grad in grads_by_dim]
            ),
            "filters": patches.T @ grad_features,
            "filter_bias": grad_features.sum(axis=0),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }


def to_windows(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded byte windows that cover each value in full, and the finding index of each window."""
    windows = []
    finding_indices = []
    left_width = _CONV_PADDING + BEFORE
    right_width = AFTER + _CONV_PADDING
    for index, finding in enumerate(findings):
        before, value, after = (part.encode() for part in finding)
        last_start = max(len(value) - VALUE, 0)
        for start in [*range(0, last_start, VALUE), last_start]:
            segment = value[start : start + VALUE].ljust(VALUE, b"\0")
            windows.append(
                before[-BEFORE:].rjust(left_width, b"\0")
                + segment
                + after[:AFTER].ljust(right_width, b"\0")
            )
            finding_indices.append(index)
    return np.frombuffer(b"".join(windows), np.uint8).reshape(
        -1, left_width + VALUE + right_width
    ), np.array(finding_indices, int)
