"""Sparse multinomial logistic regression on a bounded sample, with temperature scaling for calibration."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# An example's (feature indices, values). Indices must be unique.
SparseVector = tuple[np.ndarray, np.ndarray]

_TEMPERATURES = np.geomspace(0.05, 20, 241)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with elastic-net penalties (FTRL-Proximal, McMahan et al. 2013).

    The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``, where ``n`` is the sum of squared
    gradients. A weight is exactly zero while its accumulated adjusted gradient ``z`` satisfies
    ``|z| <= l1``, and is shrunk by ``l2`` otherwise. Training runs for ``passes`` epochs, or more
    if needed to reach ``min_steps`` updates on a small dataset.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    passes: int = 3
    min_steps: int = 1000

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )

    def fit(
        self,
        examples: Sequence[SparseVector],
        labels: np.ndarray,
        num_features: int,
        num_classes: int,
    ) -> np.ndarray:
        """Fit a (num_features, num_classes) weight matrix. Deterministic for the same examples in the same order."""
        z, sqrt_n = np.zeros((2, num_features, num_classes))
        rng = np.random.default_rng(0)
        for _ in range(
            max(self.passes, math.ceil(self.min_steps / max(len(examples), 1)))
        ):
            for index in rng.permutation(len(examples)):
                feature_indices, values = examples[index]
                prev_z = z.take(feature_indices, axis=0)
                prev_sqrt_n = sqrt_n.take(feature_indices, axis=0)
                weights = self._weights(prev_z, prev_sqrt_n)
                errors = np.exp(log_softmax(values @ weights))
                errors[labels[index]] -= 1
                gradient = np.outer(values, errors)
                sqrt_n[feature_indices] = new_sqrt_n = np.sqrt(
                    prev_sqrt_n**2 + gradient**2
                )
                z[feature_indices] = (
                    prev_z
                    + gradient
                    - (new_sqrt_n - prev_sqrt_n) / self.alpha * weights
                )
        return self._weights(z, sqrt_n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy on held-out logits, or 1 if there are no examples.

    Targets are smoothed as in Platt scaling; otherwise a perfectly classified sample drives the temperature to zero.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = (num_examples * np.eye(num_classes)[labels] + 1) / (
        num_examples + num_classes
    )
    return float(
        max(
            _TEMPERATURES,
            key=lambda temperature: (targets * log_softmax(logits / temperature)).sum(),
        )
    )
