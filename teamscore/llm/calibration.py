"""Calibrate classifier probabilities with temperature scaling."""

from __future__ import annotations

import numpy as np

_TEMPERATURES = np.geomspace(0.2, 20, 81)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, smoothing: float = 1
) -> float:
    """Return the temperature that maximizes the likelihood of the held-out labels, or 1 if there are none.

    Labels are smoothed with ``smoothing`` pseudocounts per class, as in Platt scaling. Otherwise,
    a perfectly classified held-out set would push every probability to 0 or 1.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_examples + smoothing) / (
        num_examples + num_classes * smoothing
    )

    def cross_entropy(temperature: float) -> float:
        return -(
            targets * np.log(softmax(logits.astype(float) / temperature) + 1e-300)
        ).sum()

    return float(min(_TEMPERATURES, key=cross_entropy))
