"""Logistic regression and probability calibration on arrays that fit one process."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class Adam:
    """Gradient steps with a rate of its own for each parameter. Changes the arrays in place."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.steps = arrays, rate, 0
        self.mean = [np.zeros_like(a) for a in arrays]
        self.square = [np.zeros_like(a) for a in arrays]

    def step(self, gradients: list[np.ndarray], rows: list[np.ndarray | None] | None = None) -> None:
        """``rows`` names the rows that an array's gradient is for, each once; None stands for all."""
        self.steps += 1
        fade = np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for a, g, m, s, some in zip(self.arrays, gradients, self.mean, self.square, rows or [None] * len(gradients), strict=True):
            at = slice(None) if some is None else some
            m[at] += 0.1 * (g - m[at])
            s[at] += 0.01 * (g * g - s[at])
            a[at] -= self.rate * fade * m[at] / (np.sqrt(s[at]) + 1e-8)


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias for features as given; to save memory, the array itself is scaled to equal spread.

    Without rows of both labels the weights are 0 and the bias follows the share of label 1.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights, bias = np.zeros(features.shape[1], np.float32), np.full(1, np.log(share / (1 - share)), np.float32)
    if len(np.unique(labels)) < 2:
        return weights, float(bias[0])
    middle = features.mean(axis=0)
    features -= middle
    spread = np.sqrt(np.einsum("ij,ij->j", features, features) / len(features)) + np.float32(1e-4)
    features /= spread
    adam = Adam([weights, bias], 0.02)
    for _ in range(steps):
        off = ((sigmoid(features @ weights + bias) - labels) / len(labels)).astype(np.float32)
        adam.step([features.T @ off + penalty * weights, off.sum(keepdims=True)])
    weights = weights / spread
    return weights, float(bias[0] - middle @ weights)


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift with which the sigmoid of a score is the chance of label 1 (Platt scaling)."""
    if len(np.unique(labels)) < 2:
        return 1.0, 0.0
    ones = labels.sum()
    target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x, ab = np.stack([scores, np.ones_like(scores)], axis=1).astype(np.float64), np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ ab)
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2)
        ab -= np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (ab - [1, 0])), -1, 1)
    return float(ab[0]), float(ab[1])
