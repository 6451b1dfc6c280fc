"""Linear support vector machines, fitted with numpy on a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights, the last of them the intercept, of the squared-hinge machine for ``positive``.

    ``x`` has rows of length one. Both classes weigh the same, whatever their sizes.
    Accelerated gradient steps of the length that the loss's curvature allows.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = np.where(positive, 1.0, -1.0).astype(x.dtype)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    share = share.astype(x.dtype)
    step = 1 / (4 + penalty)
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    for t in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        gradient = penalty * ahead - 2 * ((share * y * slack) @ x)
        before, weights = weights, ahead - step * gradient
        ahead = weights + t / (t + 3) * (weights - before)
    return weights


def fit_pairwise(x: np.ndarray, labels: np.ndarray) -> dict[tuple[str, str], np.ndarray]:
    """One machine for every two labels: positive for the first, fitted on rows of these two only."""
    names = sorted(set(labels))
    machines = {}
    for i, first in enumerate(names):
        for second in names[i + 1:]:
            rows = (labels == first) | (labels == second)
            machines[first, second] = fit_svm(x[rows], labels[rows] == first)
    return machines


def vote(names: list[str], machines: dict[tuple[str, str], np.ndarray], x: np.ndarray) -> tuple[str, float]:
    """The name that wins most of its duels over ``x``, and how sure the closest of these was.

    Ties go to the larger sum of margins, then to the first name.
    """
    wins = {name: [0, 0.0, 1.0] for name in names}
    for (first, second), weights in machines.items():
        if first not in wins or second not in wins:
            continue
        margin = float(x @ weights[:-1] + weights[-1])
        sure = 1 / (1 + np.exp(-4 * min(abs(margin), 50)))
        for name, side in ((first, margin), (second, -margin)):
            won = wins[name]
            won[0] += side > 0
            won[1] += side
            won[2] = min(won[2], sure if side > 0 else 1 - sure)
    best = max(names, key=lambda name: (wins[name][0], wins[name][1]))
    return best, wins[best][2]
