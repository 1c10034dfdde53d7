"""Small linear models fitted on bounded samples: a hinge-loss SVM and a logistic curve."""

from __future__ import annotations

import numpy as np


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, n_features: int,
              cost: np.ndarray, epochs: int = 12, seed: int = 5) -> np.ndarray:
    """Weights of a linear SVM with squared norm and hinge loss, by dual coordinate descent.

    ``rows`` holds feature indices and values, ``y`` is +1 or -1, and ``cost``
    bounds each row's dual variable. Weight ``n_features`` is the intercept.
    """
    w = np.zeros(n_features + 1)
    alpha = np.zeros(len(rows))
    norms = np.array([float(v @ v) + 1.0 for _, v in rows])
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, value = rows[i]
            slope = y[i] * (w[at] @ value + w[-1]) - 1.0
            new = min(max(alpha[i] - slope / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[at] += step * value
                w[-1] += step
                alpha[i] = new
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 60,
                 expected: np.ndarray | None = None) -> np.ndarray:
    """Logistic regression by damped Newton steps; ``y`` is 0 or 1 and the last weight is the intercept.

    The penalty pulls weights towards ``expected``, or 0, so what never occurs in ``x`` keeps its expected weight.
    """
    x = np.column_stack([x, np.ones(len(x))])
    expected = np.zeros(x.shape[1]) if expected is None else expected
    w = expected.copy()
    if not len(x):
        return w
    ridge = penalty * np.eye(len(w))
    for _ in range(steps):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - y) + ridge @ (w - expected)
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + ridge
        step = np.linalg.solve(curve, gradient)
        w -= step / max(1.0, float(np.abs(step).max()) / 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -35, 35)))
