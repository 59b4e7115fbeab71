"""A linear support vector machine for samples that fit in memory."""

from __future__ import annotations

import numpy as np


def linear_svm(rows: np.ndarray, labels: np.ndarray, uses: np.ndarray | None = None, cost: float = 1.0,
               epochs: int = 30, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and intercept that part labels +1 and -1, by dual coordinate descent on the squared hinge loss.

    ``uses`` says how often each row counts. Both classes weigh the same in total.
    """
    x = np.c_[rows, np.ones(len(rows))].astype(np.float64)
    uses = np.ones(len(x)) if uses is None else uses
    share = np.where(labels > 0, uses[labels > 0].sum(), uses[labels < 0].sum()) / uses.sum()
    slack = share / (cost * uses)  # 1 / (2 C) of each row, with C in inverse proportion to its class
    norm = (x * x).sum(axis=1) + slack
    alpha, weights = np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        largest = 0.0
        for i in order.permutation(len(x)):
            gradient = labels[i] * (x[i] @ weights) - 1 + slack[i] * alpha[i]
            new = max(0.0, alpha[i] - gradient / norm[i])
            if new != alpha[i]:
                weights += (new - alpha[i]) * labels[i] * x[i]
                largest = max(largest, abs(gradient))
                alpha[i] = new
        if largest < 1e-3:
            break
    return weights[:-1], float(weights[-1])


def logistic_scale(values: np.ndarray, labels: np.ndarray, uses: np.ndarray | None = None,
                   rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that turn decision values into probabilities of label +1, by Newton's method.

    ``uses`` says how often each value counts.
    """
    uses = np.ones(len(values)) if uses is None else uses
    x = np.c_[values, np.ones(len(values))]
    # Targets short of 0 and 1 keep the slope finite when the values part the classes.
    n_up, n_down = (labels > 0).sum(), (labels <= 0).sum()
    target = np.where(labels > 0, (n_up + 1) / (n_up + 2), 1 / (n_down + 2))
    w = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (uses * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (uses * (p - target)))
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])
