"""Logistic regression on the few features that the text models boil documents down to."""

from __future__ import annotations

import numpy as np


def moments(w: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the likelihood's negative log at ``w``; those of parts of the rows add up."""
    x = np.c_[np.ones(len(x)), x]
    p = predict(w, x[:, 1:])
    return x.T @ (p - y), (x * (p * (1 - p))[:, None]).T @ x


def step(w: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """The coefficients after one Newton step on the penalised likelihood."""
    ridge = penalty * np.eye(len(w))
    ridge[0, 0] = 1e-3
    return w - np.linalg.solve(curvature + ridge, gradient + ridge @ w)


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Coefficients with the intercept first, by Newton steps on the penalised likelihood."""
    w = np.zeros(x.shape[1] + 1)
    for _ in range(30):
        w = step(w, *moments(w, x, y), penalty)
    return w


def predict(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The chance of a positive label for each row of ``x``."""
    return 1 / (1 + np.exp(-np.clip(w[0] + x @ w[1:], -30, 30)))
