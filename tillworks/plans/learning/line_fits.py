"""Weighted linear and logistic regression, returning (intercept, slope). The slope is 0 if x is constant."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RIDGE_PENALTY = 1e-6
TOLERANCE = 1e-9


def least_squares(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray
) -> tuple[float, float]:
    """Fit a linear regression by weighted least squares."""
    norm_weight = weight / weight.sum()
    x_centred = x - norm_weight @ x
    slope = norm_weight @ (x_centred * y) / (norm_weight @ x_centred**2 + RIDGE_PENALTY)
    return float(norm_weight @ (y - slope * x)), float(slope)


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Fit a weighted logistic regression to the proportions ``y``, using Newton's method with step halving."""
    norm_weight = weight / weight.sum()
    design = np.column_stack([np.ones_like(x), x - norm_weight @ x])
    penalty = np.diag([RIDGE_PENALTY**2, RIDGE_PENALTY])

    def loss(coef: np.ndarray) -> float:
        return (
            norm_weight @ (np.logaddexp(0, design @ coef) - y * (design @ coef))
            + coef @ penalty @ coef / 2
        )

    coef, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > TOLERANCE:
        prob = 0.5 + 0.5 * np.tanh(design @ coef / 2)
        gradient = design.T @ (norm_weight * (prob - y)) + penalty @ coef
        step = np.linalg.solve(
            design.T * (norm_weight * prob * (1 - prob)) @ design + penalty, gradient
        )
        while np.abs(step).max() > TOLERANCE and loss(coef - step) >= loss(coef):
            step /= 2
        coef -= step
    return float(coef[0] - coef[1] * (norm_weight @ x)), float(coef[1])
