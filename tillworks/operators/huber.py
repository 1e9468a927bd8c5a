"""Simple linear regression using the Huber loss with a fixed threshold (delta).

MLlib's Huber regression estimates a scale jointly with the coefficients, so its threshold cannot be set in units of y.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    greatest,
    inline,
    lit,
    when,
)

# Hessian weight factors for outliers (residuals beyond delta). 1 gives a reweighted least-squares (IRLS) step, which
# always reduces the loss but converges slowly; near 0 gives a Newton step, which converges quickly near the minimum.
DAMPINGS = (1.0, 0.3, 0.05, 1e-3, 1e-6)
RELATIVE_TOLERANCE = 1e-10
MAX_PASSES = 500


class Line(NamedTuple):
    slope: float
    intercept: float


def huber_loss(residual: Column, delta: float) -> Column:
    """Compute the Huber loss: quadratic for absolute residuals up to ``delta`` and linear beyond it."""
    abs_error = F.abs(residual)
    return when(abs_error <= delta, abs_error * abs_error / 2).otherwise(
        (abs_error - delta / 2) * delta
    )


def fit_huber_line(points: DataFrame, delta: float) -> Line | None:
    """Fit a line to the non-null columns ``x`` and ``y`` by minimizing the Huber loss.

    Returns None if there are fewer than two distinct x values. Each pass over the data is one aggregation that
    evaluates a few candidate lines and returns nine sums for each, from which the next candidates are derived.
    Cache ``points``: a fit typically takes about ten passes.
    """
    x_min, x_max, x_mean, y_mean = points.agg(
        F.min("x"), F.max("x"), avg("x"), avg("y")
    ).first()
    if x_min == x_max:
        return None
    centred = points.select((col("x") - x_mean).alias("x"), "y")
    aggregates = _loss_aggregates(delta)

    def select_best(candidates: list[Line]) -> Row:
        lines = arrays_zip(
            *(
                lit(list(values)).alias(name)
                for name, values in zip(Line._fields, zip(*candidates))
            )
        )
        scored = (
            centred.select("*", inline(lines)).groupBy(*Line._fields).agg(*aggregates)
        )
        return min(scored.collect(), key=lambda row: (row.loss, row.slope))

    best = select_best([Line(0.0, y_mean)])
    for _ in range(MAX_PASSES):
        loss_reductions = dict(_newton_step(best, damping) for damping in DAMPINGS)
        if max(loss_reductions.values()) <= RELATIVE_TOLERANCE * best.loss:
            break
        candidate = select_best(list(loss_reductions))
        if candidate.loss >= best.loss:
            break
        best = candidate
    else:
        raise ArithmeticError(f"The Huber fit did not converge in {MAX_PASSES} passes")
    return Line(best.slope, best.intercept - best.slope * x_mean)


def _loss_aggregates(delta: float) -> list[Column]:
    """Build aggregates for the loss, its negative gradient, and moments of x for inliers and down-weighted outliers."""
    x = col("x")
    residual = col("y") - col("slope") * x - col("intercept")
    weight = delta / greatest(F.abs(residual), lit(delta))
    is_inlier = (F.abs(residual) <= delta).cast("double")
    powers = [lit(1.0), x, x * x]
    return [
        F.sum(huber_loss(residual, delta)).alias("loss"),
        array(*(F.sum(weight * residual * power) for power in powers[:2])).alias(
            "pull"
        ),
        array(*(F.sum(is_inlier * power) for power in powers)).alias("inner"),
        array(*(F.sum((weight - is_inlier) * power) for power in powers)).alias(
            "outer"
        ),
    ]


def _newton_step(stats: Row, damping: float) -> tuple[Line, float]:
    """Take one damped Newton step and return the updated line and the predicted loss reduction."""
    sum_w, sum_wx, sum_wxx = np.array(stats.inner) + damping * np.array(stats.outer)
    step = np.linalg.lstsq(
        np.array([[sum_w, sum_wx], [sum_wx, sum_wxx]]), np.array(stats.pull), rcond=None
    )[0]
    return (
        Line(stats.slope + float(step[1]), stats.intercept + float(step[0])),
        float(step @ stats.pull) / 2,
    )
