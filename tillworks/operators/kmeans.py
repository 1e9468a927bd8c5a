"""Deterministic k-means. Unlike MLlib's initialization, it does not depend on how the input is partitioned."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    rint,
)

# The grid has 41 cells along each feature, which bounds it at 68,921 cells for three features.
GRID_STEP = 0.25
GRID_REACH = 20
MAX_FEATURES = 3

STARTS = 20
MAX_STEPS = 1_000
TOLERANCE = 0.01
DECIMALS = 6


def fit_centres(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> np.ndarray:
    """Return up to ``k`` sorted cluster centres for standardized features (mean 0, variance 1).

    Several seeded initializations are run on a coarse grid of the data. The best is then refined on all rows with
    Lloyd's algorithm. Each iteration costs one aggregation, but few are needed from such a close starting point.
    Raises ``ArithmeticError`` if the centres do not converge.
    """
    if len(features) > MAX_FEATURES:
        raise ValueError(f"The starting grid suits at most {MAX_FEATURES} features")
    cell_keys = [
        least(greatest(rint(col(f) / GRID_STEP), lit(-GRID_REACH)), lit(GRID_REACH))
        for f in features
    ]
    cells, counts = _group_means(df, features, cell_keys)
    if len(cells) == 0:
        return np.zeros((1, len(features)))

    centres = _best_initial_centres(
        cells, counts, min(k, len(cells)), np.random.default_rng(seed)
    )
    for _ in range(MAX_STEPS):
        prev_centres, (centres, _) = centres, _group_means(
            df, features, [nearest_centre(features, centres)]
        )
        if _squared_distances(centres, prev_centres).min(axis=1).max() < TOLERANCE**2:
            return centres
    raise ArithmeticError(f"The cluster centres still move after {MAX_STEPS} steps")


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the nearest centre by Euclidean distance."""
    distances = array(
        *(
            expr(
                " + ".join(
                    f"pow({name} - ({value!r}D), 2)"
                    for name, value in zip(features, centre)
                )
            )
            for centre in centres.tolist()
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _group_means(
    df: DataFrame, features: Sequence[str], keys: list[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's mean and row count. Means are rounded and sorted to mask differences in summation order."""
    mean = array(*(F.round(avg(name), DECIMALS) for name in features))
    groups = sorted(
        df.groupBy(*keys)
        .agg(mean.alias("mean"), count("*").alias("n"))
        .select("mean", "n")
        .collect()
    )
    return np.array([group.mean for group in groups]), np.array(
        [group.n for group in groups], dtype=float
    )


def _best_initial_centres(
    cells: np.ndarray, counts: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    def run_lloyd(centres: np.ndarray) -> np.ndarray:
        for _ in range(MAX_STEPS):
            labels = _squared_distances(cells, centres).argmin(axis=1)
            weights = (labels == np.unique(labels)[:, None]) * counts
            prev_centres = centres
            centres = weights @ cells / weights.sum(axis=1, keepdims=True)
            if np.array_equal(centres, prev_centres):
                break
        return centres

    candidates = [
        cells[rng.choice(len(cells), k, replace=False, p=counts / counts.sum())]
        for _ in range(STARTS)
    ]
    return min(
        map(run_lloyd, candidates),
        key=lambda centres: counts @ _squared_distances(cells, centres).min(axis=1),
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
