"""The discount panel: a scatter plot of margin against discount, with a least-squares regression line."""

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    shiftrightunsigned,
    var_pop,
    when,
    xxhash64,
)

from tillworks.functions.numbers import magnitude_band, ratio
from tillworks.plans.dashboard.slices import MEMBERSHIP_COLUMNS, Slices

SAMPLE_SIZE = 2_000
SAMPLE_SEED = 42
TREND_POINTS = 50
SAMPLE_BUCKET_RESOLUTION = 4

_X, _Y = "discount_pct", "margin_pct"
_SCATTER_COLUMNS = ("row_id", "category", _X, _Y)


def moment_aggregates() -> dict[str, Column]:
    """Return the aggregates a rollup must include to support the regression fits."""
    x = _x_where_y_not_null()
    y = when(isnotnull(_X), col(_Y))
    return {
        "n": F.count(x),
        "x_mean": avg(x),
        "y_mean": avg(y),
        "variance": var_pop(x),
        "covariance": covar_pop(x, y),
        "x_min": F.min(x),
        "x_max": F.max(x),
    }


def sample_bucket_key(seed: int = SAMPLE_SEED) -> dict[str, Column]:
    """Return the grouping key a rollup must include for :func:`scatter_sample` to skip its first pass."""
    return {
        f"band_{seed % 2**64}": magnitude_band(
            _sample_hash(seed), SAMPLE_BUCKET_RESOLUTION
        )
    }


def margin_fit(slices: Slices) -> DataFrame:
    """Regress margin on discount over each full slice. Coefficients are null with fewer than two distinct discounts."""
    return _fit_regressions(slices).select(
        "selection_id", "points", "slope", "intercept"
    )


def trend_line(slices: Slices, points: int = TREND_POINTS) -> DataFrame:
    """Return evenly spaced points on each slice's regression line, from its minimum to its maximum discount."""
    return _generate_trend_points(_fit_regressions(slices), points)


def sample_trend_line(sample: DataFrame, points: int = TREND_POINTS) -> DataFrame:
    """Like :func:`trend_line`, but fit the regression to the output of :func:`scatter_sample` only."""
    fits_df = sample.groupBy("selection_id").agg(
        regr_slope(_Y, _X).alias("slope"),
        regr_intercept(_Y, _X).alias("intercept"),
        F.min(_x_where_y_not_null()).alias("x_min"),
        F.max(_x_where_y_not_null()).alias("x_max"),
    )
    return _generate_trend_points(fits_df, points)


def scatter_sample(
    slices: Slices, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Uniformly sample up to ``size`` rows per slice and add fitted values from a regression on that sample.

    The rows with the lowest seeded hashes are selected, so the result is independent of row order and partitioning.
    A first pass finds each slice's hash cutoff, so only a small set of candidate rows is shuffled and sorted.
    """
    hashed_df = slices.lines.select(
        *MEMBERSHIP_COLUMNS, *_SCATTER_COLUMNS, _sample_hash(seed).alias("draw")
    )
    hashed_df = hashed_df.withColumn(
        "band", magnitude_band(col("draw"), SAMPLE_BUCKET_RESOLUTION)
    )

    cutoff_buckets = _find_cutoff_buckets(slices, size, seed)
    cutoff_map = map_from_arrays(
        slices.ids, lit(list(cutoff_buckets.values())).cast("array<bigint>")
    )
    candidates_df = slices.spread(
        hashed_df.filter(col("band") <= max(cutoff_buckets.values(), default=0))
    )
    candidates_df = candidates_df.filter(col("band") <= cutoff_map[col("selection_id")])

    slice_window = Window.partitionBy("selection_id")
    ranked_df = candidates_df.withColumn(
        "turn", row_number().over(slice_window.orderBy("draw", *_SCATTER_COLUMNS))
    )
    x = _x_where_y_not_null()
    fitted = regr_intercept(_Y, _X).over(slice_window) + regr_slope(_Y, _X).over(
        slice_window
    ) * col(_X)
    fitted = when(F.min(x).over(slice_window) < F.max(x).over(slice_window), fitted)
    return ranked_df.filter(col("turn") <= size).select(
        "selection_id", *_SCATTER_COLUMNS, fitted.alias("fitted_margin_pct")
    )


def _sample_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), *_SCATTER_COLUMNS), 1)


def _find_cutoff_buckets(slices: Slices, size: int, seed: int) -> dict[int, int]:
    """Find the highest hash bucket needed to fill each selection's sample. There are fewer than 200 buckets."""
    bucket_key = sample_bucket_key(seed)
    counts_df = (
        slices.spread(slices.partials(bucket_key, {"lines": F.count("*")}))
        .groupBy("selection_id", *bucket_key)
        .sum("lines")
    )
    cutoff_buckets = {selection.selection_id: 0 for selection in slices.selections}
    cumulative_counts = Counter()
    for selection_id, bucket, count in sorted(counts_df.collect()):
        if cumulative_counts[selection_id] < size:
            cumulative_counts[selection_id] += count
            cutoff_buckets[selection_id] = bucket
    return cutoff_buckets


def _generate_trend_points(fits_df: DataFrame, points: int) -> DataFrame:
    x_min, x_max = col("x_min"), col("x_max")
    points_df = fits_df.filter(x_min < x_max).withColumn(
        "point_no", explode(sequence(lit(0), lit(points - 1)))
    )
    x = x_min + (x_max - x_min) * col("point_no") / max(points - 1, 1)
    fitted = col("intercept") + col("slope") * x
    return points_df.select(
        "selection_id", "point_no", x.alias(_X), fitted.alias("fitted_margin_pct")
    )


def _x_where_y_not_null() -> Column:
    return when(isnotnull(_Y), col(_X))


def _fit_regressions(slices: Slices) -> DataFrame:
    """Fit each slice by pooling per-mask central moments, which avoids the catastrophic cancellation of raw sums."""
    n = col("n")
    slice_window = Window.partitionBy("selection_id")
    pooled_means = {
        f"{axis}_centre": ratio(
            F.sum(n * col(f"{axis}_mean")).over(slice_window),
            F.sum(n).over(slice_window),
        )
        for axis in "xy"
    }
    dx = col("x_mean") - col("x_centre")
    dy = col("y_mean") - col("y_centre")
    slope = ratio(
        F.sum(n * (col("covariance") + dx * dy)), F.sum(n * (col("variance") + dx * dx))
    )
    slope = when(F.min("x_min") < F.max("x_max"), slope)
    return (
        slices.spread(slices.partials({}, moment_aggregates()))
        .withColumns(pooled_means)
        .groupBy("selection_id")
        .agg(
            F.sum(n).alias("points"),
            slope.alias("slope"),
            (F.max("y_centre") - slope * F.max("x_centre")).alias("intercept"),
            F.min("x_min").alias("x_min"),
            F.max("x_max").alias("x_max"),
        )
    )
