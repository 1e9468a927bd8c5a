"""Models of the effect of discounts on margin: robust regression, expected margin and loss probability.

At a fixed cost, margin is linear in ``markup``, 1 / (1 - discount), with a slope that depends on the sub-category.
The expected margin and loss models therefore regress on markup within each sub-category. Order lines with the
same sub-category and discount have identical features, so the models are fitted to weighted aggregates, and the
lines are read once for training and once for scoring. The number of sub-categories is unbounded, so their
coefficients are stored in a table and joined.
"""

from collections.abc import Callable
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, exp, lit, rint

from tillworks.functions.numbers import ratio, round_for_comparison
from tillworks.operators.huber import fit_huber_line, huber_loss
from tillworks.operators.joins import lookup_join
from tillworks.plans.learning import line_fits
from tillworks.sources.workspace import checkpoint

HUBER_DELTA = 10.0

# Weight, in order lines, of the pooled data added to each sub-category's fit. Stabilises sparse sub-categories.
SHRINKAGE_WEIGHT = 3.0
PREDICTION_DECIMALS = 6


def robust_margin_fit(fact: DataFrame, delta: float = HUBER_DELTA) -> DataFrame:
    """Fit a Huber regression of margin on discount, robust to mistyped amounts, and report its mean loss."""
    points = (
        fact.select(col("discount_pct").alias("x"), col("margin_pct").alias("y"))
        .dropna()
        .persist()
    )
    try:
        coefficients = fit_huber_line(points, delta)
    finally:
        points.unpersist()
    slope, intercept = (
        lit(value).cast("double") for value in coefficients or (None, None)
    )
    return points.agg(
        count("*").alias("points"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        avg(huber_loss(col("y") - slope * col("x") - intercept, delta)).alias(
            "mean_loss"
        ),
    )


def expected_margins(fact: DataFrame, scored_from: date) -> DataFrame:
    """Compare actual and predicted margin for each valid line from ``scored_from`` on, training on earlier lines."""
    scored = _with_prediction(
        *_train_test_split(fact, scored_from),
        col("margin_pct"),
        line_fits.least_squares,
        lambda x: x,
    )
    residual = (col("margin_pct") - col("prediction")).alias("residual")
    return scored.select(
        "row_id",
        "margin_pct",
        col("prediction").alias("predicted_margin_pct"),
        residual,
    )


def loss_risks(fact: DataFrame, scored_from: date) -> DataFrame:
    """Predict the loss probability for each valid line from ``scored_from`` on, training on earlier lines."""
    label = _is_loss().cast("double")
    scored = _with_prediction(
        *_train_test_split(fact, scored_from),
        label,
        line_fits.logistic,
        lambda x: 1 / (1 + exp(-x)),
    )
    return scored.select(
        "row_id",
        _is_loss().alias("is_loss"),
        col("prediction").alias("loss_probability"),
    )


def _with_prediction(
    train_df: DataFrame,
    test_df: DataFrame,
    label: Column,
    fit: Callable,
    inverse_link: Callable[[Column], Column],
) -> DataFrame:
    """Fit a regression for ``label`` per sub-category on ``train_df``, and add ``prediction`` to ``test_df``.

    A valid discount has four decimals and is at most 0.8, so there are at most 8,001 aggregated points, whether per
    sub-category or pooled. Unseen sub-categories use the pooled model. Without training data the prediction is null.
    """
    group_keys = [_subcategory_key().alias("range"), _markup().alias("x")]
    aggregates = checkpoint(
        train_df.groupBy(*group_keys).agg(
            round_for_comparison(avg(label)).alias("y"), count("*").alias("weight")
        )
    )
    min_y, max_y = aggregates.agg(F.min("y"), F.max("y")).first()
    if min_y == max_y:
        return test_df.withColumn("prediction", _round_prediction(lit(min_y)))

    weighted_mean = round_for_comparison(
        ratio(F.sum(col("weight") * col("y")), F.sum("weight"))
    )
    pooled_points = np.array(
        sorted(aggregates.groupBy("x").agg(weighted_mean, F.sum("weight")).collect())
    ).T
    prior_points = pooled_points * [
        [1],
        [1],
        [SHRINKAGE_WEIGHT / pooled_points[2].sum()],
    ]

    def fit_subcategory(group: pa.Table) -> pa.Table:
        points = np.array(group.sort_by("x").select(["x", "y", "weight"]).columns)
        intercept, slope = fit(*np.hstack([points, prior_points]))
        return pa.table(
            {"range": group["range"][:1], "intercept": [intercept], "slope": [slope]}
        )

    coefficients = checkpoint(
        aggregates.groupBy("range").applyInArrow(
            fit_subcategory, "range string, intercept double, slope double"
        )
    )
    with_join_key = test_df.withColumn("range", _subcategory_key())
    joined = lookup_join(
        with_join_key,
        coefficients,
        "range",
        spread_by="row_id",
        how="left",
        stored=True,
    )
    with_coefficients = joined.fillna(
        dict(zip(("intercept", "slope"), fit(*pooled_points)))
    )
    return with_coefficients.withColumn(
        "prediction",
        _round_prediction(inverse_link(col("intercept") + col("slope") * _markup())),
    )


def _is_loss() -> Column:
    return col("profit") < 0


def _round_prediction(value: Column) -> Column:
    """Round a prediction to mask floating-point differences caused by summation order during training."""
    return (
        rint(value.cast("double") * 10**PREDICTION_DECIMALS) / 10**PREDICTION_DECIMALS
    )


def _train_test_split(fact: DataFrame, split_date: date) -> tuple[DataFrame, DataFrame]:
    """Split complete, non-anomalous lines into those ordered before ``split_date`` and those on or after it."""
    valid_lines = fact.filter(~col("is_anomaly")).dropna(
        subset=["sales", "profit", "discount"]
    )
    return valid_lines.filter(f"order_date < DATE '{split_date}'"), valid_lines.filter(
        f"order_date >= DATE '{split_date}'"
    )


def _subcategory_key() -> Column:
    return concat_ws(" / ", "category", "sub_category")


def _markup() -> Column:
    return ratio(lit(1), 1 - col("discount"))
