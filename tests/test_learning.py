"""Tests for the ML models: holdout accuracy, data leakage, determinism and degenerate input."""

from datetime import date

import numpy as np
import pytest

from tests.awkward_data import edge_case_tables
from tests.support import QUERIES, assert_same_rows, make_fact_df, line, run_sql, values
from tillworks.operators import kmeans
from tillworks.plans.batch.fact import enrich
from tillworks.plans.expected_sql import FACT_CTES
from tillworks.plans.learning.clusters import RFM_FEATURES, customer_clusters
from tillworks.plans.learning.forecast import forecast_revenue
from tillworks.plans.learning.margins import (
    expected_margins,
    loss_risks,
    robust_margin_fit,
)
from tillworks.sources.tables import order_lines

NEW_YEAR = date(2024, 1, 1)


def run_fact_sql(sql, data_dir):
    return run_sql(f"WITH {FACT_CTES} {sql}", data_dir)


def earlier(row_id, **overrides):
    return line(row_id, order_date="2023-06-01", **overrides)


@pytest.fixture(scope="module")
def sound_lines(data_root):
    sql = """SELECT row_id, order_year, discount_pct, margin_pct, profit < 0 AS is_loss FROM fact
             WHERE NOT is_anomaly AND COLUMNS(['sales', 'profit', 'discount', 'order_date']) IS NOT NULL ORDER BY 1"""
    lines = run_fact_sql(sql, data_root / "sf0.1").to_pandas()
    return lines[lines.order_year < 2024], lines[lines.order_year >= 2024]


def test_margin_model_beats_discount_only_linear_baseline(
    spark, data_root, sound_lines
):
    training, holdout = sound_lines
    scored = (
        QUERIES["margin_model"](spark, data_root / "sf0.1")
        .orderBy("row_id")
        .toArrow()
        .to_pandas()
    )
    baseline = np.polyval(
        np.polyfit(training.discount_pct, training.margin_pct, 1), holdout.discount_pct
    )
    assert list(scored.row_id) == list(holdout.row_id)
    np.testing.assert_allclose(
        scored.predicted_margin_pct + scored.residual, holdout.margin_pct, atol=1e-9
    )
    assert np.linalg.norm(scored.residual) < 0.9 * np.linalg.norm(
        holdout.margin_pct - baseline
    )


def test_loss_risk_model_beats_base_rate(spark, data_root, sound_lines):
    training, holdout = sound_lines
    scored = (
        QUERIES["loss_risk_model"](spark, data_root / "sf0.1")
        .orderBy("row_id")
        .toArrow()
        .to_pandas()
    )
    assert list(scored.is_loss) == list(holdout.is_loss)
    assert scored.loss_probability.between(0, 1).all()
    brier_scores = [
        ((p - scored.is_loss) ** 2).mean()
        for p in (scored.loss_probability, training.is_loss.mean())
    ]
    assert brier_scores[0] < 0.3 * brier_scores[1]


@pytest.mark.parametrize(
    "model, output",
    [(expected_margins, "predicted_margin_pct"), (loss_risks, "loss_probability")],
)
def test_predictions_are_independent_of_holdout_labels_and_partitioning(
    spark, model, output
):
    lines = [
        *edge_case_tables()["order_lines"],
        line(999, category="Unseen", sub_category=None, discount="0.37"),
    ]
    modified_lines = [
        {**row, "profit": row["profit"] - 1000} if row["row_id"] == 999 else row
        for row in reversed(lines)
    ]
    predictions = values(model(make_fact_df(spark, lines), NEW_YEAR), output)
    assert len(predictions) > 5 and np.isfinite(predictions).all()
    assert (
        values(
            model(make_fact_df(spark, modified_lines).repartition(3), NEW_YEAR), output
        )
        == predictions
    )


@pytest.mark.parametrize(
    "training, margin, risk",
    [
        ([], None, None),
        ([earlier(1)], 20, 0),
        ([earlier(1, profit=-10), earlier(2, profit=-10, discount=0.5)], -10, 1),
        ([earlier(1, profit=-10), earlier(2, profit=30)], 10, 0.5),
        (
            [earlier(1, profit=-10, category="A"), earlier(2, profit=30, category="B")],
            10,
            0.5,
        ),
        ([earlier(1), earlier(2, profit=-60, discount=0.5)], 20, 0),
    ],
)
def test_models_handle_empty_and_tiny_training_sets(spark, training, margin, risk):
    fact_df = make_fact_df(spark, [*training, line(9)])
    assert expected_margins(
        fact_df, NEW_YEAR
    ).first().predicted_margin_pct == pytest.approx(margin, abs=0.01)
    assert loss_risks(fact_df, NEW_YEAR).first().loss_probability == pytest.approx(
        risk, abs=0.01
    )


@pytest.mark.parametrize(
    "model, expected", [(expected_margins, (-40, 20)), (loss_risks, (1, 0))]
)
def test_models_fit_high_cardinality_sub_categories(spark, model, expected):
    sub_categories = [(f"range {i:04}", 20 if i % 2 else -40) for i in range(1_100)]
    training = [
        earlier(0, sub_category=name, profit=profit) for name, profit in sub_categories
    ] * 20
    holdout = [line(i, sub_category=name) for i, (name, _) in enumerate(sub_categories)]
    predictions = [
        row[2]
        for row in values(model(make_fact_df(spark, training + holdout), NEW_YEAR))
    ]
    assert predictions == predictions[:2] * 550
    assert predictions[:2] == pytest.approx(
        expected, abs=0.07 * abs(expected[0] - expected[1])
    )


@pytest.mark.parametrize("data", ["sf0.1", "awkward"])
def test_robust_fit_reports_huber_loss_at_stationary_point(spark, tables, data):
    sql = "SELECT discount_pct, margin_pct FROM fact WHERE discount_pct IS NOT NULL AND margin_pct IS NOT NULL"
    x, y = (column.to_numpy() for column in run_fact_sql(sql, tables[data]).columns)
    fit = QUERIES["robust_discount_fit"](spark, tables[data]).first()
    residual = y - fit.slope * x - fit.intercept
    clipped = residual.clip(-10, 10)
    assert (fit.points, fit.mean_loss) == (
        len(x),
        pytest.approx((clipped * (residual - clipped / 2)).mean()),
    )
    assert abs(clipped.mean()) < 1e-3 and abs((clipped * x).mean() / x.std()) < 1e-3


def test_robust_fit_is_null_for_constant_discount(spark):
    assert tuple(
        robust_margin_fit(make_fact_df(spark, [line(1), line(2, profit=1)])).first()
    ) == (2, None, None, None)


def test_forecast_beats_seasonal_naive_baseline(spark, data_root):
    sql = (
        "SELECT region, order_month, sum(sales)::DOUBLE AS sold FROM fact GROUP BY ALL"
    )
    monthly_totals = run_fact_sql(sql, data_root / "sf0.1").to_pylist()
    revenue = {
        (row["region"], row["order_month"]): row["sold"] or 0 for row in monthly_totals
    }
    rows = QUERIES["revenue_forecast"](spark, data_root / "sf0.1").collect()
    assert len(rows) == 6 * len(
        {region for region, month in revenue if region and month and month >= "2021"}
    )
    backtest = [row for row in rows if row.kind == "backtest"]
    actual = np.array([revenue.get(row[:2], 0) for row in backtest])
    last_year = [
        revenue.get((row.region, row.order_month.replace("2024", "2023")), 0)
        for row in backtest
    ]
    assert [row.actual_revenue for row in backtest] == pytest.approx(actual)
    assert (
        abs(actual - [row.predicted_revenue for row in backtest]).sum()
        < 0.8 * abs(actual - last_year).sum()
    )


def test_forecast_covers_all_regions_in_edge_case_data(spark, tables):
    sql = """SELECT region, coalesce(sum(sales) FILTER (order_month = '2024-12'), 0)::DOUBLE AS actual_revenue
             FROM fact WHERE region IS NOT NULL AND order_year BETWEEN 2021 AND 2024 GROUP BY 1"""
    forecast_df = QUERIES["revenue_forecast"](spark, tables["awkward"])
    expected = run_fact_sql(sql, tables["awkward"])
    assert_same_rows(
        forecast_df.where("order_month = '2024-12'").select("region", "actual_revenue"),
        expected,
    )
    assert (
        np.isfinite(values(forecast_df, "predicted_revenue")).sum()
        == 6 * expected.num_rows
    )


@pytest.mark.parametrize("growth", [1.2, 8])
def test_forecast_extrapolates_noiseless_series_without_backtest_leakage(spark, growth):
    actuals = [
        round(1000 * growth ** (month / 12) * (1 + month % 12 / 4), 4)
        for month in range(39)
    ]

    def predict(series):
        lines = [
            line(m, order_date=date(2022 + m // 12, m % 12 + 1, 9), sales=sales)
            for m, sales in enumerate(series)
        ]
        forecast_df = forecast_revenue(make_fact_df(spark, lines), 2022, 2024).drop(
            "region"
        )
        assert values(forecast_df, "order_month", "kind")[2:4] == [
            ("2024-12", "backtest"),
            ("2025-01", "forecast"),
        ]
        return values(forecast_df, "predicted_revenue")

    assert predict(actuals[:36]) == pytest.approx(actuals[33:], abs=0.01)
    assert predict([*actuals[:33], -5, 0, 1e9])[:3] == pytest.approx(
        actuals[33:36], abs=0.01
    )
    assert predict([None]) == [0] * 6
    assert np.isfinite(predict([-3, 0, 3] * 11)).all()


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "sf0.1", "awkward"])
def test_clusters_are_compact_converged_and_deterministic(spark, tables, data):
    clustered_df = QUERIES["customer_clusters"](spark, tables[data])
    sql = """SELECT customer_id, max(max(order_date)) OVER () - max(order_date) AS recency_days,
                    count(DISTINCT order_id) AS orders, sum(sales)::DOUBLE AS revenue
             FROM fact WHERE sales > 0 AND COLUMNS(['customer_id', 'order_id', 'order_date']) IS NOT NULL GROUP BY 1"""
    assert_same_rows(clustered_df.drop("cluster"), run_fact_sql(sql, tables[data]))
    assert_same_rows(
        clustered_df,
        customer_clusters(enrich(order_lines(spark, tables[data]).repartition(5))),
    )

    customers = clustered_df.toArrow().to_pandas()
    log_features = np.log1p(customers[list(RFM_FEATURES)])
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = features.groupby(customers.cluster).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == customers.cluster).mean() > 0.98
    assert (
        squared_distances[customers.index, customers.cluster].sum()
        < 0.45 * features.size
    )


@pytest.mark.parametrize(
    "sales, groups", [([], 0), ([5], 1), ([5, 5, 5], 1), ([5, 5, 900], 2)]
)
def test_customers_with_identical_features_share_a_cluster(spark, sales, groups):
    lines = [
        line(i, customer_id=f"C{i}", sales=amount) for i, amount in enumerate(sales)
    ]
    clusters = values(customer_clusters(make_fact_df(spark, lines)), "cluster")
    assert (len(clusters), len(set(clusters))) == (len(sales), groups)


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_STEPS", 1)
    monkeypatch.setattr(kmeans, "STARTS", 1)
    with pytest.raises(ArithmeticError, match="still move"):
        kmeans.fit_centres(spark.range(400).selectExpr("id / 100 - 2 AS x"), ["x"], 4)
