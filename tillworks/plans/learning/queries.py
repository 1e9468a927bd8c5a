"""Entry points that train and apply the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.batch.fact import enrich
from tillworks.plans.learning import clusters, forecast, margins
from tillworks.sources.tables import order_lines

FIRST_YEAR = 2021
LATEST_YEAR = 2024


def robust_discount_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust regression of margin on discount so that mistyped amounts and extreme losses do not dominate."""
    return margins.robust_margin_fit(enrich(order_lines(spark, data_dir)))


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LATEST_YEAR,
) -> DataFrame:
    """Forecast monthly revenue per region for the next quarter, and backtest on the last observed quarter."""
    return forecast.forecast_revenue(
        enrich(order_lines(spark, data_dir)), first_year, last_year
    )


def margin_model(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Score order lines from ``year`` on with a margin model trained on prior years."""
    return margins.expected_margins(
        enrich(order_lines(spark, data_dir)), date(year, 1, 1)
    )


def loss_risk_model(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Predict the loss probability of order lines from ``year`` on with a model trained on prior years."""
    return margins.loss_risks(enrich(order_lines(spark, data_dir)), date(year, 1, 1))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to four clusters by recency, order count and revenue."""
    return clusters.customer_clusters(enrich(order_lines(spark, data_dir)))
