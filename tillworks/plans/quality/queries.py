"""Queries that run the data quality checks on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.rules import RULES
from tillworks.functions.text import strip_text
from tillworks.plans.batch.fact import enrich
from tillworks.plans.quality import exports, prices, validation
from tillworks.sources.tables import order_lines, read_table


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with null, duplicate and per-rule violation counts, plus flagged and clean totals."""
    return validation.validation_summary(strip_text(order_lines(spark, data_dir)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or blank values in each column that has any."""
    return validation.null_profile(strip_text(order_lines(spark, data_dir)))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order-product pairs that occur on more than one line."""
    return validation.duplicate_lines(strip_text(order_lines(spark, data_dir)))


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule violation flags for each line."""
    return validation.flag_anomalies(order_lines(spark, data_dir)).select(
        "row_id", *RULES, "is_anomaly"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and severity of each check on the enriched lines."""
    return validation.quality_report(enrich(order_lines(spark, data_dir)))


def quality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded, flagged and clean row counts for the quality report header."""
    return validation.quality_totals(order_lines(spark, data_dir))


def flagged_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten anomalous lines."""
    return validation.flagged_sample(strip_text(order_lines(spark, data_dir)))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that pass all rules but are priced far from their product's modal list price."""
    return prices.price_outliers(enrich(order_lines(spark, data_dir)))


def resent_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived export duplicates a file with a different name."""
    return exports.detect_duplicate_exports(
        read_table(spark, data_dir, "order_csv_records")
    )
