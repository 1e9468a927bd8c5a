"""Approximate queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.batch.fact import enrich
from tillworks.plans.estimates import sketches
from tillworks.sources.tables import order_lines
from tillworks.sources.workspace import new_staging_path


def approx_high_value_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate high-value sales threshold, with the line count and revenue above it."""
    return sketches.high_value_estimate(order_lines(spark, data_dir))


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write sketches per region and month, then roll them up into approximate distinct counts."""
    fact = enrich(order_lines(spark, data_dir))
    return sketches.distinct_rollup(
        sketches.write_distinct_sketches(
            fact, folder or new_staging_path(spark, "sketches")
        )
    )


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of line margin by sub-category."""
    return sketches.margin_quantiles(enrich(order_lines(spark, data_dir)))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently ordered products with their line counts."""
    return sketches.frequent_products(enrich(order_lines(spark, data_dir)))
