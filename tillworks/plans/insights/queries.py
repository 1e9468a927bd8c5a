"""Entry points that run the analytical queries on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.batch.fact import enrich
from tillworks.plans.insights import (
    backlog,
    baskets,
    customers,
    growth,
    orders,
    products,
    reconciliation,
)
from tillworks.sources.tables import order_lines


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its totals and anomaly status."""
    return orders.order_totals(enrich(order_lines(spark, data_dir)))


def discount_margin_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-category's margin per discount level and its lowest loss-making discount."""
    return orders.discount_margin_profile(enrich(order_lines(spark, data_dir)))


def shipping_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail percentiles of shipping time by ship mode and region."""
    return orders.shipping_times(enrich(order_lines(spark, data_dir)))


def shipping_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backlog of unshipped lines, orders and revenue by region and ship mode."""
    return backlog.shipping_backlog(enrich(order_lines(spark, data_dir)))


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = baskets.MIN_BASKETS
) -> DataFrame:
    """Return pairs of products that are ordered together, with support, confidence and lift."""
    return baskets.products_bought_together(
        enrich(order_lines(spark, data_dir)), min_baskets
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly growth into new product, lost product, volume and price effects."""
    return growth.revenue_bridge(enrich(order_lines(spark, data_dir)))


def customer_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new, retained, reactivated and churned customers per year, with their revenue impact."""
    return growth.customer_movement(enrich(order_lines(spark, data_dir)))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for cohorts defined by first-order month."""
    return customers.customer_cohorts(enrich(order_lines(spark, data_dir)))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective-dated history of each customer's name and segment."""
    return customers.customer_history(enrich(order_lines(spark, data_dir)))


def product_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with their cumulative revenue share."""
    return products.product_concentration(enrich(order_lines(spark, data_dir)))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product ids that are transitively linked by shared names."""
    return products.product_identity_groups(enrich(order_lines(spark, data_dir)))


def path_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly totals between the batch reports and the SQL models."""
    return reconciliation.monthly_reconciliation(order_lines(spark, data_dir))


def profit_tier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare profit tiers between the fact table and the SQL models."""
    return reconciliation.tier_comparison(order_lines(spark, data_dir))
