"""Shared sales measures. Monetary amounts are summed as decimals, so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillworks.functions.numbers import percent, ratio, rounded_ratio

# Margin thresholds, in percent, between the Low, Medium and High profit tiers.
MEDIUM_MARGIN = 10
HIGH_MARGIN = 20


def total(column: Column | str) -> Column:
    """Return the exact sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def money_total(column: Column | str) -> Column:
    """Return :func:`total` cast to double for reporting."""
    return total(column).cast("double")


def distinct_count(col_name: str) -> Column:
    """Return the exact distinct count of a column, for use alongside other aggregates.

    The filter does not change the result, but lets Spark partially aggregate the other measures per group before the
    shuffle. Without it they are shuffled once per distinct value, which is five times the bytes for a monthly report.
    """
    return expr(f"count(DISTINCT {col_name}) FILTER (WHERE {col_name} IS NOT NULL)")


def line_margin() -> Column:
    """Return an order line's profit as a percentage of sales, or 0 if sales is zero."""
    sales = col("sales")
    return when(sales == 0, 0.0).otherwise(percent(col("profit"), sales))


def unit_price() -> Column:
    """Return an order line's sales per unit, or 0 if quantity is zero."""
    quantity = col("quantity")
    return when(quantity == 0, 0.0).otherwise(ratio(col("sales"), quantity))


def discount_pct() -> Column:
    """Return an order line's discount as a percentage."""
    return (col("discount") * 100).cast("double")


def headline_margin(profit: Column, revenue: Column) -> Column:
    """Return total profit as a percentage of total revenue, or 0 if revenue is zero or null."""
    return coalesce(percent(profit, revenue), lit(0.0))


def repeat_rate(repeat_customers: Column, total_customers: Column) -> Column:
    """Return the fraction of repeat customers rounded to four decimal places, or 0 if there are no customers."""
    return coalesce(
        rounded_ratio(repeat_customers, total_customers, 4, half_even=True), lit(0.0)
    )
