"""Intermediate models. As in SQL, null keys form their own groups and a sum with no non-null values is null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, when, year

from tillworks.functions.dates import month_start, quarter_label
from tillworks.functions.measures import HIGH_MARGIN, MEDIUM_MARGIN, distinct_count
from tillworks.functions.numbers import (
    rounded_percent,
    rounded_ratio,
    decimals_to_doubles,
)
from tillworks.operators.periods import previous_period


def model_tier(profit: Column, margin_pct: Column) -> Column:
    """Return the SQL models' profit tier. Unlike in the fact table, a margin of 20 is Medium and null is High."""
    return (
        when(profit < 0, "Loss")
        .when(margin_pct < MEDIUM_MARGIN, "Low")
        .when(margin_pct <= HIGH_MARGIN, "Medium")
        .otherwise("High")
    )


def summary_aggregates() -> list[Column]:
    """Return the aggregates shared by all summary models: total revenue, total profit and margin percentage."""
    revenue = F.sum("revenue")
    profit = F.sum("profit")
    margin = rounded_percent(profit, revenue)
    return [
        revenue.alias("total_revenue"),
        profit.alias("total_profit"),
        margin.alias("margin_pct"),
    ]


def revenue_growth(previous_col: str) -> Column:
    """Return the percentage growth of ``total_revenue`` over ``previous_col``, rounded to two decimals."""
    return rounded_percent(col("total_revenue") - col(previous_col), col(previous_col))


def int_sales_enriched(staged: DataFrame) -> DataFrame:
    """Enrich staged lines with revenue, cost, margin, unit price, calendar columns and profit tier."""
    sales, profit = col("sales"), col("profit")
    enriched = staged.withColumns(
        {
            "revenue": sales,
            "cost": sales - profit,
            "margin_pct": rounded_percent(profit, sales),
            "unit_price": rounded_ratio(sales, col("quantity").cast("bigint"), 2),
            "order_month": month_start(),
            "order_quarter": quarter_label("order_date"),
            "order_year": year("order_date"),
        }
    )
    return enriched.withColumn("profit_tier", model_tier(profit, col("margin_pct")))


def int_monthly_summary(enriched: DataFrame) -> DataFrame:
    """Compute monthly totals and revenue growth relative to the previous month with data."""
    monthly_totals = enriched.groupBy("order_month").agg(
        distinct_count("order_id").alias("total_orders"),
        distinct_count("customer_id").alias("unique_customers"),
        *summary_aggregates(),
        F.sum("quantity").alias("total_units"),
    )
    with_prior_month = monthly_totals.withColumn(
        "prior_month_revenue", previous_period("total_revenue", "order_month")
    )
    summary = with_prior_month.withColumn(
        "mom_growth_pct", revenue_growth("prior_month_revenue")
    )
    return decimals_to_doubles(summary).orderBy(asc_nulls_last("order_month"))
