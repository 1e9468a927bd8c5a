"""Reconciliation of the batch reports and SQL models. Both are computed on the same row, so no join is needed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tillworks.functions.dates import month_label, month_start
from tillworks.functions.measures import money_total, total
from tillworks.functions.numbers import rounded_percent, decimals_to_doubles
from tillworks.functions.text import strip_column
from tillworks.plans.batch.fact import profit_tier
from tillworks.plans.models.intermediate import model_tier
from tillworks.plans.models.staging import round_to_cents, is_complete


def monthly_reconciliation(lines: DataFrame) -> DataFrame:
    """Reconcile monthly revenue between the fact table and the SQL models.

    The models drop incomplete lines, round each line to cents and count whitespace-padded order ids as distinct orders:
    ``fact_revenue - dropped_revenue + rounding_difference = model_revenue``.
    """
    is_staged = is_complete()
    total_sales = total("sales")
    staged_sales = total(when(is_staged, col("sales")))
    rounded_sales = total(when(is_staged, round_to_cents("sales")))
    monthly_totals = lines.groupBy(month_start().alias("order_month")).agg(
        count("*").alias("fact_lines"),
        count_if(is_staged).alias("model_lines"),
        total_sales.alias("fact_revenue"),
        rounded_sales.alias("model_revenue"),
        (total_sales - staged_sales).alias("dropped_revenue"),
        (rounded_sales - staged_sales).alias("rounding_difference"),
        count_distinct(strip_column("order_id")).alias("fact_orders"),
        count_distinct(when(is_staged, col("order_id"))).alias("model_orders"),
    )
    return decimals_to_doubles(monthly_totals).withColumn(
        "order_month", month_label("order_month")
    )


def tier_comparison(lines: DataFrame) -> DataFrame:
    """Return the line count and revenue for each combination of fact and model profit tier."""
    profit = round_to_cents("profit")
    with_margin = lines.withColumn(
        "model_margin", rounded_percent(profit, round_to_cents("sales"))
    )
    tier = model_tier(profit, col("model_margin"))
    return with_margin.groupBy(
        coalesce(profit_tier(), lit("Unknown")).alias("fact_tier"),
        when(is_complete(), tier).otherwise("Dropped").alias("model_tier"),
    ).agg(count("*").alias("line_count"), money_total("sales").alias("revenue"))
