"""Fact table aggregations by order, discount level and ship mode."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    percentile,
    when,
)

from tillworks.functions.measures import money_total, total
from tillworks.functions.numbers import percent, ratio
from tillworks.operators.partitions import aggregate_high_cardinality

SHIPPING_QUANTILES = {"median_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def order_totals(fact: DataFrame) -> DataFrame:
    """Return one row per order with its dates, totals, margin and a flag for any anomalous line."""
    return aggregate_high_cardinality(
        fact.dropna(subset="order_id"), "order_id", _aggregate_by_order
    )


def _aggregate_by_order(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.max("ship_date").alias("last_ship_date"),
        count("*").alias("line_count"),
        # The filtered distinct count used by the reports would double the rows and add a shuffle.
        count_distinct("product_id").alias("products"),
        total("quantity").alias("units"),
        money_total("revenue").alias("revenue"),
        money_total("profit").alias("profit"),
        percent(total("profit"), total("revenue")).alias("margin_pct"),
        bool_or("is_anomaly").alias("has_anomaly"),
    )


def discount_margin_profile(fact: DataFrame) -> DataFrame:
    """Compute each sub-category's margin per discount level and its lowest loss-making discount.

    Anomalies and lines with missing amounts are excluded because they do not reflect pricing.
    """
    subcategory_keys = ["category", "sub_category"]
    valid_lines = fact.filter(~col("is_anomaly")).dropna(
        subset=[*subcategory_keys, "sales", "profit", "discount"]
    )
    discount_stats = valid_lines.groupBy(*subcategory_keys, "discount").agg(
        count("*").alias("line_count"),
        money_total("revenue").alias("revenue"),
        money_total("profit").alias("profit"),
        percent(total("profit"), total("revenue")).alias("margin_pct"),
        ratio(count_if(col("profit") < 0), count("*")).alias("loss_share"),
    )
    loss_discount = when(col("profit") < 0, col("discount"))
    return discount_stats.withColumn(
        "first_loss_discount",
        F.min(loss_discount).over(Window.partitionBy(*subcategory_keys)),
    )


def shipping_times(fact: DataFrame) -> DataFrame:
    """Compute exact quantiles of days to ship by ship mode and region to expose long-tail delays.

    Lines shipped before their order date contribute only to ``misdated_lines``. Quantiles are computed from a
    histogram of ``ship_days``, which stays small regardless of the input row count.
    """
    keys = ["ship_mode", "region"]
    histogram = (
        fact.dropna(subset=[*keys, "ship_days"]).groupBy(*keys, "ship_days").count()
    )
    line_count = col("count")
    valid_days = when(col("ship_days") >= 0, col("ship_days"))
    return histogram.groupBy(*keys).agg(
        total(when(valid_days.isNotNull(), line_count)).alias("shipped_lines"),
        total(when(valid_days.isNull(), line_count)).alias("misdated_lines"),
        *(
            percentile(valid_days, q, frequency=line_count).alias(name)
            for name, q in SHIPPING_QUANTILES.items()
        ),
        F.max(valid_days).alias("max_days"),
    )
