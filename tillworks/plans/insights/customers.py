"""Customer cohorts and history.

The data is skewed: a marketplace customer can account for a third of all lines, so no step shuffles all of a
customer's lines into one partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, months_between, row_number, struct

from tillworks.functions.dates import month_label, month_start
from tillworks.functions.measures import distinct_count, money_total
from tillworks.functions.numbers import ratio
from tillworks.operators.joins import lookup_join
from tillworks.sources.workspace import checkpoint


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Return monthly retention, orders and revenue for customer cohorts defined by first order month."""
    lines = fact.dropna(subset=["customer_id", "order_date"]).withColumn(
        "month", month_start()
    )
    orders = checkpoint(
        lines.groupBy("customer_id", "month", "order_id").agg(
            F.sum("revenue").alias("revenue")
        )
    )
    cohorts = orders.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    activity = (
        lookup_join(orders, cohorts, "customer_id", spread_by="order_id")
        .groupBy("cohort", "month")
        .agg(
            distinct_count("customer_id").alias("active_customers"),
            distinct_count("order_id").alias("orders"),
            money_total("revenue").alias("revenue"),
        )
    )
    # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return activity.select(
        month_label("cohort").alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        ratio(col("active_customers"), cohort_size).alias("retention"),
        "orders",
        "revenue",
    )


def customer_history(fact: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension (SCD) that tracks each customer's name and segment.

    The line with the highest ``row_id`` on each day determines the customer's attributes. Lines are aggregated by
    day first, so each window partition holds at most one row per calendar day.
    """
    lines = fact.dropna(
        subset=["customer_id", "customer_name", "segment", "order_date"]
    )
    daily_attributes = lines.groupBy(
        "customer_id", col("order_date").alias("valid_from")
    ).agg(
        F.max(struct("row_id", "customer_name", "segment"))
        .dropFields("row_id")
        .alias("description")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    changes = daily_attributes.withColumn(
        "before", lag("description").over(customer_window)
    )
    changes = changes.filter(~col("description").eqNullSafe(col("before")))
    valid_to = lead("valid_from").over(customer_window)
    return changes.select(
        "customer_id",
        row_number().over(customer_window).alias("version"),
        "description.*",
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
