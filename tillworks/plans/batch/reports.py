"""The four published reports. Each takes the fact table or its ``Totals`` and excludes rows with a null grouping key.

"Margin" here is the unweighted mean of order line margins. It can differ even in sign from the marts' margin,
which divides total profit by total revenue.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillworks.functions.dates import month_label
from tillworks.functions.measures import repeat_rate
from tillworks.functions.numbers import percent_change, ratio, decimals_to_doubles
from tillworks.operators.periods import previous_period
from tillworks.operators.ranking import with_rank_stats
from tillworks.plans.batch.totals import PRODUCT_KEYS, SEGMENT_YEAR_KEYS, Totals
from tillworks.sources.published import publish


def _totals(*metrics: str) -> list[Column]:
    return [col(metric).alias(f"total_{metric}") for metric in metrics]


def _mean_margin() -> Column:
    return ratio(col("margin_sum"), col("margins")).alias("avg_margin_pct")


def _revenue_growth(period_col: str, *partition_cols: str) -> Column:
    return percent_change(
        col("total_revenue"),
        previous_period("total_revenue", period_col, partition_cols),
    )


def monthly_trend(fact: DataFrame | Totals) -> DataFrame:
    """Return monthly totals, with revenue growth over the previous month that has data."""
    metrics = *_totals("revenue", "profit", "orders", "units"), _mean_margin()
    monthly_df = (
        Totals.of(fact)
        .by("month")
        .select(month_label("month").alias("order_month"), *metrics)
    )
    report_df = monthly_df.withColumn(
        "mom_revenue_growth_pct", _revenue_growth("order_month")
    )
    return decimals_to_doubles(report_df).orderBy("order_month")


def regional_performance(fact: DataFrame | Totals) -> DataFrame:
    """Return yearly totals per region, with revenue growth over the region's previous year that has data."""
    metrics = (
        *_totals("revenue", "profit"),
        _mean_margin(),
        *_totals("orders", "customers"),
    )
    yearly_df = Totals.of(fact).by("region", "year").select("region", "year", *metrics)
    report_df = yearly_df.withColumn(
        "yoy_growth_pct", _revenue_growth("year", "region")
    )
    return decimals_to_doubles(report_df).orderBy("region", "year")


def product_performance(fact: DataFrame | Totals) -> DataFrame:
    """Return totals per product name, ranked by revenue within each category."""
    metrics = (
        *_totals("revenue", "profit"),
        _mean_margin(),
        *_totals("units"),
        col("orders").alias("order_count"),
    )
    products_df = (
        Totals.of(fact)
        .by_product()
        .dropna(subset=PRODUCT_KEYS)
        .select(*PRODUCT_KEYS, *metrics)
    )
    ranked_df = with_rank_stats(products_df, "total_revenue", within=["category"])
    report_df = ranked_df.select(
        *products_df.columns, col("rank").cast("int").alias("revenue_rank")
    )
    return decimals_to_doubles(report_df).orderBy(*PRODUCT_KEYS)


def segment_performance(fact: DataFrame | Totals) -> DataFrame:
    """Return totals, average order value and repeat customer rate per segment and year."""
    totals = Totals.of(fact)
    yearly_df = totals.by(*SEGMENT_YEAR_KEYS).join(
        totals.loyalty(), list(SEGMENT_YEAR_KEYS)
    )
    report_df = yearly_df.select(
        *SEGMENT_YEAR_KEYS,
        *_totals("revenue", "profit"),
        _mean_margin(),
        ratio(col("revenue_of_orders"), col("orders")).alias("avg_order_value"),
        col("buyers").alias("total_customers"),
        repeat_rate(col("repeat_buyers"), col("buyers")).alias("repeat_customer_rate"),
    )
    return decimals_to_doubles(report_df).orderBy(*SEGMENT_YEAR_KEYS)


REPORTS: dict[str, Callable[[DataFrame | Totals], DataFrame]] = {
    "monthly_trend": monthly_trend,
    "regional_performance": regional_performance,
    "product_performance": product_performance,
    "segment_performance": segment_performance,
}


def write_report(fact: DataFrame | Totals, folder: str, name: str) -> DataFrame:
    """Publish the named report as sorted CSV, overwriting any previous version, and read it back."""
    return publish(REPORTS[name](fact), folder, name, "csv")
