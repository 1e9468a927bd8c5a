"""The five marts. Each aggregates ``int_sales_enriched`` and rounds ratios to two decimal places."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, rank

from tillworks.functions.measures import distinct_count
from tillworks.functions.numbers import rounded_ratio, decimals_to_doubles
from tillworks.operators.periods import previous_period
from tillworks.operators.ranking import with_rank_stats
from tillworks.plans.models.intermediate import summary_aggregates, revenue_growth


def mart_exec_kpis(enriched: DataFrame) -> DataFrame:
    """Return the executive KPIs as a single row."""
    kpis = enriched.agg(
        *summary_aggregates(),
        distinct_count("order_id").alias("total_orders"),
        distinct_count("customer_id").alias("total_customers"),
        F.min("order_date").alias("date_min"),
        F.max("order_date").alias("date_max"),
        rounded_ratio(F.sum("ship_days"), count("ship_days"), 2).alias("avg_ship_days"),
    )
    return decimals_to_doubles(kpis).withColumnRenamed(
        "margin_pct", "overall_margin_pct"
    )


def mart_regional_performance(enriched: DataFrame) -> DataFrame:
    """Return each region's yearly revenue rank and its growth since the previous year in which it had orders."""
    yearly_totals = enriched.groupBy("region", "order_year").agg(
        *summary_aggregates(),
        distinct_count("order_id").alias("total_orders"),
        distinct_count("customer_id").alias("unique_customers"),
    )
    ranked = yearly_totals.withColumns(
        {
            "revenue_rank": _geography_rank("order_year"),
            "previous": previous_period(
                "total_revenue", "order_year", within=["region"]
            ),
        }
    )
    mart = ranked.withColumn("yoy_growth", revenue_growth("previous")).drop("previous")
    return _finalise_mart(mart, "order_year", "revenue_rank", "region")


def mart_product_performance(enriched: DataFrame) -> DataFrame:
    """Rank product names by revenue within each category."""
    product_totals = enriched.groupBy("category", "sub_category", "product_name").agg(
        *summary_aggregates(), F.sum("quantity").alias("total_units")
    )
    ranked = with_rank_stats(product_totals, "total_revenue", within=["category"])
    mart = ranked.select(
        *product_totals.columns,
        col("rank").cast("int").alias("revenue_rank_in_category"),
    )
    return _finalise_mart(
        mart, "category", "revenue_rank_in_category", "sub_category", "product_name"
    )


def mart_segment_analysis(enriched: DataFrame) -> DataFrame:
    """Return totals, average order value and customer count per segment and year."""
    mart = enriched.groupBy("segment", "order_year").agg(
        *summary_aggregates(),
        rounded_ratio(F.sum("revenue"), distinct_count("order_id"), 2).alias(
            "avg_order_value"
        ),
        distinct_count("customer_id").alias("total_customers"),
    )
    return _finalise_mart(mart, "segment", "order_year")


def mart_state_performance(enriched: DataFrame) -> DataFrame:
    """Rank all states by revenue. A state that spans two regions gets one row per region."""
    state_totals = enriched.groupBy("state", "region").agg(
        *summary_aggregates(), distinct_count("order_id").alias("total_orders")
    )
    return _finalise_mart(
        state_totals.withColumn("revenue_rank", _geography_rank()),
        "revenue_rank",
        "state",
        "region",
    )


def _finalise_mart(mart: DataFrame, *sort_columns: str) -> DataFrame:
    """Cast decimals to doubles and sort. A unique sort key is deterministic and avoids skewed range partitions."""
    return decimals_to_doubles(mart).orderBy(*map(asc_nulls_last, sort_columns))


def _geography_rank(*partition_columns: str) -> Column:
    """Rank by revenue. A plain window suffices: unlike products, regions and states have bounded cardinality."""
    return rank().over(
        Window.partitionBy(*partition_columns).orderBy(desc("total_revenue"))
    )
