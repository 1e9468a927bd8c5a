"""Approximate quantiles, distinct counts and frequent items using Spark's mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from tillworks.functions.measures import money_total
from tillworks.plans.batch.fact import HIGH_VALUE_QUANTILE
from tillworks.sources.published import publish

# Accuracy for percentile_approx; the relative rank error is 1 / accuracy.
THRESHOLD_ACCURACY = 4_000
MARGIN_ACCURACY = 1_000
MARGIN_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# 2**14 HyperLogLog registers take about 8 KB and give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
SKETCH_OUTPUT = "distinct_sketches"

MIN_FREQUENT_SHARE = 0.002

# Cap the number of scan tasks: each produces a partial sketch per group, and a single task merges a group's sketches.
# If the input has more file splits than this, each task reads several.
MAX_PARTIAL_SKETCHES = 16_000


def high_value_estimate(
    lines_df: DataFrame, accuracy: int = THRESHOLD_ACCURACY
) -> DataFrame:
    """Estimate the high-value threshold as an actual sales amount, with the exact line count and revenue above it."""
    sales = col("sales")
    quantile = percentile_approx(
        sales.cast("double"), float(HIGH_VALUE_QUANTILE), accuracy
    )
    approx_threshold = lines_df.coalesce(MAX_PARTIAL_SKETCHES).agg(quantile).first()[0]
    is_above = sales.cast("double") > lit(approx_threshold)
    return lines_df.agg(
        count(sales).alias("priced_lines"),
        F.max(when(~is_above, sales)).alias("threshold"),
        count_if(is_above).alias("lines_above"),
        money_total(when(is_above, sales)).alias("revenue_above"),
    )


def margin_quantiles(fact: DataFrame, accuracy: int = MARGIN_ACCURACY) -> DataFrame:
    """Summarise the distribution of line margins in each sub-category with five approximate quantiles."""
    keys = ["category", "sub_category"]
    quantiles = percentile_approx(
        "margin_pct", list(MARGIN_QUANTILES.values()), accuracy
    )
    return (
        fact.dropna(subset=[*keys, "margin_pct"])
        .coalesce(MAX_PARTIAL_SKETCHES)
        .groupBy(*keys)
        .agg(
            count("*").alias("line_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(MARGIN_QUANTILES)),
        )
    )


def write_distinct_sketches(fact: DataFrame, folder: str) -> DataFrame:
    """Write HyperLogLog sketches of order and customer IDs per region and month, and return the table."""
    sketches_df = (
        fact.dropna(subset=["region", "order_date"])
        .coalesce(MAX_PARTIAL_SKETCHES)
        .groupBy("region", "order_year", "order_month")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("order_id", HLL_REGISTER_BITS).alias("orders"),
            hll_sketch_agg("customer_id", HLL_REGISTER_BITS).alias("customers"),
        )
    )
    return publish(sketches_df, folder, SKETCH_OUTPUT, "parquet")


def distinct_rollup(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers by month, year, region and overall, using only the stored sketches."""
    level = element_at(
        lit(["month", "year", "region", "all"]), bit_count(grouping_id()) + 1
    )
    rollup_df = sketches_df.rollup("region", "order_year", "order_month").agg(
        level.alias("level"),
        F.sum("line_count").alias("line_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("orders", "customers")
        ),
    )
    period = coalesce("order_month", col("order_year").cast("string"))
    return rollup_df.select(
        "level",
        "region",
        period.alias("period"),
        "line_count",
        "approx_orders",
        "approx_customers",
    )


def frequent_products(
    fact: DataFrame, min_support: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return products whose share of order lines is at least ``min_support``, without shuffling every product ID.

    A Misra-Gries pass finds at most 2/``min_support`` candidates with no false negatives. A second pass computes
    exact counts for those candidates and removes the false positives.
    """
    product_id = col("product_id")
    product_ids_df = fact.select(product_id).dropna()
    candidates = (
        product_ids_df.coalesce(MAX_PARTIAL_SKETCHES)
        .freqItems(["product_id"], min_support / 2)
        .first()[0]
    )
    counts_df = product_ids_df.groupBy(
        when(product_id.isin(candidates), product_id).alias("product_id")
    ).count()
    counts_df = counts_df.select(
        product_id,
        col("count").alias("approx_lines"),
        expr("sum(count) OVER () AS total_lines"),
    )
    return counts_df.filter(
        product_id.isNotNull()
        & (col("approx_lines") / col("total_lines") >= min_support)
    )
