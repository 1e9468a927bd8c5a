"""Monthly revenue forecasts per region, using a multiplicative model: level x trend x seasonality.

The trend and the twelve seasonal factors are pooled across regions because a single region's short history
is too noisy to estimate them. The level is estimated per region from the last twelve observed months so that
an earlier gap in sales does not bias it downwards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    create_map,
    explode,
    lit,
    make_date,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tillworks.functions.dates import month_label
from tillworks.functions.measures import money_total
from tillworks.functions.numbers import ratio

MONTHS_PER_YEAR = 12
HORIZON_MONTHS = 3


def forecast_revenue(
    fact: DataFrame, first_year: int, last_year: int, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast the ``horizon`` months after ``last_year``, and backtest on its last ``horizon`` months.

    The backtest is fitted separately, using only the months before the holdout period. After the first
    aggregation there is one row per region and month, so the window partitions are small.
    """
    history_months = (last_year - first_year + 1) * MONTHS_PER_YEAR
    if history_months - horizon < MONTHS_PER_YEAR:
        raise ValueError("The backtest needs at least a year of history")
    series = _monthly_series(fact, first_year, last_year, history_months + horizon)
    cutoffs = create_map(
        lit("backtest"),
        lit(history_months - horizon),
        lit("forecast"),
        lit(history_months),
    )
    month, cutoff = col("month"), col("cutoff")
    predictions = _predict(series.select("*", explode(cutoffs).alias("kind", "cutoff")))
    return predictions.filter((month >= cutoff) & (month < cutoff + horizon)).select(
        "region",
        month_label(
            add_months(make_date(lit(first_year), lit(1), lit(1)), month)
        ).alias("order_month"),
        "kind",
        when(month < history_months, col("revenue")).alias("actual_revenue"),
        F.round("predicted", 2).alias("predicted_revenue"),
    )


def _monthly_series(
    fact: DataFrame, first_year: int, last_year: int, num_months: int
) -> DataFrame:
    """Return (region, month, revenue) for months 0 to ``num_months`` - 1, zero-filling months with no sales."""
    date_filter = (
        f"order_date BETWEEN DATE '{first_year}-01-01' AND DATE '{last_year}-12-31'"
    )
    lines = fact.dropna(subset="region").filter(date_filter)
    month_index = (
        (col("order_year") - first_year) * MONTHS_PER_YEAR + F.month("order_date") - 1
    )
    monthly_revenue = lines.groupBy("region", month_index.alias("month")).agg(
        money_total("revenue").alias("revenue")
    )
    regions = monthly_revenue.groupBy("region").agg(
        map_from_entries(collect_list(struct("month", "revenue"))).alias("sold")
    )
    region_months = regions.withColumn(
        "month", explode(sequence(lit(0), lit(num_months - 1)))
    )
    return region_months.select(
        "region", "month", zeroifnull(try_element_at("sold", "month")).alias("revenue")
    )


def _predict(series: DataFrame) -> DataFrame:
    """Add ``predicted`` for every month, fitting each ``kind`` on the months before its ``cutoff``."""
    month, cutoff, revenue, trend, seasonal_trend = map(
        col, ("month", "cutoff", "revenue", "trend", "shape")
    )

    def period_sum(
        values: Column, start: Column, end: Column, *partition_cols: Column | str
    ) -> Column:
        return F.sum(when((month >= start) & (month < end), values)).over(
            Window.partitionBy("kind", *partition_cols)
        )

    # A year-over-year comparison removes seasonality from the growth estimate.
    start = lit(0)
    current_total = period_sum(revenue, start + MONTHS_PER_YEAR, cutoff)
    prior_total = period_sum(revenue, start, cutoff - MONTHS_PER_YEAR)
    growth = when(
        (current_total > 0) & (prior_total > 0), ratio(current_total, prior_total)
    ).otherwise(1.0)
    seasonality = ratio(
        period_sum(revenue, start, cutoff, month % MONTHS_PER_YEAR),
        period_sum(trend, start, cutoff, month % MONTHS_PER_YEAR),
    )
    year_ago = cutoff - MONTHS_PER_YEAR
    level = ratio(
        period_sum(revenue, year_ago, cutoff, "region"),
        period_sum(seasonal_trend, year_ago, cutoff, "region"),
    )
    return (
        series.withColumn("trend", F.pow(growth, month / MONTHS_PER_YEAR))
        .withColumn("shape", trend * seasonality)
        .withColumn("predicted", zeroifnull(level * seasonal_trend))
    )
