"""Attribute reported year-over-year growth to changes in products, prices and customers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, struct, when

from tillworks.functions.measures import total
from tillworks.functions.numbers import ratio, decimals_to_doubles

# Sentinel value that stores enter when the order date is unknown.
PLACEHOLDER_DATE = date(2000, 1, 1)


def revenue_bridge(fact: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change into four additive effects.

    ``new_products`` had no sales in the prior year and ``lost_products`` have none in the current year. For other
    products, ``volume_effect`` is the change in units at the prior year's average price, and ``price_effect`` is the
    remainder, including discounts. Anomalies and lines with missing amounts have no meaningful price and are excluded.
    A new or discontinued category has 0 revenue for the missing year. A year is included only if both it and the
    prior year have valid lines in any category.
    """
    product_keys = ["category", "product_id"]
    valid_lines = fact.filter(~col("is_anomaly")).dropna(
        subset=[*product_keys, "order_date", "sales", "quantity"]
    )
    yearly_totals = valid_lines.groupBy(*product_keys, "order_year").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")
    )
    current, prior = col("now"), col("prior")
    volume_effect = total(
        ratio(prior.revenue, prior.units) * (current.units - prior.units)
    )
    bridge = (
        _with_prior_year(yearly_totals, product_keys, ["revenue", "units"])
        .groupBy("category", "order_year")
        .agg(
            total(prior.revenue).alias("prior_revenue"),
            total(when(prior.isNull(), current.revenue)).alias("new_products"),
            total(when(current.isNull(), -prior.revenue)).alias("lost_products"),
            volume_effect.alias("volume_effect"),
            (total(current.revenue - prior.revenue) - volume_effect).alias(
                "price_effect"
            ),
            total(current.revenue).alias("revenue"),
        )
    )
    # Valid lines have positive sales, so zero revenue means that the year has no valid lines.
    max_revenues = (
        F.max(column).over(Window.partitionBy("order_year"))
        for column in ("prior_revenue", "revenue")
    )
    return decimals_to_doubles(
        bridge.withColumn("covered", least(*max_revenues) > 0)
        .filter("covered")
        .drop("covered")
    )


def customer_movement(
    fact: DataFrame, placeholder: date | None = PLACEHOLDER_DATE
) -> DataFrame:
    """Count new, retained, returned and lost customers per year, with their current and prior-year revenue.

    Retained customers also ordered in the prior year; returned customers last ordered before that. Lost customers
    ordered in the prior year but not the current one, and are counted through the last year with data. Lines whose
    order date equals ``placeholder`` are treated as undated and excluded.
    """
    lines = fact.dropna(subset=["customer_id", "order_date"]).filter(
        ~col("order_date").eqNullSafe(placeholder)
    )
    yearly_totals = lines.groupBy("customer_id", "order_year").agg(
        total("revenue").alias("revenue")
    )
    yearly_totals = yearly_totals.withColumn(
        "first_year", F.min("order_year").over(Window.partitionBy("customer_id"))
    )
    current = col("now")
    prior = col("prior")
    year = col("order_year")
    movement = (
        when(current.isNull(), "lost")
        .when(prior.isNotNull(), "retained")
        .when(current.first_year == year, "new")
        .otherwise("returned")
    )
    movement_totals = (
        _with_prior_year(yearly_totals, ["customer_id"], ["revenue", "first_year"])
        .groupBy(year, movement.alias("movement"))
        .agg(
            count("*").alias("customers"),
            total(current.revenue).alias("revenue"),
            total(prior.revenue).alias("prior_revenue"),
        )
    )
    in_range_totals = movement_totals.withColumn(
        "has_begun", year < F.max(year).over(Window.partitionBy())
    ).filter("has_begun")
    return decimals_to_doubles(in_range_totals.select(*movement_totals.columns))


def _with_prior_year(
    yearly_totals: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return current and prior-year ``metrics`` per key and year as the nullable structs ``now`` and ``prior``."""
    exploded = yearly_totals.withColumn("age", explode(lit([0, 1])))
    year_offset = col("age")
    values = struct(*metrics)
    return exploded.groupBy(
        *keys, (col("order_year") + year_offset).alias("order_year")
    ).agg(
        F.max(when(year_offset == 0, values)).alias("now"),
        F.max(when(year_offset == 1, values)).alias("prior"),
    )
