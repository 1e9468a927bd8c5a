"""Detect mistyped amounts, such as misplaced decimal points, that pass all business rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from tillworks.functions.numbers import rounded_ratio
from tillworks.operators.joins import lookup_join

OUTLIER_FACTOR = 3
MIN_LINES_AT_USUAL_PRICE = 3


def price_outliers(
    fact: DataFrame,
    factor: int = OUTLIER_FACTOR,
    min_lines: int = MIN_LINES_AT_USUAL_PRICE,
) -> DataFrame:
    """Return valid lines with a list price above ``usual_price * factor`` or below ``usual_price / factor``.

    The list price is sales per unit before discount, rounded to cents. A product's usual price is its modal list
    price (the lowest on a tie) and must occur on at least ``min_lines`` lines. Only products with an outlier
    are joined, which keeps the lookup table much smaller than the product catalogue.
    """
    valid_lines = fact.filter(~col("is_anomaly")).dropna(
        subset=["product_id", "sales", "quantity", "discount"]
    )
    list_price = rounded_ratio(col("sales"), col("quantity") * (1 - col("discount")), 2)
    priced_lines = valid_lines.select(
        "row_id",
        "product_id",
        "sales",
        "quantity",
        "discount",
        list_price.alias("list_price"),
    )

    price = col("list_price")
    usual_price = col("usual_price")
    outlier_products = (
        priced_lines.groupBy("product_id", price)
        .count()
        .groupBy("product_id")
        .agg(
            max_by(price, struct("count", -price)).alias("usual_price"),
            F.max("count").alias("lines_at_usual_price"),
            F.min(price).alias("lowest"),
            F.max(price).alias("highest"),
        )
        .filter(col("lines_at_usual_price") >= min_lines)
        .filter(
            (col("highest") > usual_price * factor)
            | (col("lowest") * factor < usual_price)
        )
    )
    joined = lookup_join(
        priced_lines, outlier_products, "product_id", spread_by="row_id", keys_from=fact
    )
    outliers = joined.filter(
        (price > usual_price * factor) | (price * factor < usual_price)
    )
    return outliers.select(*priced_lines.columns, usual_price, "lines_at_usual_price")
