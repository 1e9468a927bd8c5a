"""Staging models. Unlike the batch fact table, they round each line's amounts to cents and leave text unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lower, md5, struct, unhex

from tillworks.functions.dates import ship_days
from tillworks.schema import CENTS_TYPE, LINE_COLUMNS

DIMENSIONS = {
    "product": ("product_id", "product_name", "category", "sub_category"),
    "customer": ("customer_id", "customer_name", "segment"),
    "geography": ("city", "state", "region", "country", "postal_code"),
}


def is_complete() -> Column:
    """Return whether a raw line has the non-null sales and quantity that the models require."""
    return col("sales").isNotNull() & col("quantity").isNotNull()


def round_to_cents(column_name: str) -> Column:
    """Round a monetary column to cents, rounding half away from zero."""
    return col(column_name).cast(CENTS_TYPE)


def dedup_key() -> Column:
    """Concatenate order ID, product ID and order date. Lines with the same key are treated as duplicates."""
    return concat_ws("", "order_id", "product_id", col("order_date").cast("string"))


def stg_orders(raw: DataFrame) -> DataFrame:
    """Return complete lines with amounts rounded to cents, shipping days and the MD5 of the deduplication key."""
    complete_lines = raw.filter(is_complete()).select(*LINE_COLUMNS)
    return complete_lines.withColumns(
        {
            "sales": round_to_cents("sales"),
            "profit": round_to_cents("profit"),
            "ship_days": ship_days(),
            "row_hash": md5(dedup_key()),
        }
    )


def stg_products(staged: DataFrame) -> DataFrame:
    """Return the distinct combinations of product attributes. An ID with two names appears twice."""
    return staged.select(*DIMENSIONS["product"]).distinct()


def stg_customers(staged: DataFrame) -> DataFrame:
    """Return the distinct combinations of customer attributes. A customer has one row per name or segment variant."""
    return staged.select(*DIMENSIONS["customer"]).distinct()


def stg_geography(staged: DataFrame) -> DataFrame:
    """Return the distinct delivery locations."""
    return staged.select(*DIMENSIONS["geography"]).distinct()


def deduplicate(staged: DataFrame) -> DataFrame:
    """Keep the line with the lowest ``row_id`` per ``row_hash``, adding the copy count and the removed sales.

    Using an aggregate instead of a window combines duplicates map-side. The hash is shuffled as binary.
    """
    line_struct = struct(
        "row_id", "order_id", "product_id", "order_date", "sales", "quantity", "profit"
    )
    groups = staged.groupBy(unhex("row_hash").alias("digest")).agg(
        F.min(line_struct).alias("kept"),
        count("*").alias("copies"),
        F.sum("sales").alias("all_sales"),
    )
    row_hash = lower(F.hex("digest"))
    removed_sales = col("all_sales") - col("kept.sales")
    return groups.select(
        row_hash.alias("row_hash"),
        "kept.*",
        "copies",
        removed_sales.cast("double").alias("removed_sales"),
    )
