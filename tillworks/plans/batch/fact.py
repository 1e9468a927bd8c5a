"""The sales fact table: every order line with its anomaly flag and its financial, calendar and tier columns."""

from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when, year

from tillworks.functions.dates import month_label, quarter_label, ship_days
from tillworks.functions.measures import (
    HIGH_MARGIN,
    MEDIUM_MARGIN,
    discount_pct,
    line_margin,
    unit_price,
)
from tillworks.functions.rules import is_anomaly
from tillworks.functions.text import strip_text, strip_column, title_case
from tillworks.operators.partitions import ensure_min_parallelism
from tillworks.operators.quantile import exact_quantile
from tillworks.schema import FACT_SCHEMA
from tillworks.sources.published import is_parquet, publish, read_published

FactFormat = Literal["csv", "parquet"]

FACT_OUTPUT = "fact_sales"
HIGH_VALUE_QUANTILE = Decimal("0.75")
LABELS = ("category", "sub_category", "region")
TITLE_CASED_LABELS = ("category", "region")


def enrich(lines: DataFrame) -> DataFrame:
    """Trim the text columns and add the fact table's row-level derived columns. No rows are dropped.

    Reports can use this instead of the full fact table, and Spark prunes the columns they do not use.
    """
    return with_derived_columns(strip_text(lines))


def with_derived_columns(lines: DataFrame) -> DataFrame:
    """Add the derived columns of :func:`enrich` to lines whose text is already trimmed."""
    return lines.withColumns(
        {
            "is_anomaly": is_anomaly(),
            "revenue": col("sales"),
            "cost": col("sales") - col("profit"),
            "margin_pct": line_margin(),
            "unit_price": unit_price(),
            "discount_pct": discount_pct(),
            "order_year": year("order_date"),
            "order_month": month_label("order_date"),
            "order_quarter": quarter_label("order_date"),
            "ship_days": ship_days(),
            "category_clean": title_case(col("category")),
            "sub_category_clean": col("sub_category"),
            "region_clean": title_case(col("region")),
            "profit_tier": profit_tier(),
        }
    )


def profit_tier() -> Column:
    """Classify a line's margin as Loss, Low, Medium or High. Lower bounds are inclusive.

    The comparisons use decimal multiplication, because division can put a margin of exactly 20% just under 20.
    """
    medium, high = (Decimal(bound) / 100 for bound in (MEDIUM_MARGIN, HIGH_MARGIN))
    return expr(f"""CASE WHEN profit < 0 OR profit > 0 AND sales < 0 THEN 'Loss'
                 WHEN sales = 0 OR profit < abs(sales) * {medium} THEN 'Low'
                 WHEN profit < sales * {high} THEN 'Medium'
                 WHEN profit IS NOT NULL AND sales IS NOT NULL THEN 'High' END""")


def high_value_threshold(
    lines: DataFrame, quantile: Decimal = HIGH_VALUE_QUANTILE
) -> Decimal | None:
    """Return the sales amount above which a line is high-value, or None if there are no non-null sales."""
    return exact_quantile(lines, "sales", quantile)


def flag_high_value(lines: DataFrame, threshold: Decimal | None) -> DataFrame:
    """Add ``threshold`` and ``is_high_value_order``. The flag is based on line-level sales and is never null."""
    threshold_lit = lit(threshold)
    is_high_value = coalesce(col("sales") > threshold_lit, lit(False))
    return lines.withColumns(
        {
            "threshold": threshold_lit.cast("double"),
            "is_high_value_order": is_high_value,
        }
    )


def build_fact(lines: DataFrame) -> DataFrame:
    """Build the 36-column fact table. The high-value threshold is computed over all ``lines``, including anomalies."""
    return flag_high_value(
        enrich(ensure_min_parallelism(lines)), high_value_threshold(lines)
    ).select(*FACT_SCHEMA.names)


def write_fact(
    fact: DataFrame, folder: str, file_format: FactFormat = "csv"
) -> DataFrame:
    """Publish the fact table, overwriting any previous version, and return it as read back from storage.

    CSV suits external tools. If Spark is the only consumer, Parquet is an eighth of the size and needs no parsing.
    """
    return publish(fact, folder, FACT_OUTPUT, file_format)


def fact_format(spark: SparkSession, folder: str) -> FactFormat:
    """Detect the file format of the fact table published in ``folder``."""
    return "parquet" if is_parquet(spark, folder, FACT_OUTPUT) else "csv"


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fact table published in ``folder``. Raises ``NotPublishedError`` if there is none."""
    return read_published(
        spark, folder, FACT_OUTPUT, fact_format(spark, folder), FACT_SCHEMA
    )


def label_spellings(lines: DataFrame) -> DataFrame:
    """Return each distinct raw category, sub-category and region label with its cleaned value and line count."""
    combinations_df = lines.groupBy(*LABELS).count()
    labels_df = combinations_df.unpivot(
        "count", list(LABELS), "dimension", "raw_label"
    ).dropna(subset="raw_label")
    counts_df = labels_df.groupBy("dimension", "raw_label").agg(
        F.sum("count").alias("line_count")
    )
    label = strip_column("raw_label")
    clean_label = when(
        col("dimension").isin(*TITLE_CASED_LABELS), title_case(label)
    ).otherwise(label)
    return counts_df.select(
        "dimension", "raw_label", clean_label.alias("clean_label"), "line_count"
    )
