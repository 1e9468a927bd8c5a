"""The executive summary: headline metrics, top performers and four revenue breakdowns in one JSON document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    collect_list,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from tillworks.functions.dates import month_label
from tillworks.functions.measures import total
from tillworks.functions.numbers import (
    ratio,
    rounded_percent,
    rounded_ratio,
    round_for_comparison,
    decimals_to_doubles,
)
from tillworks.plans.batch.totals import Totals
from tillworks.schema import build_schema
from tillworks.sources.published import publish, read_published

SUMMARY_OUTPUT = "exec_summary"

MARGIN_BREAKDOWNS = ("region", "category", "segment")
BREAKDOWNS = ("month", *MARGIN_BREAKDOWNS)
TOP_LABEL_DIMENSIONS = (*MARGIN_BREAKDOWNS, "state")

SUMMARY_SCHEMA = build_schema(
    total_revenue=DoubleType(),
    total_profit=DoubleType(),
    overall_margin_pct=DoubleType(),
    total_orders=LongType(),
    total_customers=LongType(),
    total_products=LongType(),
    date_range=build_schema(start=StringType(), end=StringType()),
    **{f"top_{dimension}": StringType() for dimension in TOP_LABEL_DIMENSIONS},
    top_product=StringType(),
    worst_margin_category=StringType(),
    avg_ship_days=DoubleType(),
    revenue_by_month=ArrayType(
        build_schema(month=StringType(), revenue=DoubleType(), profit=DoubleType())
    ),
    **{
        f"revenue_by_{name}": ArrayType(
            build_schema(
                **{name: StringType()}, revenue=DoubleType(), margin_pct=DoubleType()
            )
        )
        for name in MARGIN_BREAKDOWNS
    },
)


def revenue_by_dimension(fact: DataFrame) -> DataFrame:
    """Return the revenue breakdowns in long format, with profit for months and mean margin for other dimensions."""
    is_month = col("dimension") == "month"
    return decimals_to_doubles(
        _label_totals(Totals(fact).by_labels(*BREAKDOWNS), BREAKDOWNS)
    ).withColumns(
        {
            "profit": when(is_month, col("profit")),
            "margin_pct": when(~is_month, col("margin_pct")),
        }
    )


def executive_summary(fact: DataFrame | Totals) -> DataFrame:
    """Build the summary as one nested row. Its two aggregations scan different fact columns in parallel."""
    totals = Totals.of(fact)
    metrics_df = _headline_metrics(totals).withColumn(
        "by_label", _label_metrics(totals).select(struct("*")).scalar()
    )
    return metrics_df.select("*", "by_label.*").select(*SUMMARY_SCHEMA.names)


def write_summary(fact: DataFrame | Totals, folder: str) -> DataFrame:
    """Publish the summary as one JSON object, overwriting any previous version, and read it back."""
    return publish(executive_summary(fact), folder, SUMMARY_OUTPUT, "json")


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the summary published in ``folder``, raising ``NotPublishedError`` if there is none."""
    return read_published(spark, folder, SUMMARY_OUTPUT, "json", SUMMARY_SCHEMA)


def flatten_summary(summary_df: DataFrame) -> DataFrame:
    """Flatten the summary, splitting the date range into two columns and replacing each breakdown with its length."""
    columns = []
    for name in SUMMARY_SCHEMA.names:
        if name == "date_range":
            columns += [
                col(name)[bound].alias(f"date_{bound}") for bound in ("start", "end")
            ]
        elif name.startswith("revenue_by_"):
            columns.append(
                size(name).alias(f"{name.removeprefix('revenue_by_')}_entries")
            )
        else:
            columns.append(name)
    return summary_df.select(*columns)


def _headline_metrics(totals: Totals) -> DataFrame:
    date_bounds = col("first_date").cast("string").alias("start"), col(
        "last_date"
    ).cast("string").alias("end")
    return totals.by().withColumns(
        {
            "total_revenue": bround("revenue", 2).cast("double"),
            "total_profit": bround("profit", 2).cast("double"),
            "overall_margin_pct": rounded_percent(
                col("profit"), col("revenue"), half_even=True
            ),
            **{
                f"total_{name}": col(name)
                for name in ("orders", "customers", "products")
            },
            "date_range": struct(*date_bounds),
            "avg_ship_days": rounded_ratio(
                col("days"), col("shipped"), 2, half_even=True
            ),
        }
    )


def _label_totals(partial_sums_df: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Unpivot the sums per label combination and aggregate to (dimension, label, revenue, profit, margin_pct)."""
    partial_sums_df = partial_sums_df.withColumn("month", month_label("month"))
    long_df = partial_sums_df.unpivot(
        ["revenue", "profit", "margin_sum", "margins"],
        list(dimensions),
        "dimension",
        "label",
    )
    return (
        long_df.dropna(subset="label")
        .groupBy("dimension", "label")
        .agg(
            total("revenue").alias("revenue"),
            total("profit").alias("profit"),
            ratio(F.sum("margin_sum"), F.sum("margins")).alias("margin_pct"),
        )
    )


def _label_metrics(totals: Totals) -> DataFrame:
    """Return one row of top/worst labels and breakdown arrays. Arrays hold one entry per month or label, not per line."""
    dimension = col("dimension")
    label = col("label")
    revenue = col("revenue")

    def argmin_label(dim_name: str, score: Column) -> Column:
        return F.min(
            when((dimension == dim_name) & score.isNotNull(), struct(score, label))
        )["label"]

    def collect_breakdown(dim_name: str, metric: str) -> Column:
        entry = struct(
            label.alias(dim_name),
            *(col(c).cast("double").alias(c) for c in ("revenue", metric)),
        )
        return sort_array(collect_list(when(dimension == dim_name, entry))).alias(
            f"revenue_by_{dim_name}"
        )

    return _label_totals(
        totals.by_labels_or_name(), ("month", *TOP_LABEL_DIMENSIONS, "product_name")
    ).agg(
        argmin_label("product_name", -revenue).alias("top_product"),
        *(
            argmin_label(name, -revenue).alias(f"top_{name}")
            for name in TOP_LABEL_DIMENSIONS
        ),
        argmin_label("category", round_for_comparison(col("margin_pct"))).alias(
            "worst_margin_category"
        ),
        collect_breakdown("month", "profit"),
        *(collect_breakdown(name, "margin_pct") for name in MARGIN_BREAKDOWNS),
    )
