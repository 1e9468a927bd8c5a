"""Loads the raw table into a folder and registers the models as SQL views, in the same or a later session."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit

from tillworks.plans.batch.ingest import ingest
from tillworks.plans.models import intermediate, marts, staging
from tillworks.schema import MONEY_TOTAL_TYPE, ORDER_LINE_SCHEMA
from tillworks.sources import storage
from tillworks.sources.export_files import read_records
from tillworks.sources.order_csv import VERBATIM_DIALECT, CsvDialect
from tillworks.sources.published import publication, publish, require_published

RAW_TABLE = "raw_orders"
MART_KEYS = (
    "region",
    "state",
    "segment",
    "category",
    "sub_category",
    "product_name",
    "order_year",
)


class Model(NamedTuple):
    """A model definition: its build function, upstream source and optional revenue column."""

    build: Callable[[DataFrame], DataFrame]
    source: str
    revenue: str | None


MODELS = {
    "stg_orders": Model(staging.stg_orders, RAW_TABLE, "sales"),
    "stg_products": Model(staging.stg_products, "stg_orders", None),
    "stg_customers": Model(staging.stg_customers, "stg_orders", None),
    "stg_geography": Model(staging.stg_geography, "stg_orders", None),
    "int_sales_enriched": Model(
        intermediate.int_sales_enriched, "stg_orders", "revenue"
    ),
    "int_monthly_summary": Model(
        intermediate.int_monthly_summary, "int_sales_enriched", "total_revenue"
    ),
    "mart_exec_kpis": Model(
        marts.mart_exec_kpis, "int_sales_enriched", "total_revenue"
    ),
    "mart_regional_performance": Model(
        marts.mart_regional_performance, "int_sales_enriched", "total_revenue"
    ),
    "mart_product_performance": Model(
        marts.mart_product_performance, "int_sales_enriched", "total_revenue"
    ),
    "mart_segment_analysis": Model(
        marts.mart_segment_analysis, "int_sales_enriched", "total_revenue"
    ),
    "mart_state_performance": Model(
        marts.mart_state_performance, "int_sales_enriched", "total_revenue"
    ),
}


def create_view(raw: DataFrame, name: str) -> DataFrame:
    """Create or replace the temp view for one model over ``raw``, leaving the other views unchanged."""

    def build_model(name: str) -> DataFrame:
        return (
            raw
            if name == RAW_TABLE
            else MODELS[name].build(build_model(MODELS[name].source))
        )

    build_model(name).createOrReplaceTempView(name)
    return raw.sparkSession.table(name)


def load_raw_table(
    spark: SparkSession,
    input_location: str,
    folder: str,
    table: str = RAW_TABLE,
    dialect: CsvDialect = VERBATIM_DIALECT,
) -> DataFrame:
    """Create or replace ``table``, stored in ``folder``, from the exports at ``input_location``.

    No cleaning is applied. Records that do not match the column types are quarantined under ``folder``. If any
    model view exists in the session, all model views are recreated over the new data.
    """

    def write_parsed(parsed: DataFrame) -> DataFrame:
        flagged = parsed.withColumn("readable", isnull("reason"))
        return publish(flagged, folder, RAW_TABLE, "parquet", partition_by=["readable"])

    records = read_records(spark, input_location, dialect)
    with publication(spark, folder):
        ingest(records, folder, write_parsed, dialect=dialect)
        storage.make_folder(spark, _lines_folder(folder))

    spark.catalog.dropTempView(table)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", {"table": table})
    raw = spark.catalog.createTable(
        table,
        storage.qualify_path(spark, _lines_folder(folder)),
        "parquet",
        ORDER_LINE_SCHEMA,
    )
    # A DataFrame-backed view retains its original file listing, so existing views must be recreated.
    if any(map(spark.catalog.tableExists, MODELS)):
        _create_views(raw)
    return raw


def build_models(
    spark: SparkSession,
    input_location: str,
    folder: str,
    table: str = RAW_TABLE,
    dialect: CsvDialect = VERBATIM_DIALECT,
) -> None:
    """Run the full SQL job: load the raw table and create or replace the eleven views over it."""
    raw = load_raw_table(spark, input_location, folder, table, dialect)
    if not all(map(spark.catalog.tableExists, MODELS)):
        _create_views(raw)


def query_models(spark: SparkSession, folder: str, sql: str) -> DataFrame:
    """Run ``sql`` against ``raw_orders`` and the eleven models, using the latest load into ``folder`` by any process.

    Nothing is parsed or written. Raises ``NotPublishedError`` if the folder has no completed load.
    """
    require_published(spark, folder, RAW_TABLE)
    raw = spark.read.schema(ORDER_LINE_SCHEMA).parquet(_lines_folder(folder))
    raw.createOrReplaceTempView(RAW_TABLE)
    _create_views(raw)
    return spark.sql(sql)


def all_marts_sql() -> str:
    """Return SQL that unions the five marts, filling missing key and rank columns with null."""
    mart_columns = {
        "mart_exec_kpis": ((), "NULL"),
        "mart_regional_performance": (("region", "order_year"), "revenue_rank"),
        "mart_product_performance": (
            ("category", "sub_category", "product_name"),
            "revenue_rank_in_category",
        ),
        "mart_segment_analysis": (("segment", "order_year"), "NULL"),
        "mart_state_performance": (("state", "region"), "revenue_rank"),
    }
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS model, {", ".join(key if key in keys else f"NULL AS {key}" for key in MART_KEYS)},
                   total_revenue, total_profit, {rank} AS revenue_rank FROM {name}"""
        for name, (keys, rank) in mart_columns.items()
    )


def model_totals(spark: SparkSession) -> DataFrame:
    """Return the row count and total revenue of each model view. Revenue must match across models that have it."""
    totals = [
        spark.table(name).select(
            lit(name).alias("model"),
            count("*").alias("row_count"),
            F.sum(expr(model.revenue or "NULL").cast(MONEY_TOTAL_TYPE))
            .cast("double")
            .alias("total_revenue"),
        )
        for name, model in MODELS.items()
    ]
    return reduce(DataFrame.union, totals)


def products_in_category(spark: SparkSession, category: str) -> DataFrame:
    """Return the product mart rows for ``category``. The filter is pushed down to the scan."""
    return spark.sql(
        "SELECT * FROM mart_product_performance WHERE category = :category",
        {"category": category},
    )


def get_top_states(spark: SparkSession, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` rows of the state mart by revenue, breaking ties by state and region."""
    return spark.sql(
        "SELECT * FROM mart_state_performance ORDER BY revenue_rank, state NULLS LAST, region NULLS LAST LIMIT :count",
        {"count": limit},
    )


def _create_views(raw: DataFrame) -> None:
    model_dfs = {RAW_TABLE: raw}
    for name, model in MODELS.items():
        model_dfs[name] = model.build(model_dfs[model.source])
        model_dfs[name].createOrReplaceTempView(name)


def _lines_folder(folder: str) -> str:
    return storage.join_path(folder, RAW_TABLE, "readable=true")
