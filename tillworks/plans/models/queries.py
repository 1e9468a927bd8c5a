"""Queries that run the SQL models on a directory of tables. A requested model stays in the session as a view.

Queries that persist tables write to ``folder``, overwriting their previous output, or to a new workspace directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.models import audits, catalog, staging, star
from tillworks.sources.tables import order_lines, read_table, table_path
from tillworks.sources.workspace import new_staging_path


def sql_models_build(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the full SQL job on the archived exports and return totals for each of its eleven models."""
    catalog.build_models(
        spark,
        table_path(data_dir, "order_csv_records"),
        folder or new_staging_path(spark, "warehouse"),
    )
    return catalog.model_totals(spark)


def load_raw_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Create or replace the raw table from the archived exports and read it back."""
    exports_path = table_path(data_dir, "order_csv_records")
    return catalog.load_raw_table(
        spark, exports_path, folder or new_staging_path(spark, "warehouse")
    )


def query_stored_models(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the archived exports into a warehouse, then query all five marts from a new session using only its path."""
    folder = folder or new_staging_path(spark, "warehouse")
    load_raw_table(spark, data_dir, folder)
    return catalog.query_models(spark.newSession(), folder, catalog.all_marts_sql())


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete order lines with amounts rounded to cents, shipping days and a deduplication hash."""
    return _build_model(spark, data_dir, "stg_orders")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of product attributes."""
    return _build_model(spark, data_dir, "stg_products")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of customer attributes."""
    return _build_model(spark, data_dir, "stg_customers")


def stg_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct delivery locations."""
    return _build_model(spark, data_dir, "stg_geography")


def int_sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged lines enriched with financial, calendar and tier columns."""
    return _build_model(spark, data_dir, "int_sales_enriched")


def int_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals with month-over-month growth."""
    return _build_model(spark, data_dir, "int_monthly_summary")


def mart_exec_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive KPIs."""
    return _build_model(spark, data_dir, "mart_exec_kpis")


def mart_regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue rank and growth per region and year."""
    return _build_model(spark, data_dir, "mart_regional_performance")


def mart_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue within each category."""
    return _build_model(spark, data_dir, "mart_product_performance")


def mart_segment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, margin, average order value and customer count per segment and year."""
    return _build_model(spark, data_dir, "mart_segment_analysis")


def mart_state_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all states by revenue."""
    return _build_model(spark, data_dir, "mart_state_performance")


def mart_lookup(
    spark: SparkSession, data_dir: str, category: str = "Technology"
) -> DataFrame:
    """Query the product mart with SQL for the product ranking in ``category``."""
    _build_model(spark, data_dir, "mart_product_performance")
    return catalog.products_in_category(spark, category)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the state mart with SQL for the top ten states."""
    _build_model(spark, data_dir, "mart_state_performance")
    return catalog.get_top_states(spark)


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data tests for missing values, invalid shipping times, conflicting keys and unknown states."""
    return audits.audit_models(
        _load_staged_orders(spark, data_dir), read_table(spark, data_dir, "state_codes")
    )


def dedup_by_row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged lines by order, product and date, reporting copy counts and removed sales."""
    return staging.deduplicate(_load_staged_orders(spark, data_dir))


def star_schema_build(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the star schema and join it back into one row per staged line."""
    lines = star.write_star_schema(
        _load_staged_orders(spark, data_dir), folder or new_staging_path(spark, "star")
    ).joined()
    key_columns = [f"{name}_key" for name in staging.DIMENSIONS]
    attribute_columns = [
        "product_id",
        "product_name",
        "customer_id",
        "segment",
        "state",
        "postal_code",
    ]
    return lines.select("row_id", *key_columns, *attribute_columns, "sales")


def _load_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_orders(order_lines(spark, data_dir))


def _build_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return catalog.create_view(order_lines(spark, data_dir), name)
