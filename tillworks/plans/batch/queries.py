"""Batch job entry points that run against a directory of tables.

Jobs that write output overwrite their previous output in ``folder``, which defaults to a new staging directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.partitions import ensure_min_parallelism
from tillworks.plans.batch import etl, fact, ingest, reports, summary
from tillworks.sources.export_files import filter_malformed_records
from tillworks.sources.order_csv import parse_records
from tillworks.sources.tables import order_lines, read_table, table_path
from tillworks.sources.workspace import new_staging_path


def batch_etl_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the full batch ETL on the archived exports and return control totals for each published output."""
    exports_path = table_path(data_dir, "order_csv_records")
    return etl.run_etl(
        spark, exports_path, folder or new_staging_path(spark, "published")
    ).control_totals()


def read_order_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse export records into typed, trimmed order lines. Quarantine malformed records, or fail if ``strict``."""
    records_df = read_table(spark, data_dir, "order_csv_records")
    return ingest.ingest(
        records_df, folder or new_staging_path(spark, "ingest"), strict=strict
    ).lines


def csv_rejects(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine malformed export records and return the file, line and rejection reason for each."""
    parsed_df = parse_records(
        ensure_min_parallelism(read_table(spark, data_dir, "order_csv_records"))
    )
    return ingest.quarantine(
        filter_malformed_records(parsed_df),
        folder or new_staging_path(spark, "rejects"),
    ).drop("content")


def publish_fact(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the fact table from the order lines, publish it as CSV and read it back."""
    folder = folder or new_staging_path(spark, "published")
    fact.write_fact(fact.build_fact(order_lines(spark, data_dir)), folder)
    return fact.read_fact(spark, folder)


def flag_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag order lines whose sales exceed the exact 75th percentile of all lines."""
    lines_df = order_lines(spark, data_dir).select("row_id", "sales")
    return fact.flag_high_value(lines_df, fact.high_value_threshold(lines_df))


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw category, sub-category and region label to its normalized form."""
    return fact.label_spellings(order_lines(spark, data_dir))


def exec_summary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the executive summary as JSON, read it back and return it as a flattened row."""
    folder = folder or new_staging_path(spark, "published")
    summary.write_summary(fact.enrich(order_lines(spark, data_dir)), folder)
    return summary.flatten_summary(summary.read_summary(spark, folder))


def revenue_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue breakdowns by month, region, category and segment."""
    return summary.revenue_by_dimension(fact.enrich(order_lines(spark, data_dir)))


def monthly_trend(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the monthly report and read it back."""
    return _publish_report(spark, data_dir, folder, "monthly_trend")


def regional_performance(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the report by region and year and read it back."""
    return _publish_report(spark, data_dir, folder, "regional_performance")


def product_performance(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the ranked product report and read it back."""
    return _publish_report(spark, data_dir, folder, "product_performance")


def segment_performance(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the report by segment and year and read it back."""
    return _publish_report(spark, data_dir, folder, "segment_performance")


def _publish_report(
    spark: SparkSession, data_dir: str, folder: str | None, report_name: str
) -> DataFrame:
    enriched_df = fact.enrich(order_lines(spark, data_dir))
    return reports.write_report(
        enriched_df, folder or new_staging_path(spark, "published"), report_name
    )
