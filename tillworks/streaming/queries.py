"""Entry points that run each streaming job over all available data in a directory of tables.

If ``folder`` is given, the job resumes from its checkpoint there; otherwise it starts fresh in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.batch.fact import high_value_threshold
from tillworks.sources.tables import order_lines, read_table, stream_table
from tillworks.sources.workspace import new_staging_path
from tillworks.streaming.customers import RepeatCustomers
from tillworks.streaming.ingest import ExportIngest
from tillworks.streaming.lines import LatestLines, LiveMonthlyTrend
from tillworks.streaming.monitors import HighValueAlerts, QualityMonitor, StateBookings


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the archived exports as a stream and return ingestion outcome counts per file."""
    records_df = stream_table(spark, data_dir, "order_csv_records")
    return ExportIngest(
        spark, folder or new_staging_path(spark, "export-ingest")
    ).catch_up(records_df)


def stream_upsert_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the latest version of each order line in the feed."""
    return LatestLines(
        spark, folder or new_staging_path(spark, "latest-lines")
    ).catch_up(_stream_change_feed(spark, data_dir))


def stream_monthly_trend(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return totals by month and region, using the latest version of each order line."""
    return LiveMonthlyTrend(
        spark, folder or new_staging_path(spark, "monthly-trend")
    ).catch_up(_stream_change_feed(spark, data_dir))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return counts of deliveries, distinct changes and rule violations by arrival hour."""
    return QualityMonitor(
        spark, folder or new_staging_path(spark, "quality-monitor")
    ).catch_up(_stream_change_feed(spark, data_dir))


def stream_state_bookings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return newly booked revenue per state over sliding seven-day windows."""
    state_codes_df = read_table(spark, data_dir, "state_codes")
    return StateBookings(
        spark, folder or new_staging_path(spark, "bookings"), state_codes_df
    ).catch_up(_stream_change_feed(spark, data_dir))


def stream_high_value_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return an alert for each change above the high-value threshold computed from the stored order lines."""
    threshold = high_value_threshold(order_lines(spark, data_dir))
    return HighValueAlerts(
        spark, folder or new_staging_path(spark, "alerts"), threshold
    ).catch_up(_stream_change_feed(spark, data_dir))


def stream_repeat_customers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the yearly repeat-customer rate per segment, based on new order lines."""
    return RepeatCustomers(
        spark, folder or new_staging_path(spark, "repeat-customers")
    ).catch_up(_stream_change_feed(spark, data_dir))


def _stream_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "order_line_feed")
