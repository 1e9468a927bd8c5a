"""Entry points for running the incremental jobs on a directory of input tables.

If ``folder`` is given, a job resumes from the state stored there; otherwise it starts fresh in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.incremental.consolidation import consolidate
from tillworks.plans.incremental.merge import MergedLines
from tillworks.plans.incremental.nightly import NightlyRefresh, monthly_cutoffs
from tillworks.plans.incremental.restatements import monthly_restatements
from tillworks.sources.tables import order_lines, read_table
from tillworks.sources.workspace import new_staging_path


def merge_line_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the order lines, upsert the entire change feed and return the merged table."""
    table = MergedLines(spark, folder or new_staging_path(spark, "merged-lines"))
    table.start_from(order_lines(spark, data_dir))
    table.merge(read_table(spark, data_dir, "order_line_feed"))
    return table.read()


def nightly_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the order lines, load the feed in batches by arrival month and return the monthly report."""
    feed = read_table(spark, data_dir, "order_line_feed")
    job = NightlyRefresh(spark, folder or new_staging_path(spark, "nightly"))
    job.start_from(order_lines(spark, data_dir))
    for cutoff in monthly_cutoffs(feed):
        job.load(feed, cutoff)
    return job.report()


def consolidate_sources(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return deduplicated order lines from the history, feed and archived exports, with source lineage."""
    sources = (
        read_table(spark, data_dir, name)
        for name in ("order_lines", "order_line_feed", "order_csv_records")
    )
    return consolidate(
        *sources, folder or new_staging_path(spark, "consolidated")
    ).lines


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect that merging the feed would have on monthly revenue, broken down by cause."""
    return monthly_restatements(
        order_lines(spark, data_dir), read_table(spark, data_dir, "order_line_feed")
    )
