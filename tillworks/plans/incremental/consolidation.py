"""Consolidate the stored history, change feed and branch exports into one company-wide order line table."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, zeroifnull

from tillworks.functions.text import strip_text
from tillworks.operators.joins import broadcast_if_small
from tillworks.plans.batch.ingest import ingest
from tillworks.schema import LINE_COLUMNS
from tillworks.sources.published import publication, publish
from tillworks.sources.workspace import staging

LINES_OUTPUT = "consolidated_lines"
REPORT_OUTPUT = "source_report"


@dataclass(frozen=True)
class ConsolidationResult:
    """The published table and a per-source report of rows read, kept, dropped and rejected."""

    lines: DataFrame
    report: DataFrame


def consolidate(
    history: DataFrame, feed: DataFrame, export_records: DataFrame, output_folder: str
) -> ConsolidationResult:
    """Publish deduplicated order lines with the lineage columns ``source``, ``source_id`` and ``input_rows``.

    The latest change to a line replaces its stored version. Branches assign row IDs independently, so their lines
    are never merged with other sources and only exact duplicates are removed. Malformed records are quarantined in
    the output folder. Every run, including a retry after an interruption, overwrites the table and the report.
    """
    spark = history.sparkSession
    with staging(spark, "consolidation") as materialize, publication(
        spark, output_folder
    ):
        exports = ingest(export_records, output_folder, materialize)
        branch_lines = exports.records.groupBy(*LINE_COLUMNS).agg(
            F.min("record_id").alias("id"), F.count("*").alias("n")
        )

        latest_version = max_by(struct("change_id", *LINE_COLUMNS), "change_id").alias(
            "newest"
        )
        latest_changes = materialize(
            feed.groupBy("row_id")
            .agg(latest_version, F.count("*").alias("n"))
            .select("newest.*", "n")
        )
        changed_ids = broadcast_if_small(latest_changes.select("row_id"))
        updated_ids = history.join(changed_ids, "row_id", "left_semi").select(
            "row_id", lit(1).alias("stored")
        )

        version_count = col("n") + zeroifnull("stored")
        lines = (
            _with_lineage(
                strip_text(history.join(changed_ids, "row_id", "left_anti")),
                "history",
                "row_id",
                lit(1),
            )
            .union(
                _with_lineage(
                    strip_text(latest_changes.join(updated_ids, "row_id", "left")),
                    "feed",
                    "change_id",
                    version_count,
                )
            )
            .union(_with_lineage(branch_lines, "branch", "id", col("n")))
        )
        lines = publish(lines, output_folder, LINES_OUTPUT, "parquet")
        rejected_count = sum(
            count
            for reason, count in exports.fault_counts.items()
            if reason != "header"
        )
        report = _build_source_report(
            lines,
            history.count(),
            feed.count(),
            exports.records.count() + rejected_count,
            rejected_count,
        )
        return ConsolidationResult(
            lines, publish(report, output_folder, REPORT_OUTPUT, "parquet")
        )


def _with_lineage(
    lines: DataFrame, source: str, source_id_column: str, input_rows: Column
) -> DataFrame:
    lineage_columns = lit(source).alias("source"), col(source_id_column).alias(
        "source_id"
    )
    return lines.select(
        *lineage_columns, *LINE_COLUMNS, input_rows.cast("long").alias("input_rows")
    )


def _build_source_report(
    lines: DataFrame,
    history_count: int,
    feed_count: int,
    branch_count: int,
    rejected_count: int,
) -> DataFrame:
    """Return row counts per source, excluding file headers. Superseded and duplicate rows count as dropped."""
    kept_counts = dict(lines.groupBy("source").count().collect())
    source_counts = [
        ("history", history_count, 0),
        ("feed", feed_count, 0),
        ("branch", branch_count, rejected_count),
    ]
    rows = [
        (
            name,
            read,
            kept_counts.get(name, 0),
            read - kept_counts.get(name, 0) - rejected,
            rejected,
        )
        for name, read, rejected in source_counts
    ]
    column_names = ["source", "rows_read", "kept", "dropped", "rejected"]
    return lines.sparkSession.createDataFrame(
        pa.table(list(zip(*rows)), column_names)
    ).coalesce(1)
