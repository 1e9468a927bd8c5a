"""Parse export records into order lines and quarantine the invalid ones."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.operators.partitions import ensure_min_parallelism
from tillworks.schema import LINE_COLUMNS
from tillworks.sources import storage
from tillworks.sources.export_files import parse_and_store, read_records
from tillworks.sources.order_csv import CLEANING_DIALECT, CsvDialect
from tillworks.sources.published import publish
from tillworks.sources.workspace import Stager

PARSED_OUTPUT = "parsed_records"
QUARANTINE_OUTPUT = "quarantine"
MAX_LOGGED_FILES = 20

log = logging.getLogger(__name__)


class UnreadableRecordsError(ValueError):
    """Raised when a strict load encounters unreadable records."""


@dataclass(frozen=True)
class IngestResult:
    """The valid records, the quarantined records, and the quarantine counts by reason."""

    records: DataFrame
    quarantined: DataFrame
    fault_counts: dict[str, int]

    @property
    def lines(self) -> DataFrame:
        """The valid records, projected to the order line columns."""
        return self.records.select(*LINE_COLUMNS)


def ingest(
    records: DataFrame,
    output_folder: str,
    stage: Stager | None = None,
    *,
    dialect: CsvDialect = CLEANING_DIALECT,
    strict: bool = False,
) -> IngestResult:
    """Parse ``records`` once and quarantine the invalid ones in ``output_folder``.

    The parsed records are materialized by ``stage`` if given, and otherwise written to ``output_folder``.
    Unless the dialect maps columns by header, files with a non-standard header are reported and still read by position.
    With ``strict``, any unreadable record fails the load after the quarantine has been written.
    """
    stage = stage or (
        lambda parsed_df: publish(parsed_df, output_folder, PARSED_OUTPUT, "parquet")
    )
    valid_df, invalid_df = parse_and_store(
        ensure_min_parallelism(records), stage, dialect
    )
    quarantined_df = quarantine(invalid_df, output_folder)
    fault_counts = dict(quarantined_df.groupBy("reason").count().collect())

    if "header" in fault_counts:
        files_df = (
            quarantined_df.filter(col("reason") == "header")
            .select("file_name")
            .orderBy("file_name")
        )
        file_names = ", ".join(row.file_name for row in files_df.take(MAX_LOGGED_FILES))
        log.warning(
            "%d files have a non-standard header, among them %s",
            fault_counts["header"],
            file_names,
        )
    if unreadable_counts := {
        reason: count
        for reason, count in sorted(fault_counts.items())
        if reason != "header"
    }:
        message = f"Unreadable records {unreadable_counts} are in {storage.join_path(output_folder, QUARANTINE_OUTPUT)}"
        if strict:
            raise UnreadableRecordsError(message)
        log.info(message)
    return IngestResult(valid_df, quarantined_df, fault_counts)


def import_by_header(
    spark: SparkSession,
    input_location: str,
    output_folder: str,
    *,
    dialect: CsvDialect = CLEANING_DIALECT,
    strict: bool = False,
) -> IngestResult:
    """Import CSV files whose columns come in any order and whose quoted fields may span lines.

    Raises ``MissingColumnError`` before anything is written if a file lacks a standard column.
    """
    dialect = replace(dialect, by_header=True, multi_line=True)
    return ingest(
        read_records(spark, input_location, dialect),
        output_folder,
        dialect=dialect,
        strict=strict,
    )


def quarantine(invalid_df: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite the quarantine in ``output_folder`` with the invalid records, raw bytes intact, and return it."""
    return publish(invalid_df, output_folder, QUARANTINE_OUTPUT, "parquet")
