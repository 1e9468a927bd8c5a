"""Ingest CSV exports as they arrive."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, StringType, StructType

from tillworks.functions.measures import money_total
from tillworks.functions.rules import is_anomaly
from tillworks.operators.partitions import ensure_min_parallelism
from tillworks.plans.batch.ingest import QUARANTINE_OUTPUT
from tillworks.schema import MALFORMED_RECORD_SCHEMA, ORDER_LINE_SCHEMA, build_schema
from tillworks.sources import storage
from tillworks.sources.export_files import (
    select_file_lines,
    parse_and_store,
    with_record_ids,
    clear_valid_record_content,
)
from tillworks.sources.order_csv import parse_records
from tillworks.sources.tables import MICRO_BATCH_BYTES, create_file_stream_reader
from tillworks.sources.workspace import staging
from tillworks.streaming.job import StreamJob

LINES_TABLE = "lines"
INGESTED_LINE_SCHEMA = build_schema(
    ORDER_LINE_SCHEMA, file_name=StringType(), is_anomaly=BooleanType()
)


def stream_export_files(
    spark: SparkSession, folder: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Stream the raw lines of CSV files arriving in ``folder``, as input for :class:`ExportIngest`."""
    return select_file_lines(
        create_file_stream_reader(spark, batch_bytes).text(str(folder))
    )


class ExportIngest(StreamJob):
    """Append typed order lines with anomaly flags to one table and malformed records to a quarantine table.

    Accepts a stream of archived records or one from :func:`stream_export_files`. Each micro-batch is parsed
    once and written in a single pass to its own partition in each table. Replaying a batch after a restart
    overwrites those partitions, so writes are idempotent.
    """

    def writers(self, stream: DataFrame) -> Iterator[DataStreamWriter]:
        for table in (LINES_TABLE, QUARANTINE_OUTPUT):
            storage.make_folder(self.spark, self._path(table))
        append_batch = (
            self._append_files if "block" in stream.columns else self._append_records
        )
        yield stream.writeStream.foreachBatch(append_batch)

    def lines(self) -> DataFrame:
        """Return the order lines ingested so far."""
        return self._read(LINES_TABLE, INGESTED_LINE_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return the malformed records and non-standard headers quarantined so far."""
        return self._read(QUARANTINE_OUTPUT, MALFORMED_RECORD_SCHEMA)

    def result(self) -> DataFrame:
        """Return loaded and rejected counts per file, with the anomaly count and revenue of the loaded records."""
        rejected = (
            self.quarantined()
            .filter(col("reason") != "header")
            .select("file_name", "reason")
        )
        records = self.lines().unionByName(rejected, allowMissingColumns=True)
        return records.groupBy("file_name").agg(
            count_if(isnull("reason")).alias("loaded"),
            count("reason").alias("rejected"),
            count_if("is_anomaly").alias("anomalies"),
            money_total("sales").alias("revenue"),
        )

    def _append_records(self, records: DataFrame, batch_id: int) -> None:
        self._write(
            clear_valid_record_content(parse_records(ensure_min_parallelism(records))),
            batch_id,
        )

    def _append_files(self, lines: DataFrame, batch_id: int) -> None:
        with staging(self.spark, "ingest") as stager:
            valid, malformed = parse_and_store(with_record_ids(lines), stager)
            self._write(
                valid.unionByName(malformed, allowMissingColumns=True), batch_id
            )

    def _write(self, parsed: DataFrame, batch_id: int) -> None:
        target_table = when(isnull("reason"), LINES_TABLE).otherwise(QUARANTINE_OUTPUT)
        routed = parsed.withColumns(
            {"is_anomaly": is_anomaly(), "table": target_table, "batch": lit(batch_id)}
        )
        writer = routed.write.partitionBy("table", "batch").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(storage.join_path(self.folder, "records"))

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self._path(table))
            .select(*schema.names)
        )

    def _path(self, table: str) -> str:
        return storage.join_path(self.folder, "records", f"table={table}")
