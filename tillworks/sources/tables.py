"""Readers for the input tables, each stored as ``<name>.parquet`` (a file or a folder) in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillworks.schema import TABLE_SCHEMAS
from tillworks.sources import storage

MICRO_BATCH_BYTES = 64 * 2**30
# By default Spark skips new files dated over a week before the latest one, as copied or backfilled files often are.
UNLIMITED_FILE_AGE = "3650000d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return storage.join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order lines, which are typed but not cleaned."""
    return read_table(spark, data_dir, "order_lines")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read the named table as a file stream, with about ``batch_bytes`` per micro-batch."""
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    pattern = storage.join_path(data_dir, f"{{{name}.parquet}}")
    return (
        create_file_stream_reader(spark, batch_bytes)
        .schema(TABLE_SCHEMAS[name])
        .parquet(pattern)
    )


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataStreamReader:
    """Create a reader that processes each file once regardless of age, with about ``batch_bytes`` per micro-batch."""
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
