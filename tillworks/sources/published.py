"""Named outputs in a publication folder: CSV for analysts, JSON for applications, Parquet for Spark.

Each output is a folder of part files, so tasks can write it in parallel. Publishing overwrites the previous
output of the same name and leaves the rest of the publication folder unchanged.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.sources import storage

# Multiline CSV files are not splittable, so keep them small.
CSV_ROWS_PER_FILE = 500_000

_RUN_MARKER = "_RUN"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "csv": {**_CSV_DIALECT, "maxRecordsPerFile": CSV_ROWS_PER_FILE},
    "json": {"ignoreNullFields": False},
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": {**_CSV_DIALECT, "multiLine": True, "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


class NotPublishedError(FileNotFoundError):
    """Raised when an output is requested before a job has published it."""


@contextmanager
def publication(spark: SparkSession, folder: str) -> Iterator[None]:
    """Track a run that overwrites several outputs. Readers reject all outputs, old or new, until it succeeds."""
    marker = storage.join_path(folder, _RUN_MARKER)
    storage.write_text(spark, marker, "started")
    yield
    storage.write_text(spark, marker, "finished")


def publish(
    df: DataFrame,
    folder: str,
    name: str,
    file_format: str,
    *,
    partition_by: Sequence[str] = (),
    append: bool = False,
) -> DataFrame:
    """Write ``df`` to the output ``name``, overwriting unless ``append`` is set, and read the output back."""
    path = storage.join_path(folder, name)
    writer = df.write.format(file_format).options(
        **_WRITE_OPTIONS[file_format], partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).option(_SUCCESS_MARKER_OPTION, True).save(
        path, mode="append" if append else "overwrite"
    )
    return _read(df.sparkSession, path, file_format, df.schema)


def require_published(spark: SparkSession, folder: str, name: str) -> None:
    """Raise ``NotPublishedError`` if the output is missing, partially written or part of an unfinished run."""
    if not storage.exists(spark, storage.join_path(folder, name, "_SUCCESS")):
        raise NotPublishedError(
            f"{name} is missing from {folder} or unfinished; run the job that publishes it first"
        )
    marker = storage.join_path(folder, _RUN_MARKER)
    if storage.exists(spark, marker) and storage.read_text(spark, marker) != "finished":
        raise NotPublishedError(
            f"The run that replaces {name} in {folder} has not finished; wait or run it again"
        )


def read_published(
    spark: SparkSession, folder: str, name: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read the output ``name`` with its declared schema. Reject partial output from an interrupted job."""
    require_published(spark, folder, name)
    return _read(spark, storage.join_path(folder, name), file_format, schema)


def _read(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS[file_format])
        .load(path)
    )


def is_parquet(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the output ``name`` was last published as Parquet."""
    return (
        storage.find_last_matching_name(
            spark, storage.join_path(folder, name), "*.parquet"
        )
        is not None
    )
