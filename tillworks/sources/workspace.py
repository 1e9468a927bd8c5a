"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Stager = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's configured folder for intermediate results.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique staging path in the shared folder."""
    return storage.join_path(get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary subfolder in the shared folder and delete only that subfolder on exit."""
    folder = new_staging_path(spark, purpose)
    fs, path = storage.resolve_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Best for results that are read in full."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def stage(df: DataFrame, path: str) -> DataFrame:
    """Materialize ``df`` as a new Parquet table. Best for wide results that benefit from column pruning."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stager]:
    """Yield a function that stages any number of intermediate tables, all of which are deleted on exit."""
    with temporary_folder(spark, purpose) as folder:
        yield lambda df: stage(df, storage.join_path(folder, uuid.uuid4().hex))
