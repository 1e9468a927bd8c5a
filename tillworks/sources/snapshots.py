"""Parquet tables with partition-level updates and atomic multi-table commits.

Each partition is an immutable folder. A versioned commit file maps partitions to folders and records the job's
progress. Readers use the latest commit, so uncommitted data from an interrupted job is never visible. File
discovery and data skipping are left to Spark and Parquet. A store supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillworks.sources import storage

# The partition column; values may contain letters, digits and hyphens. Tables without it have a single partition.
PARTITION = "part"
DEFAULT_PARTITION = "all"

# Maps each partition name to its folder.
Partitions = dict[str, str]


class SnapshotStore:
    """A snapshot of the tables in ``folder``, pinned to the latest commit when opened and advanced by its own commits."""

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, StructType]
    ):
        self.spark = spark
        self.folder = folder
        self.schemas = schemas
        self.version = self._newest_version()
        latest_commit = (
            json.loads(storage.read_text(spark, self._commit_path(self.version)))
            if self.version
            else {}
        )
        self.partitions: dict[str, Partitions] = (
            latest_commit["partitions"]
            if latest_commit
            else {table: {} for table in schemas}
        )
        self.progress: dict[str, Any] = latest_commit.get("progress", {})

    def read(self, table: str, partitions: Partitions | None = None) -> DataFrame:
        """Read the table, or only the given partitions, which may be uncommitted."""
        folders = (
            self.partitions[table] if partitions is None else partitions
        ).values()
        return self.spark.read.schema(self.schemas[table]).parquet(
            *map(self._data_path, folders)
        )

    def write(self, table: str, df: DataFrame) -> Partitions:
        """Write new partitions for the table and return them. They are not visible in the table until committed."""
        name = f"{table}-{self.version + 1}-{uuid.uuid4().hex}"
        typed_columns = [
            col(field.name).cast(field.dataType) for field in self.schemas[table]
        ]
        if PARTITION not in df.columns:
            df.select(*typed_columns).write.parquet(
                self._data_path(f"{name}/{PARTITION}={DEFAULT_PARTITION}")
            )
        else:
            df.select(*typed_columns, PARTITION).write.partitionBy(PARTITION).parquet(
                self._data_path(name)
            )
        folders = storage.names(self.spark, self._data_path(name), f"{PARTITION}=*")
        return {
            folder.removeprefix(f"{PARTITION}="): f"{name}/{folder}"
            for folder in folders
        }

    def commit(self, tables: Mapping[str, Partitions], **progress: Any) -> None:
        """Atomically replace each given table's full set of partitions and record ``progress``."""
        state = {
            "partitions": {**self.partitions, **tables},
            "progress": {**self.progress, **progress},
        }
        temp_path = storage.join_path(
            self.folder, "commits", f"{uuid.uuid4().hex}.draft"
        )
        storage.write_text_atomically(
            self.spark,
            self._commit_path(self.version + 1),
            json.dumps(state),
            draft=temp_path,
        )
        self.version, self.partitions, self.progress = (
            self.version + 1,
            state["partitions"],
            state["progress"],
        )

    def unused_folders(self) -> list[str]:
        """List partition folders not referenced by the current commit. Retention and deletion are left to the caller."""
        referenced = {
            folder
            for partitions in self.partitions.values()
            for folder in partitions.values()
        }
        on_disk = storage.names(
            self.spark, storage.join_path(self.folder, "data"), f"*/{PARTITION}=*"
        )
        return [
            self._data_path(folder) for folder in on_disk if folder not in referenced
        ]

    def _newest_version(self) -> int:
        """Find the latest commit version by exponential search, which relies on versions being contiguous."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _data_path(self, name: str) -> str:
        return storage.join_path(self.folder, "data", name)

    def _commit_path(self, version: int) -> str:
        return storage.join_path(self.folder, "commits", f"{version:010d}.json")
