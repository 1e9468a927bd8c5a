"""Shared streaming job components: checkpointing, atomic commits and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillworks.session import session_defaults
from tillworks.sources import storage
from tillworks.sources.snapshots import Partitions, SnapshotStore

# State that never expires outgrows the heap, so use RocksDB unless the session configures another provider.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that store output and checkpoints in ``folder`` and resume from there on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> Iterator[DataStreamWriter]:
        """Yield a writer for each streaming query. Later queries may read the output of earlier ones."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        for query_index, writer in enumerate(self.writers(stream_df)):
            self._start(
                query_index, writer.trigger(availableNow=True)
            ).awaitTermination()
        return self.result()

    def follow(
        self, stream_df: DataFrame, interval: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Start and return the queries, which run on a processing-time trigger until stopped."""
        writers = enumerate(self.writers(stream_df))
        return [
            self._start(query_index, writer.trigger(processingTime=interval))
            for query_index, writer in writers
        ]

    def _start(self, query_index: int, writer: DataStreamWriter) -> StreamingQuery:
        with session_defaults(self.spark, STATE_STORE_DEFAULTS):
            return writer.option(
                "checkpointLocation",
                storage.join_path(self.folder, f"checkpoint-{query_index}"),
            ).start()


class SnapshotJob(StreamJob):
    """Base class for jobs that atomically update the snapshot tables in ``schemas`` on each micro-batch."""

    schemas: Mapping[str, StructType]

    @abstractmethod
    def apply(self, store: SnapshotStore, batch_df: DataFrame) -> dict[str, Partitions]:
        """Write a micro-batch's changes and return the updated partitions of each table.

        Must be idempotent, because Spark may replay the last batch after a restart.
        """

    def open_store(self) -> SnapshotStore:
        """Open the snapshot store at its latest commit."""
        return SnapshotStore(self.spark, self.folder, self.schemas)

    def committing(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that applies each micro-batch and commits its changes atomically."""
        store = self.open_store()

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            store.commit(self.apply(store, batch_df), batch_id=batch_id)

        return stream_df.writeStream.foreachBatch(commit_batch)


class AggregationJob(SnapshotJob):
    """Base class for jobs that aggregate by period and dimension, overwriting the totals on each micro-batch."""

    totals_schema: StructType

    @property
    def schemas(self) -> Mapping[str, StructType]:
        return {"totals": self.totals_schema}

    def apply(self, store: SnapshotStore, batch_df: DataFrame) -> dict[str, Partitions]:
        return {"totals": store.write("totals", batch_df)}

    def committing(self, stream_df: DataFrame) -> DataStreamWriter:
        return super().committing(stream_df).outputMode("complete")

    def result(self) -> DataFrame:
        return self.open_store().read("totals")


def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``change_id``, regardless of how late the duplicates arrive.

    ``dropDuplicates`` shuffles all rows with the same key to one task, so each Arrow batch is deduplicated
    locally first. This prevents skew when a change is redelivered many times.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["change_id"].to_numpy(), return_index=True)[1]
            )

    return changes_df.mapInArrow(
        deduplicate_arrow_batches, changes_df.schema
    ).dropDuplicates(["change_id"])
