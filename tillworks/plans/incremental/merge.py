"""Upsert the change feed into a table of order lines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import LongType, StringType

from tillworks.operators.upsert import by_id_range, planned_upsert
from tillworks.schema import LINE_COLUMNS, ORDER_LINE_SCHEMA, build_schema
from tillworks.sources.snapshots import PARTITION, SnapshotStore

LINES_TABLE = "lines"
MERGED_LINE_SCHEMA = build_schema(
    ORDER_LINE_SCHEMA, change_id=LongType(), action=StringType()
)


class MergedLines:
    """Order lines stored in ``folder``, each with its latest ``change_id`` and merge action.

    ``action`` is ``kept``, ``inserted`` or ``updated``, relative to the initial load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = SnapshotStore(spark, folder, {LINES_TABLE: MERGED_LINE_SCHEMA})

    def start_from(self, lines: DataFrame) -> None:
        """Write the initial lines if the table does not exist yet."""
        if not self.store.version:
            partition_key = by_id_range(lines, {}).partition
            initial_lines = lines.withColumns(
                {
                    "change_id": lit(None),
                    "action": lit("kept"),
                    PARTITION: partition_key,
                }
            )
            self.store.commit(
                {LINES_TABLE: self.store.write(LINES_TABLE, initial_lines)}
            )

    def merge(self, feed: DataFrame) -> None:
        """Upsert the feed into the table. The operation is atomic and idempotent."""
        action = when(col("replaced.action") != "inserted", "updated").otherwise(
            "inserted"
        )
        with planned_upsert(
            self.store,
            LINES_TABLE,
            feed.select(*LINE_COLUMNS, "change_id"),
            recall=["action"],
        ) as upsert:
            if upsert:
                upsert_with_action = replace(
                    upsert, accepted=upsert.accepted.withColumn("action", action)
                )
                self.store.commit(
                    {LINES_TABLE: upsert_with_action.write(self.store, LINES_TABLE)}
                )

    def read(self) -> DataFrame:
        """Return the current order lines."""
        return self.store.read(LINES_TABLE)
