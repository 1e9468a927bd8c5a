"""Copy-on-write upserts of order lines, keyed by ``row_id``, in which the highest ``change_id`` wins."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    shiftright,
    struct,
)

from tillworks.operators.joins import fits_broadcast
from tillworks.sources.snapshots import PARTITION, Partitions, SnapshotStore
from tillworks.sources.workspace import staging

# A range of 2**24 sequential ids is about 0.5 GB of order lines. Ranges widen as needed to stay within MAX_RANGES.
MIN_RANGE_BITS = 24
MAX_RANGES = 20_000
# Sparse ids also widen the ranges: a write may create this many new ones, plus one per million rows.
NEW_RANGES = 16


@dataclass(frozen=True)
class PartitionLayout:
    """The target partitioning for a set of changes.

    ``partition`` computes a row's partition name, and ``renamed`` maps an existing partition's name to its name in
    this layout. ``nearby`` holds the existing partitions that may contain a version of a changed line.
    """

    partition: Column
    nearby: Partitions
    renamed: Callable[[str], str] = str


def by_id_range(rows: DataFrame, stored: Partitions) -> PartitionLayout:
    """Build a layout partitioned by ``row_id`` range, naming each partition by its width in bits and its index."""

    def remap_name(name: str) -> str:
        stored_bits, range_index = map(int, name.split("-", 1))
        return f"{bits}-{range_index >> (bits - stored_bits)}"

    max_new_ranges = NEW_RANGES + rows.count() // 1_000_000
    for bits in range(
        max((int(name.split("-")[0]) for name in stored), default=MIN_RANGE_BITS), 64, 2
    ):
        partition, existing = concat_ws(
            "-", lit(bits), shiftright("row_id", bits)
        ), set(map(remap_name, stored))
        limit = min(len(existing) + max_new_ranges, MAX_RANGES)
        touched = {
            name for (name,) in rows.select(partition).distinct().take(limit + 1)
        }
        if len(existing | touched) <= limit:
            break
    return PartitionLayout(
        partition,
        {name: stored[name] for name in stored if remap_name(name) in touched},
        remap_name,
    )


@dataclass(frozen=True)
class Upsert:
    """An upsert plan: the ``accepted`` changes, each with its ``replaced`` row or null, and ``touched`` partitions."""

    accepted: DataFrame
    touched: set[str]
    layout: PartitionLayout

    def rewritten(self, store: SnapshotStore, table: str) -> DataFrame:
        """Return the merged contents of the touched partitions, clustered by ``row_id``.

        A single shuffle both clusters the rows and co-locates each replaced row with its tombstone.
        """
        to_rewrite = {
            name: folder
            for name, folder in store.partitions[table].items()
            if self._is_touched(name)
        }
        existing_df = store.read(table, to_rewrite).withColumns(
            {PARTITION: self.layout.partition, "_role": lit("stored")}
        )
        accepted_df = self.accepted.withColumn("_role", lit("accepted")).select(
            *existing_df.columns
        )
        tombstones_df = self.accepted.filter(isnotnull("replaced")).select(
            "row_id", f"replaced.{PARTITION}", lit("removal").alias("_role")
        )
        combined_df = existing_df.union(accepted_df).unionByName(
            tombstones_df, allowMissingColumns=True
        )
        has_tombstone = bool_or(col("_role") == "removal").over(
            Window.partitionBy(PARTITION, "row_id")
        )
        clustered_df = combined_df.repartitionByRange(PARTITION, "row_id").withColumn(
            "_removed", has_tombstone
        )
        return clustered_df.filter("_role = 'accepted' OR NOT _removed").drop(
            "_role", "_removed"
        )

    def write(self, store: SnapshotStore, table: str) -> Partitions:
        """Write the touched partitions and return all partitions of the updated table, without committing."""
        unchanged = {
            name: folder
            for name, folder in store.partitions[table].items()
            if not self._is_touched(name)
        }
        return unchanged | store.write(table, self.rewritten(store, table))

    def _is_touched(self, stored_name: str) -> bool:
        return self.layout.renamed(stored_name) in self.touched


def newest_versions(changes: DataFrame) -> DataFrame:
    """Return the latest change per ``row_id``. Using an aggregate deduplicates hot keys before the shuffle."""
    version = struct(*(name for name in changes.columns if name != "row_id"))
    return (
        changes.groupBy("row_id")
        .agg(max_by(version, "change_id").alias("newest"))
        .select("row_id", "newest.*")
    )


@contextmanager
def planned_upsert(
    store: SnapshotStore,
    table: str,
    changes: DataFrame,
    recall: Sequence[str] = (),
    lay_out: Callable[[DataFrame, Partitions], PartitionLayout] = by_id_range,
) -> Iterator[Upsert | None]:
    """Yield a plan to upsert ``changes``, or None if the table already has the same or newer versions.

    The changes are read once. An existing row with a null ``change_id`` is older than any change. ``recall`` lists
    extra columns to include in ``replaced``. Only partitions that gain or lose a row are rewritten, so corrections to
    recent lines leave historical partitions untouched. The plan is only valid inside the ``with`` block.
    """
    with staging(store.spark, "upsert") as stage:
        latest_df = stage(newest_versions(changes))
        layout = lay_out(latest_df, store.partitions[table])
        existing_df = store.read(table, layout.nearby).withColumn(
            PARTITION, layout.partition
        )
        versions_df = existing_df.select(
            "row_id", struct("change_id", PARTITION, *recall).alias("replaced")
        )
        incoming_df = latest_df.withColumn(PARTITION, layout.partition)
        if layout.nearby:
            is_newer = isnull("replaced.change_id") | (
                col("change_id") > col("replaced.change_id")
            )
            accepted_df = stage(
                incoming_df.join(
                    _prefilter_by_ids(versions_df, latest_df.select("row_id")),
                    "row_id",
                    "left",
                ).filter(is_newer)
            )
        else:
            accepted_df = incoming_df.withColumn(
                "replaced", lit(None).cast(versions_df.schema["replaced"].dataType)
            )

        partitions_df = (
            accepted_df.select(explode(array(PARTITION, f"replaced.{PARTITION}")))
            .dropna()
            .distinct()
        )
        touched = {name for (name,) in partitions_df.collect()}
        yield Upsert(accepted_df, touched, layout) if touched else None


def _prefilter_by_ids(versions_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Reduce the shuffle: push the min/max of ``ids`` down to Parquet, then semi-join if they can be broadcast."""
    min_id, max_id = ids.agg(F.min("row_id"), F.max("row_id")).first()
    in_range_df = versions_df.filter(col("row_id").between(min_id, max_id))
    return (
        in_range_df.join(broadcast(ids), "row_id", "left_semi")
        if fits_broadcast(ids)
        else in_range_df
    )
