"""Incremental index of line hashes that tracks duplicates, stored as LSM-style levels of sorted runs.

A run is a Parquet table bucketed and sorted by hash, so a sort-merge join only needs to shuffle the new batch. Each
hash appears in exactly one run. When a level is full, its runs are compacted into one run at the next level, so each
batch joins against a logarithmic number of runs. Each run also has a much smaller table of duplicates from its batches.
"""

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, lit

from tillworks.llm.texts import shuffle_partitions
from tillworks.sources import storage

# Per line: the document count and maximum doc_id in the batch where it first appeared.
_RUN = "line_hash binary, first_docs long, first_keeper long"
_REPEATS_SCHEMA = "line_hash binary, first_docs long, later_docs long, keeper long"


class LineRuns:
    """Sorted runs in ``folder``, either new or resumed from an earlier session. Concurrent writers are not supported.

    Use as a context manager: runs are registered in the session catalog so that Spark knows their bucketing, and are
    unregistered on exit. Runs superseded by compaction stay on disk until the folder's owner expires them.
    """

    def __init__(self, spark: SparkSession, folder: str, runs_per_level: int = 3):
        if runs_per_level < 2:
            raise ValueError("A level must take at least two runs")
        self.spark = spark
        self.folder = folder
        self.runs_per_level = runs_per_level
        latest_commit = storage.find_last_matching_name(
            spark, self._path("commits"), "*.json"
        )
        state = (
            json.loads(storage.read_text(spark, self._path("commits", latest_commit)))
            if latest_commit
            else {}
        )
        self.batches: int = state.get("batches", 0)
        self.buckets: int = state.get("buckets", shuffle_partitions(spark))
        self.levels: dict[str, int] = state.get("levels", {})
        self._in_catalog: set[str] = set()

    def __enter__(self) -> "LineRuns":
        return self

    def __exit__(self, *_) -> None:
        while self._in_catalog:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._in_catalog.pop()}")

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Add the (doc_id, line_hash) rows of previously unseen documents as batch ``batch_id`` (zero-based).

        Commits are atomic and already committed batches are skipped, so an interrupted job can safely be rerun.
        """
        if batch_id > self.batches:
            raise ValueError(
                f"Batch {self.batches} must be added before batch {batch_id}"
            )
        if batch_id < self.batches:
            return
        aggregates = count_distinct("doc_id").alias("docs"), F.max("doc_id").alias(
            "keeper"
        )
        batch = lines.groupBy("line_hash").agg(*aggregates)
        runs = [self._run(name).hint("merge") for name in self.levels]
        new_hashes = reduce(
            lambda acc, run: acc.join(run, "line_hash", "left_anti"), runs, batch
        )
        name = self._write_run(new_hashes)

        intra_batch = (
            self._run(name)
            .filter("first_docs > 1")
            .select("line_hash", "first_docs", lit(0), "first_keeper")
        )
        cross_batch = (
            batch.join(run, "line_hash").select(
                "line_hash", "first_docs", "docs", greatest("keeper", "first_keeper")
            )
            for run in runs
        )
        self._write_repeats(name, reduce(DataFrame.union, cross_batch, intra_batch))
        self._commit(self._compacted({**self.levels, name: 0}))

    def frequent(self, min_docs: int) -> DataFrame:
        """Return (line_hash, keeper) for lines in at least ``min_docs`` (>= 2) documents; keeper is the max doc_id."""
        duplicates = self._repeats(list(self.levels))
        return duplicates.filter(
            col("first_docs") + col("later_docs") >= min_docs
        ).select("line_hash", "keeper")

    def _compacted(self, levels: dict[str, int]) -> dict[str, int]:
        """Compact level 0 if it is full, cascading in the same pass to each higher level the merged run would fill."""
        to_merge, target = [], 0
        while (
            len(runs := [name for name in levels if levels[name] == target])
            + bool(to_merge)
            >= self.runs_per_level
        ):
            to_merge, target = to_merge + runs, target + 1
        if not to_merge:
            return levels
        name = self._write_run(reduce(DataFrame.union, map(self._run, to_merge)))
        self._write_repeats(name, self._repeats(to_merge))
        return {
            **{run: level for run, level in levels.items() if run not in to_merge},
            name: target,
        }

    def _commit(self, levels: dict[str, int]) -> None:
        state = json.dumps(
            {"batches": self.batches + 1, "buckets": self.buckets, "levels": levels}
        )
        tmp_path = self._path("commits", f"{uuid.uuid4().hex}.draft")
        storage.write_text_atomically(
            self.spark,
            self._path("commits", f"{self.batches:010d}.json"),
            state,
            draft=tmp_path,
        )
        self.batches, self.levels = self.batches + 1, levels

    def _run(self, name: str) -> DataFrame:
        if name not in self._in_catalog:
            fs, path = storage.resolve_path(self.spark, self._path(name, "hashes"))
            location = (
                fs.makeQualified(path)
                .toString()
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({_RUN}) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            self._in_catalog.add(name)
        return self.spark.table(name)

    def _write_run(self, hashes: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        storage.make_folder(self.spark, self._path(name, "hashes"))
        hashes.toDF(*self._run(name).columns).repartition(
            self.buckets, "line_hash"
        ).write.insertInto(name)
        return name

    def _repeats(self, names: list[str]) -> DataFrame:
        df = self.spark.read.schema(_REPEATS_SCHEMA).parquet(
            *(self._path(name, "repeats") for name in names)
        )
        agg_funcs = {"first_docs": F.max, "later_docs": F.sum, "keeper": F.max}
        return df.groupBy("line_hash").agg(
            *(func(column).alias(column) for column, func in agg_funcs.items())
        )

    def _write_repeats(self, name: str, duplicates: DataFrame) -> None:
        renamed = duplicates.toDF("line_hash", "first_docs", "later_docs", "keeper")
        renamed.withColumn("later_docs", col("later_docs").cast("long")).write.parquet(
            self._path(name, "repeats")
        )

    def _path(self, *parts: str) -> str:
        return storage.join_path(self.folder, *parts)
