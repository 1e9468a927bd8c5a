"""Skew-resistant joins using key salting, and broadcast joins guarded by a row count."""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

# With a few key and numeric columns, this many rows produce a hash table of about 50 MB.
MAX_BROADCAST_ROWS = 500_000

SAMPLE_FRACTION = 0.01
# Fractions of an average shuffle partition: the size above which a key is hot, and the target size of a salt bucket.
# Buckets are hash-partitioned, so they must be small enough for several to share a partition without causing skew.
HOT_KEY_THRESHOLD = 1 / 4
SALT_BUCKET_SIZE = 1 / 16


def fits_broadcast(stored: DataFrame) -> bool:
    """Return whether a narrow table is small enough to broadcast. Runs a count, so it should be materialized."""
    broadcast_enabled = (
        stored.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return broadcast_enabled and stored.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough; otherwise return it unchanged."""
    return broadcast(stored) if fits_broadcast(stored) else stored


class Lookup:
    """A lookup table with one row per join key, prepared for the key distribution of ``keys_from``.

    Hot keys, including null, are salted. More frequent keys get more salts, and only the lookup rows of hot keys
    are replicated. Adaptive query execution also splits skewed joins, but not those that read directly from an
    aggregate, as these often do. Hot keys are detected by sampling, which never affects the result.

    Set ``stored`` for a narrow, materialized table: it is counted first and broadcast instead if it is small.
    """

    def __init__(
        self, table: DataFrame, key: str, keys_from: DataFrame, stored: bool = False
    ):
        use_broadcast = stored and fits_broadcast(table)
        self.table = broadcast(table) if use_broadcast else table
        self.key = key
        self.salts = None if use_broadcast else _salt_counts(keys_from, key)

    def join(self, df: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Inner- or left-join ``df`` to the lookup table. Each row's salt is derived from its ``spread_by`` column."""
        if self.salts is None:
            return df.join(self.table, self.key, how)
        salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), self.salts))
        replicated_df = self.table.withColumn(
            "_salt", explode(sequence(lit(0), self.salts - 1))
        )
        return salted_df.join(replicated_df, [self.key, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Join ``df`` to a single-use :class:`Lookup`. ``keys_from`` is a cheaper table to scan for the same keys."""
    return Lookup(lookup_df, key, df if keys_from is None else keys_from, stored).join(
        df, spread_by, how
    )


def _salt_counts(df: DataFrame, key: str) -> Column | None:
    """Return an expression for each key's salt count (a power of four), or None if there are no hot keys."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = df.select(key).sample(SAMPLE_FRACTION, seed=0)
    counts_df = sample_df.rollup(key).agg(
        count("*").alias("size"), grouping(key).alias("is_total")
    )
    max_hot_keys = math.ceil(num_partitions / HOT_KEY_THRESHOLD)
    top_counts = counts_df.orderBy(desc("is_total"), desc("size")).take(
        1 + max_hot_keys
    )

    keys_by_salt_count = defaultdict(list)
    for row in top_counts[1:]:
        relative_size = row.size / top_counts[0].size * num_partitions
        if relative_size > HOT_KEY_THRESHOLD:
            keys_by_salt_count[
                4 ** math.ceil(math.log(relative_size / SALT_BUCKET_SIZE, 4))
            ].append(row[key])
    if not keys_by_salt_count:
        return None
    salt_count_exprs = (
        when(coalesce(col(key).isin(keys), isnull(key) & lit(None in keys)), salt_count)
        for salt_count, keys in keys_by_salt_count.items()
    )
    return coalesce(*salt_count_exprs, lit(1))
