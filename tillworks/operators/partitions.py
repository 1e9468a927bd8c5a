"""Partitioning for stages that need far more time or memory per row than the stored size suggests."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, grouping, isnull, lit

from tillworks.operators.joins import HOT_KEY_THRESHOLD, SAMPLE_FRACTION

# With a dozen aggregates each, this many groups produce a hash table of about 50 MB.
ROWS_PER_TASK = 250_000


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would use at most half of them. Large inputs are never shuffled.

    Call this directly on the scan, before parsing or formatting CSV.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def repartition_by_keys(df: DataFrame, keys: list[str], num_tasks: float) -> DataFrame:
    """Repartition by ``keys`` into ``num_tasks`` partitions, at least one per core. No-op if one task is enough.

    Adaptive query execution sizes tasks by compressed bytes, but the in-memory hash table can be twenty times larger.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(max(num_cores, math.ceil(num_tasks)), *keys)
        if num_tasks > 1
        else df
    )


def aggregate_high_cardinality(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which groups by a nearly unique ``key``, while keeping task sizes bounded.

    Hot keys skip the repartition, which would send each to a single task, and rely on map-side aggregation instead.
    The task count and hot keys are estimated by sampling, which never affects the result.
    """
    sample_df = df.select(key).sample(SAMPLE_FRACTION, seed=0)
    estimated_tasks = count("*") / SAMPLE_FRACTION / ROWS_PER_TASK
    sizes_df = sample_df.rollup(key).agg(
        estimated_tasks.alias("tasks"), grouping(key).alias("is_total")
    )
    large_groups = sizes_df.filter(col("tasks") > HOT_KEY_THRESHOLD).collect()
    num_tasks = max((row.tasks for row in large_groups), default=0)
    hot_keys = [row[key] for row in large_groups if not row.is_total]
    if not hot_keys:
        return aggregate(repartition_by_keys(df, [key], num_tasks))
    is_hot = coalesce(col(key).isin(hot_keys), isnull(key) & lit(None in hot_keys))
    return aggregate(repartition_by_keys(df.filter(~is_hot), [key], num_tasks)).union(
        aggregate(df.filter(is_hot))
    )
