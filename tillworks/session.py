"""Helpers for creating Spark sessions, applying per-job configuration and running independent actions concurrently."""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# These settings reduce the fixed per-query overhead that dominates in local mode. No job depends on them.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:InitialRAMPercentage=8 -Xmn600m -XX:MetaspaceSize=512m",
    "spark.buffer.pageSize": "2m",
    "spark.ui.enabled": False,
    "spark.ui.showConsoleProgress": False,
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": False,
    # Reuse generated code across queries.
    "spark.sql.artifact.isolation.enabled": False,
    "spark.sql.codegen.cache.maxEntries": 5_000,
    "spark.sql.codegen.useIdInClassName": False,
    # On a local file system, the default checkpoint file manager spawns several processes per file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def create_local_session(
    cores: int | str = "*", memory: str = "8g", shuffle_partitions: int = 8
) -> SparkSession:
    """Create a local-mode session. On a cluster, pass the cluster's session to the jobs instead."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tillworks")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", shuffle_partitions)
        .config(map=LOCAL_SETTINGS)
        .getOrCreate()
    )


def get_or_create_session() -> SparkSession:
    """Return the active session or the one configured by ``spark-submit``, falling back to a local session."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return create_local_session()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set, for the actions and streams started inside the block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent actions concurrently so that one action's small final stages do not leave the cluster idle.

    All actions finish before the results are returned or the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
