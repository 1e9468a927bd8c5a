"""Capture executed plans and metrics, including those of writes, from the Spark event log."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

PYTHON_OPERATORS = r"\w*(?:Python|Pandas|InArrow)"
ALL_PAIRS_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin"


class ExecutionMetrics:
    """Executed physical plans and the output row counts of their operators."""

    def __init__(self):
        self.nodes: list[dict] = []
        self.metrics: dict[int, int] = {}
        self.task_peaks: dict[int, int] = {}

    def add(self, event: dict) -> None:
        stack = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        while stack:
            self.nodes.append(stack.pop())
            stack += self.nodes[-1]["children"]
        for metric in event.get("Stage Info", {}).get("Accumulables", []):
            if metric["Name"] == "number of output rows":
                self.metrics[metric["ID"]] = int(metric["Value"])
        for metric in event.get("Task Info", {}).get("Accumulables", []):
            if metric["Name"] == "number of output rows":
                self.task_peaks[metric["ID"]] = max(
                    self.task_peaks.get(metric["ID"], 0), int(metric["Update"])
                )

    def operators(self, pattern: str) -> set[str]:
        """Return the names of operators whose description starts with a match for ``pattern``."""
        assert self.nodes
        return {
            node["nodeName"]
            for node in self.nodes
            if re.match(pattern, node["simpleString"])
        }

    def most_rows_in_a_task(self, pattern: str) -> int:
        """Return the peak per-task output row count of operators whose description matches ``pattern`` at the start."""
        nodes = [node for node in self.nodes if re.match(pattern, node["simpleString"])]
        return max(
            self.task_peaks.get(metric["accumulatorId"], 0)
            for node in nodes
            for metric in node["metrics"]
        )

    def scans(self, location_pattern: str) -> list[int]:
        """Return the output row count of each file scan whose location matches ``location_pattern``."""
        scan_nodes = [
            node
            for node in self.nodes
            if re.search(location_pattern, node["metadata"].get("Location", ""))
        ]
        accumulator_ids = {
            metric["accumulatorId"] for node in scan_nodes for metric in node["metrics"]
        }
        return [
            self.metrics[accumulator_id]
            for accumulator_id in accumulator_ids & self.metrics.keys()
        ]


@contextmanager
def recorded(spark, folder: Path) -> Iterator[ExecutionMetrics]:
    """Record what the session executes inside the block. The yielded metrics are populated only on exit."""
    metrics = ExecutionMetrics()
    log_dir = folder / f"events-{uuid.uuid4().hex}"
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    spark.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    try:
        yield metrics
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "test").open() as events:
        for event in events:
            metrics.add(json.loads(event))
