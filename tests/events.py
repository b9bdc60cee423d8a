"""Collect read, shuffle and write metrics for all Spark jobs in a code block, using a dedicated event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from indexfeed.storage import generate_unique_name


@dataclass
class ExecutionMetrics:
    """Spark job metrics. ``steps`` holds the description and per-task row counts of each plan node that output rows."""

    steps: list[tuple[str, list[int]]] = field(default_factory=list)
    rows_written: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0

    def tasks_of(self, *substrings: str) -> list[list[int]]:
        """Return per-task row counts for each plan node whose description contains all the given substrings."""
        return [
            row_counts
            for description, row_counts in self.steps
            if all(substring in description for substring in substrings)
        ]

    def rows_of(self, *substrings: str) -> list[int]:
        return sorted(map(sum, self.tasks_of(*substrings)))

    @property
    def raw_scans(self) -> list[int]:
        """The number of rows read by each scan of a raw table."""
        return self.rows_of("FileScan", ",code#")


@contextmanager
def recorded(spark: SparkSession, scratch: Path) -> Iterator[ExecutionMetrics]:
    """Yield an :class:`ExecutionMetrics` that is populated when the block exits."""
    log_dir = scratch / f"events-{generate_unique_name()}"
    metrics = ExecutionMetrics()
    log_dir.mkdir()
    jvm = spark.sparkContext._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    _populate_metrics(
        metrics,
        [json.loads(line) for line in (log_dir / "log").read_text().splitlines()],
    )


def _populate_metrics(metrics: ExecutionMetrics, events: list[dict]) -> None:
    node_descriptions = {}
    task_updates = {}
    totals = Counter()
    for event in events:
        if "sparkPlanInfo" in event:
            node_descriptions.update(_iter_row_counters(event["sparkPlanInfo"]))
        elif "Task Metrics" in event:
            totals.update(
                event["Task Metrics"]["Output Metrics"]
                | event["Task Metrics"]["Shuffle Write Metrics"]
            )
            for accumulator in event["Task Info"]["Accumulables"]:
                task_updates.setdefault(accumulator["ID"], []).append(
                    accumulator.get("Update")
                )
    metrics.steps = [
        (description, [int(count) for count in task_updates[acc_id]])
        for acc_id, description in node_descriptions.items()
        if acc_id in task_updates
    ]
    metrics.rows_written, metrics.rows_shuffled = (
        totals["Records Written"],
        totals["Shuffle Records Written"],
    )
    metrics.bytes_shuffled = totals["Shuffle Bytes Written"]


def _iter_row_counters(node: dict) -> Iterator[tuple[int, str]]:
    for metric in node["metrics"]:
        if metric["name"] == "number of output rows":
            yield metric["accumulatorId"], node["simpleString"]
    for child in node["children"]:
        yield from _iter_row_counters(child)
