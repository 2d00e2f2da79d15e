"""Collect Spark input and shuffle metrics for a block of code from the test session's event log."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    task_seconds: float = 0
    failed_fetches: int = 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield aggregate metrics for tasks that finish inside the block. The values are populated on exit."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    totals = JobMetrics()
    with log_path.open() as log:
        listener_bus.waitUntilEmpty()
        log.seek(0, os.SEEK_END)
        yield totals
        listener_bus.waitUntilEmpty()
        events = [
            json.loads(line)
            for line in log
            if '"SparkListenerTaskEnd"' in line[:40] and line.endswith("\n")
        ]
        totals.failed_fetches = sum(
            event["Task End Reason"]["Reason"] == "FetchFailed" for event in events
        )
        for metrics in (
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ):
            totals.read_rows += metrics["Input Metrics"]["Records Read"]
            totals.shuffled_rows += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            totals.task_seconds += metrics["Executor Run Time"] / 1000
