"""Simulate worker loss by invalidating the shuffle output of running jobs."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

from tests.measuring import work_done


@contextmanager
def shuffle_output_lost(spark: SparkSession, every_jobs: int = 7) -> Iterator[None]:
    """Mark the session's host as lost every ``every_jobs`` jobs in the block, then assert a fetch failure occurred."""
    sc = spark.sparkContext._jsc.sc()
    stop_event = Event()
    scheduler = sc.dagScheduler()
    host = sc.env().blockManager().blockManagerId().host()

    def inject_worker_failures() -> None:
        last_job_count = scheduler.numTotalJobs()
        while not stop_event.wait(0.005):
            if (job_count := scheduler.numTotalJobs()) >= last_job_count + every_jobs:
                scheduler.workerRemoved("worker", host, "made up for the test")
                last_job_count = job_count

    with work_done(spark) as metrics, ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert metrics.failed_fetches
