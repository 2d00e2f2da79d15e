"""Spark session creation and recommended settings for the jobs."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot join key even when the next step groups by the same key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Streams accept arbitrarily late data, so their state must be stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Runtime defaults, applied only if not set at submit time.
RECOMMENDED_SETTINGS = {
    **SKEW_SETTINGS,
    **STATE_SETTINGS,
    # IDs and ratings compress very well in Parquet, so base broadcast decisions on estimated in-memory size.
    "spark.sql.sources.fileCompressionFactor": "5",
}

_MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Number of active settings_applied blocks, across all threads, that use each (session, setting) pair.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. ``settings`` and ``spark-submit --conf`` override the recommended values."""
    builder = SparkSession.builder.appName("reelkin").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return tune(builder.config(map=dict(settings or {})).getOrCreate())


def tune(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings without overriding those set at session startup."""
    startup_conf = spark.sparkContext.getConf()
    for name, value in RECOMMENDED_SETTINGS.items():
        if not startup_conf.contains(name):
            spark.conf.set(name, value)
    prepare_workers(spark)
    return spark


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime ``settings`` without overriding those already set on the session."""
    with _setting_ref_counts_lock:
        managed = [
            name
            for name in settings
            if _setting_ref_counts[spark, name] or spark.conf.get(name, None) is None
        ]
        for name in managed:
            spark.conf.set(name, settings[name])
            _setting_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for name in managed:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session for Python workers.

    Cap the Arrow batch size unless a limit is already set, because an executor and its worker each hold several
    copies of a batch. In local mode, also add this package to the workers' ``PYTHONPATH`` in case it is not installed.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_SETTING, "8m")
    if is_local(spark):
        worker_env = spark.sparkContext.environment
        python_paths = [
            *worker_env.get("PYTHONPATH", "").split(os.pathsep),
            str(Path(__file__).resolve().parents[1]),
        ]
        worker_env["PYTHONPATH"] = os.pathsep.join(
            filter(None, dict.fromkeys(python_paths))
        )


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a high fan-out stage, which adaptive execution would give too few partitions."""
    cores = spark.sparkContext.defaultParallelism
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_local(spark):
        # On a single machine, shuffle file overhead would dominate with Spark's default of 200 partitions.
        partitions = min(partitions, 2 * cores)
    return max(partitions, cores)
