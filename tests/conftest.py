"""Fixtures for the shared Spark session and the sample tables under ``TEST_DATA_DIR``."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelkin.scratch import scratch_scope
from reelkin.session import build_session
from reelkin.sources.store import Store
from tests.made_up import write_edge_case_tables

pytest.register_assert_rewrite("tests.brute_force", "tests.comparing")

UNLOGGED_EVENTS = [
    "SparkListenerStageSubmitted",
    "SparkListenerTaskStart",
    "SparkListenerJobStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Write a single uncompressed event log, which tests read to collect query metrics.
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
            # Reduce per-query overhead, which dominates runtime on inputs this small.
            "spark.buffer.pageSize": "2m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Fail on missing join keys instead of producing a Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            # Use a zone with daylight saving time to expose arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def started_queries(request, spark):
    """Run the queries for a module's selected tests concurrently, since a single query leaves most cores idle."""

    def run_query(query, input_dir):
        with scratch_scope(spark):
            return query(spark, input_dir).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module and (
            marker := item.get_closest_marker("result_of")
        ):
            input_dir = request.getfixturevalue(marker.kwargs.get("folder", "data_dir"))
            futures[item] = pool.submit(run_query, marker.kwargs["query"], input_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_table(request, started_queries):
    """Return the result of the query in the test's ``result_of`` marker as an Arrow table."""
    return started_queries[request.node].result()


@pytest.fixture
def result(result_table):
    """Return ``result_table`` as a pandas DataFrame."""
    return result_table.to_pandas()
