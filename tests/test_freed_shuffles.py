"""Test that operations run for every streaming micro-batch clean up their shuffle files."""

import os
import time
from contextlib import contextmanager

from reelkin.sources.lookup import KeyFilter
from reelkin.sources.store import Store


@contextmanager
def no_shuffle_left(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        names = (
            name
            for local_dir in local_dirs
            for _, _, names in os.walk(local_dir)
            for name in names
        )
        return {
            name
            for name in names
            if name.startswith("shuffle_") and name.endswith(".data")
        }

    initial_files = list_shuffle_files()
    yield
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files


def test_key_filter_cleans_up_shuffle_files(spark):
    with no_shuffle_left(spark):
        key_filter = KeyFilter.of(spark.range(5000))
    assert spark.range(5000).filter(key_filter.condition).count() == 5000


def test_bucketed_write_cleans_up_shuffle_files(spark, tmp_path):
    store = Store(spark, str(tmp_path), bucket_bytes=10_000)
    with no_shuffle_left(spark), store.commit("rows") as commit:
        commit.append(
            "rows", spark.range(5000).selectExpr("xxhash64(id) AS id"), order=["id"]
        )
    assert list(tmp_path.glob("data/*/bucket=*"))
    assert store.read("rows").count() == 5000
