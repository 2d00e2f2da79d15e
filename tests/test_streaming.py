"""Tests for exactly-once recovery and late data handling in streaming jobs."""

from contextlib import contextmanager
from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelkin.maintenance.upserts import RATINGS
from reelkin.sources import deliveries
from reelkin.sources.store import Store
from reelkin.sources.tables import SCHEMAS
from reelkin.streaming import loading, movies, running, users
from reelkin.streaming.running import await_all, stream_to_store
from tests.made_up import make_arrow_table, rated, rows_of


@pytest.fixture
def deliver(spark, tmp_path, store):
    """Return a function that writes rows to the input directory and runs a streaming job until it catches up."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def write_and_process(start_job, *rows):
        pq.write_table(
            make_arrow_table(rows, SCHEMAS["ratings"]),
            input_dir / f"{next(file_ids)}.parquet",
        )
        await_all(
            start_job(
                spark.readStream.schema(SCHEMAS["ratings"]).parquet(str(input_dir)),
                store,
            )
        )

    return write_and_process


@pytest.fixture(params=["before the commit", "after the commit"])
def interruption(request, monkeypatch):
    """Return a context manager that fails a stream's first micro-batch, before or after the commit."""

    def failing_apply_once(*args):
        if request.param == "after the commit":
            deliveries.apply_once(*args)
        raise ConnectionError

    @contextmanager
    def inject_failure():
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(running, "apply_once", failing_apply_once)
            yield

    return inject_failure


def test_interrupted_batch_is_applied_exactly_once(deliver, store, interruption):
    def start_job(ratings_df, store):
        return [
            stream_to_store(
                ratings_df, store, lambda commit, df: commit.append("all", df)
            )
        ]

    with interruption():
        deliver(start_job, rated(1, 1, 3.0))
    deliver(start_job, rated(2, 1, 3.0))
    assert rows_of(store.read("all").select("user_id")) == [(1,), (2,)]


def test_stream_state_and_table_stay_consistent_after_failure(
    spark, tmp_path, store, interruption
):
    def ingest_file(name, text):
        (tmp_path / "inbox").mkdir(exist_ok=True)
        (tmp_path / "inbox" / name).write_text(text)
        await_all(
            loading.start_loading(spark.readStream.text(str(tmp_path / "inbox")), store)
        )

    with interruption():
        ingest_file("first", "1::1::3\n2::1::3")
    ingest_file("second", "2::1::3\n3::1::3")
    assert rows_of(store.read(RATINGS).select("user_id")) == [(1,), (2,), (3,)]


def test_late_rating_merges_two_sessions(deliver, store):
    deliver(
        users.start_sessions,
        rated(1, 1, 3.0, "2022-01-01 10:00"),
        rated(1, 2, 3.0, "2022-01-01 11:00"),
    )
    assert store.read(users.SESSIONS).count() == 2
    deliver(
        users.start_sessions, rated(1, 1, 4.0, "2022-01-01 10:30", loaded="2023-01-01")
    )
    assert rows_of(store.read(users.SESSIONS)) == [
        (1, datetime(2022, 1, 1, 10), datetime(2022, 1, 1, 11), 3, 2)
    ]


def test_late_rating_updates_event_week_and_following_week(deliver, store):
    deliver(
        movies.start_trending,
        rated(1, 7, 3.0, "2022-01-10"),
        rated(1, 8, 3.0, "2022-01-30"),
    )
    deliver(movies.start_trending, rated(2, 7, 3.0, "2022-01-09 23:59"))
    assert rows_of(store.read(movies.TRENDING)) == [
        (date(2022, 1, 3), 7, 1, 1, 1),
        (date(2022, 1, 24), 8, 1, 1, 1),
    ]


def test_lateness_is_determined_per_row_by_load_date(spark, deliver, store):
    late_rating = rated(3, 7, 5.0, "2022-01-01", loaded="2022-01-09")
    deliver(
        movies.start_daily_ratings,
        rated(1, 7, 2.0),
        rated(1, 8, 2.0, "2030-01-01", loaded="2022-01-01"),
    )
    deliver(
        movies.start_daily_ratings,
        rated(2, 7, 4.0, "2022-01-01", loaded="2022-01-08"),
        late_rating,
    )
    assert rows_of(store.read(movies.DAILY_RATINGS)) == [
        (7, date(2022, 1, 1), 2, 3.0),
        (8, date(2030, 1, 1), 1, 2.0),
    ]
    assert rows_of(spark.read.parquet(movies.late_ratings_path(store))) == [late_rating]


def test_ratings_pair_across_batches_within_one_hour_inclusive(deliver, store):
    deliver(users.start_co_ratings, *[rated(1, 5, 3.0, "2022-01-01 10:00")] * 2)
    deliver(
        users.start_co_ratings,
        rated(1, 2, 4.0, "2022-01-01 09:00"),
        rated(1, 9, 1.0, "2022-01-01 11:00:01"),
    )
    assert (
        rows_of(store.read(users.CO_RATINGS))
        == [(1, 2, 5, 4.0, 3.0, datetime(2022, 1, 1, 10))] * 2
    )


def test_redelivered_lines_are_deduplicated_by_parsed_value(spark, tmp_path, store):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The malformed line is synthetic test data.
    for name, text in (
        ("first", "1::2::4\n1::3::0::5\n"),
        ("second", "+1::02::4.0::x\n1::3::-0::5\n1::2::5\nbad"),
    ):
        (input_dir / name).write_text(text)
        await_all(loading.start_loading(spark.readStream.text(str(input_dir)), store))
    assert [row[:3] for row in rows_of(store.read(RATINGS))] == [
        (1, 2, 4.0),
        (1, 2, 5.0),
        (1, 3, 0.0),
    ]
    assert rows_of(spark.read.parquet(loading.quarantine_path(store))) == [
        ("second", "bad", "short")
    ]


def test_stream_uses_rocksdb_state_store_in_default_session(spark, tmp_path):
    default_session = spark.newSession()
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(
        make_arrow_table([rated(1, 1, 3.0)], SCHEMAS["ratings"]),
        input_dir / "first.parquet",
    )
    ratings_df = default_session.readStream.schema(SCHEMAS["ratings"]).parquet(
        str(input_dir)
    )
    await_all(
        queries := movies.start_trending(
            ratings_df, Store(default_session, str(tmp_path / "store"))
        )
    )
    assert "rocksdbGetCount" in queries[0].lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in default_session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
