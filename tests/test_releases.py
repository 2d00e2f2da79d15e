"""Releases are published atomically, and a rebuild goes live only if it passes the quality gate."""

import pytest

from reelkin.maintenance.releases import ReleaseManager
from reelkin.sources import filesystem
from reelkin.sources.store import Store
from tests.made_up import make_df, rows_of

LINES_SCHEMA = (
    "title_a string, title_b string, score double, co_ratings bigint, rank int"
)


@pytest.fixture
def releases(spark, store):
    """Return a factory that opens a new ReleaseManager on each call, simulating a separate process."""
    return lambda: ReleaseManager(Store(spark, store.path))


@pytest.fixture
def lines(spark):
    def make_lines_df(title_ids, title_b=""):
        return make_df(
            spark,
            [(f"T{i}", title_b, 1.0, 50, rank) for i in title_ids for rank in (1, 2)],
            LINES_SCHEMA,
        )

    return make_lines_df


def test_quality_gate_allows_lost_titles_up_to_threshold(releases, lines):
    assert releases().submit(1, lines([])) == (1, 0, 0, 0, False, None)
    assert releases().live_run() is None
    assert releases().submit(2, lines(range(100))) == (2, 200, 100, 0, True, None)
    assert releases().submit(3, lines(range(11, 300))) == (3, 578, 289, 11, False, 2)
    assert releases().submit(4, lines(range(10, 110))) == (4, 200, 100, 10, True, 2)
    assert releases().submit(5, lines(range(39, 110)), max_lost_share=0.29).released
    assert not releases().submit(6, lines([]), max_lost_share=1).released
    assert rows_of(releases().live()) == rows_of(lines(range(39, 110)))


def test_rejected_run_is_retained_and_resubmission_is_idempotent(releases, lines):
    releases().submit(1, lines([1, 2, 3]))
    rejected_result = releases().submit(2, lines([3, 4]))
    assert releases().submit(2, lines([1, 2, 3])) == rejected_result
    assert releases().live_run() == 1
    assert rows_of(releases().lines(2)) == rows_of(lines([3, 4]))
    assert rows_of(releases().lost_titles(2)) == [("T1",), ("T2",)]


def test_publish_failure_keeps_previous_release_live(releases, lines, monkeypatch):
    def fail_on_release_commit(spark, path, text):
        if "judge 2" in text:
            raise ConnectionError
        original_publish(spark, path, text)

    releases().submit(1, lines([1], "old"))
    snapshot_df = releases().live()
    original_publish = filesystem.publish_text
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(filesystem, "publish_text", fail_on_release_commit)
        releases().submit(2, lines([1], "new"))
    assert rows_of(releases().live()) == rows_of(lines([1], "old"))
    assert releases().submit(2, lines([1], "not read again")).released
    assert rows_of(releases().live()) == rows_of(lines([1], "new"))
    assert rows_of(snapshot_df) == rows_of(lines([1], "old"))


def test_rollback_skips_rejected_runs_and_writes_no_data(releases, lines, store):
    for run_no, title_ids in enumerate([[1], [1, 2], [9], [1, 2, 3]], 1):
        releases().submit(run_no, lines(title_ids))
    dirs_before = filesystem.list_names(store.spark, store.data_path(""))
    assert [releases().roll_back(), releases().roll_back()] == [2, 1]
    assert filesystem.list_names(store.spark, store.data_path("")) == dirs_before
    with pytest.raises(FileNotFoundError, match="no earlier release"):
        releases().roll_back()
    assert rows_of(releases().live()) == rows_of(lines([1]))
    assert releases().submit(5, lines([1, 7])) == (5, 4, 2, 0, True, 1)
