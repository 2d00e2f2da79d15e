"""Test output file publishing and staged run restarts and reruns."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelkin import Thresholds
from reelkin.plans import inputs, staged_run
from reelkin.plans.similar_titles_sql import EXPORTED_LINES
from reelkin.plans.staged_run import (
    EXPORT_FILE,
    HISTORIES,
    HISTORY_ENTRIES,
    NEIGHBOURS,
    SIMILARITIES,
    StagedRun,
)
from reelkin.sources import filesystem
from reelkin.sources.neighbour_files import write_merged, write_neighbours
from reelkin.sources.store import Store
from tests.comparing import assert_matches_sql
from tests.made_up import co_ratings, make_df, rows_of

RANKED_SCHEMA = (
    "title_a string, title_b string, score double, co_ratings bigint, rank int"
)


@pytest.fixture
def many_lists(spark):
    names = [f"{prefix}{i}" for prefix in "ZaéＡ\U0001f3ac" for i in range(12)]
    rows = [
        (name, f"line\r\nbreak {rank}", 1 - rank / 1000, 50, rank)
        for rank in (10, 2, 1)
        for name in names
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[0].encode(), row[4]))
    expected_lines = [
        f"{name}\tline  break {rank}\t{score:.4f}\t50"
        for name, _, score, _, rank in sorted_rows
    ]
    return make_df(spark, rows, RANKED_SCHEMA).repartition(7), expected_lines


@pytest.fixture
def titles(spark):
    return lambda: make_df(
        spark,
        [(movie, f"T{movie}") for movie in range(9)],
        "movie_id bigint, title string",
    )


def make_ratings_loader(spark, *pair_specs):
    return lambda: make_df(spark, co_ratings(*pair_specs))


def never_opened():
    raise AssertionError("a finished stage read its input again")


def get_file_mtimes(store):
    return {path: path.stat().st_mtime_ns for path in Path(store.path).rglob("*")}


def test_each_neighbour_list_is_written_to_single_sorted_file(many_lists, tmp_path):
    neighbours_df, expected = many_lists
    write_neighbours(neighbours_df, str(tmp_path / "out"))
    lines_per_file = [
        path.read_text(encoding="utf-8").splitlines()
        for path in (tmp_path / "out").glob("part-*")
    ]
    assert 1 < len(lines_per_file) <= 10
    assert sum(map(len, lines_per_file)) == len(expected)
    for lines in lines_per_file:
        names = {line.split("\t")[0] for line in lines}
        assert lines == [line for line in expected if line.split("\t")[0] in names]


def test_export_writes_single_file_sorted_bytewise(many_lists, store, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    neighbours_df, expected = many_lists
    with store.commit("run") as commit:
        commit.replace(NEIGHBOURS, neighbours_df)
    export = StagedRun(store, "run").export()
    assert Path(export.path).read_text(encoding="utf-8").splitlines() == expected
    assert rows_of(export.lines) == list(enumerate(expected, 1))
    assert export.preview == expected[:30]


def test_full_run_export_matches_reference_sql(spark, store, odd_dir):
    run = StagedRun(store, "run")
    run.run(
        lambda: inputs.load_valid_ratings(spark, odd_dir),
        lambda: inputs.catalog(spark, odd_dir),
    )
    assert assert_matches_sql(run.export().lines, EXPORTED_LINES, odd_dir)


def test_restart_resumes_from_failed_stage(spark, store, titles, monkeypatch):
    def fail_mid_stage(*_):
        return spark.range(8).select(
            F.when(F.col("id") < 7, F.col("id"))
            .otherwise(F.raise_error("lost"))
            .alias("id")
        )

    run = StagedRun(store, "run")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(staged_run, "item_similarities", fail_mid_stage)
        run.run(make_ratings_loader(spark, (1, 2, 50, 5, 5)), titles)
    assert list(store.table_labels()) == [HISTORIES, HISTORY_ENTRIES]

    assert rows_of(run.run(never_opened, titles)) == [(1, 2, "T1", "T2", 1.0, 50, 1)]
    mtimes_before = get_file_mtimes(store)
    assert run.run(never_opened, never_opened).count() == 1
    assert get_file_mtimes(store) == mtimes_before


def test_threshold_change_reruns_only_dependent_stages(spark, store, titles):
    assert (
        StagedRun(store, "run")
        .run(make_ratings_loader(spark, (1, 2, 20, 5, 5)), titles)
        .isEmpty()
    )
    assert Path(StagedRun(store, "run").export().path).read_text() == ""
    similarities_dir = store.folder(SIMILARITIES)
    assert (
        StagedRun(store, "run", Thresholds(min_support=20))
        .run(never_opened, titles)
        .count()
        == 1
    )
    assert store.folder(SIMILARITIES) == similarities_dir
    assert (
        StagedRun(store, "run", Thresholds(support_above=20, min_support=20))
        .run(never_opened, titles)
        .isEmpty()
    )


def test_rerun_leaves_no_stale_rows(spark, store, titles):
    for run_id, movie in (("earlier", 1), ("later", 5)):
        run = StagedRun(store, run_id)
        run.run(make_ratings_loader(spark, (movie, 8, 50, 5, 5)), titles)
        assert Path(run.export().path).read_text() == f"T{movie}\tT8\t1.0000\t50\n"
    assert rows_of(store.read(SIMILARITIES)) == [(5, 8, 1.0, 50)]
    assert [path.name for path in Path(store.path).rglob("*.t[sx][vt]")] == [
        EXPORT_FILE
    ]
    tables_on_disk = [
        path.name.split("-")[0] for path in Path(store.path, "data").iterdir()
    ]
    assert sorted(tables_on_disk) == sorted(store.table_labels())


def test_later_job_replaces_export_atomically_and_lists_unreferenced_paths(
    spark, store, titles
):
    def run_and_export(run_id, movie):
        run = StagedRun(Store(spark, store.path), run_id)
        run.run(make_ratings_loader(spark, (movie, 8, 50, 5, 5)), titles)
        return Path(run.export().path)

    with run_and_export("earlier", 1).open() as reader:
        old_table_dirs = sorted(map(store.folder, store.table_labels()))
        assert rows_of(spark.read.text(str(run_and_export("later", 5)))) == [
            ("T5\tT8\t1.0000\t50",)
        ]
        assert reader.read() == "T1\tT8\t1.0000\t50\n"
    assert sorted(path.name for path in Path(store.path).iterdir()) == [
        "commits",
        "data",
        EXPORT_FILE,
    ]
    assert store.unused_paths() == old_table_dirs


def test_write_or_publish_failure_preserves_previous_export(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("lost")

    lines_df = spark.range(3).selectExpr("id AS line_pos", "'old' AS line")
    path = tmp_path / EXPORT_FILE
    write_merged(lines_df, str(path))
    monkeypatch.setattr(filesystem, "publish_over", raise_connection_error)
    for line_expr in ("if(line_pos < 2, 'new', raise_error('lost'))", "'new'"):
        with pytest.raises(Exception, match="lost"):
            write_merged(lines_df.withColumn("line", F.expr(line_expr)), str(path))
        assert list(tmp_path.iterdir()) == [path]
        assert path.read_text() == "old\n" * 3


def test_stage_raises_when_input_is_missing(store):
    with pytest.raises(FileNotFoundError, match="histories"):
        StagedRun(store, "run").store_similarities()
