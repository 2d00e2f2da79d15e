"""Tests for query plans, skew handling and scratch storage at scale."""

import random
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelkin.operators.profiles import top_next_movies
from reelkin.operators.skew import (
    prepare_for_skew_join,
    with_row_number,
    with_global_row_number,
    replicate_rows,
    slice_hot_keys,
)
from reelkin.plans import inputs, similar_titles, similar_titles_sql
from reelkin.plans.measures import movie_neighbours
from reelkin.scratch import (
    IterationState,
    materialize,
    scratch_scope,
    self_cleaning,
    get_scratch_dir,
)
from reelkin.session import SKEW_SETTINGS
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import make_df, rows_of

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_main_plan_reduces_data_before_shuffle(spark, odd_dir, capsys):
    plan = get_query_plan(
        similar_titles.similar_titles_from_tables(spark, odd_dir), capsys
    )
    assert "partial_sum" in plan
    assert "row_number(), 10, Partial" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    for unwanted in (
        "Cartesian",
        "NestedLoop",
        "Python",
        "SinglePartition",
        "rated_at",
    ):
        assert unwanted not in plan


def test_main_query_runs_without_broadcast_joins(spark, odd_dir, settings, capsys):
    settings(NO_BROADCAST)
    result_df = similar_titles.similar_titles_from_tables(spark, odd_dir)
    assert "Broadcast" not in get_query_plan(result_df, capsys)
    assert_matches_sql(result_df, similar_titles_sql.SIMILAR_TITLES, odd_dir)


def test_movie_filter_is_pushed_down_to_neighbours_scan(
    spark, small_dir, tmp_path, capsys
):
    neighbours_df = movie_neighbours(spark, small_dir, str(tmp_path / "lists"))
    assert "EqualTo(movie_id,5)" in get_query_plan(
        neighbours_df.filter("movie_id = 5"), capsys
    )


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(
    spark, settings, capsys
):
    settings(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id < 90000, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key")
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_materialize_applies_skew_settings_during_write_and_restores_config(
    spark, monkeypatch
):
    default_session = spark.newSession()
    captured_conf = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        captured_conf.update(
            {name: default_session.conf.get(name) for name in SKEW_SETTINGS}
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    materialize(default_session.range(3))
    assert captured_conf == SKEW_SETTINGS
    assert (
        default_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "false"
    )


def test_iteration_state_and_self_cleaning_keep_one_scratch_table(spark):
    def list_scratch_tables():
        return set(Path(get_scratch_dir(spark)).glob("reelkin/*"))

    @self_cleaning
    def increment_ids(df):
        state = IterationState()
        for _ in range(3):
            df = state.advance(df.selectExpr("id + 1 AS id"))
            assert len(list_scratch_tables() - initial_tables) == 1
        return df

    initial_tables = list_scratch_tables()
    assert rows_of(increment_ids(spark.range(1))) == [(3,)]
    assert len(list_scratch_tables() - initial_tables) == 1


def test_slice_hot_keys_splits_identical_rows(spark):
    df = spark.range(10_000).selectExpr("if(id < 9000, 0, id) AS key", "1 AS value")
    sizes_df = (
        slice_hot_keys(df, ["key"], ["value"], slice_rows=1000)
        .groupBy("key", "slice")
        .count()
    )
    max_slice_rows, total_rows = sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert max_slice_rows < 1500
    assert total_rows == 10_000


def test_sliced_row_numbers_match_sequential_numbering(spark, settings):
    def with_running_total(rows):
        return [
            (*row, total)
            for row, total in zip(rows, accumulate(row[2] for row in rows))
        ]

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    rows = [
        (rng.choice([1, 1, 1, 2, 2, value]), value, rng.randint(1, 3))
        for value in range(400, 10, -1)
    ]
    df = make_df(spark, rng.sample(rows, len(rows)), "key int, value int, copies int")
    per_key = [
        row
        for key in {row[0] for row in rows}
        for row in with_running_total([row for row in rows if row[0] == key])
    ]
    assert rows_of(
        with_row_number(df, ["key"], [F.desc("value")], "copies", slice_rows=25)
    ) == sorted(per_key)
    assert rows_of(with_global_row_number(df, [F.desc("value")], "copies")) == sorted(
        with_running_total(rows)
    )


def test_top_next_movies_handles_slice_boundaries(spark, odd_dir):
    ratings_df = inputs.load_current_ratings(spark, odd_dir)
    assert_same_rows(
        top_next_movies(ratings_df, slice_rows=20), top_next_movies(ratings_df)
    )


def test_replicate_rows_numbers_copies_across_slices(spark):
    df = replicate_rows(
        make_df(spark, [("a", 1), ("b", 7)], "name string, times bigint"),
        "times",
        slice_rows=3,
    )
    assert rows_of(df) == [("a", 1), *(("b", number) for number in range(1, 8))]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        assert get_table_dir(materialize(outer_df, "id")) == get_table_dir(outer_df)
        scoped_dir = get_table_dir(materialize(outer_df.filter("id > 0")))
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_dir.exists()
    assert outer_df.count() == 3


def test_get_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
