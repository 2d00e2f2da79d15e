"""Tests that commits are atomic and merged tables return the latest row for each key."""

from pathlib import Path

import pytest

from reelkin.sources.deliveries import Delivery, apply_once, split_by_load_date
from reelkin.sources.lookup import KeyFilter
from reelkin.sources.store import Store
from tests.made_up import make_df, rated, make_ratings_df, rows_of
from tests.measuring import work_done

ROW_SCHEMA = "id int, name string"


def test_failed_commit_leaves_tables_unchanged(spark, store):
    with store.commit("first") as commit:
        commit.replace("one", make_df(spark, [(1, "old")], ROW_SCHEMA))
    with pytest.raises(ConnectionError), store.commit("second") as commit:
        commit.replace("one", make_df(spark, [(1, "new")], ROW_SCHEMA))
        commit.append("two", make_df(spark, [(2, "new")], ROW_SCHEMA))
        raise ConnectionError
    assert store.table_labels() == {"one": "first"}
    assert rows_of(store.read("one")) == [(1, "old")]
    assert not store.has_applied("second")
    assert len(store.unused_paths()) == 2


def test_has_applied_tracks_latest_commit(store):
    for batch_id in range(20):
        assert not store.has_applied("stream", batch_id)
        with store.commit("stream", batch_id):
            pass
        assert store.has_applied("stream", batch_id)
    assert store.has_applied("stream", 3)


def test_concurrent_writer_that_commits_last_fails(spark, store):
    with pytest.raises(FileExistsError), store.commit("slow"), store.commit("fast"):
        pass
    assert store.has_applied("fast")
    assert not store.has_applied("slow")


@pytest.mark.parametrize("max_folders", [2, 32])
def test_merge_inserts_updates_and_deletes(spark, tmp_path, max_folders):
    store = Store(spark, str(tmp_path), max_folders)
    changes = [
        [(1, "a"), (2, "b"), (3, "c")],
        [(2, "B"), (3, "-"), (9, "-")],
        [(1, None), (4, "d")],
        [(3, "C")],
    ]
    snapshots = []
    for version, rows in enumerate(changes):
        with store.commit(str(version)) as commit:
            commit.merge(
                "names",
                ["id"],
                make_df(spark, rows, ROW_SCHEMA).selectExpr(
                    "*", "name = '-' AS deleted"
                ),
            )
        snapshots.append(store.read("names"))
    assert rows_of(snapshots[1]) == [(1, "a"), (2, "B")]
    assert rows_of(snapshots[3]) == [(1, None), (2, "B"), (3, "C"), (4, "d")]
    assert len({Path(file).parent for file in snapshots[3].inputFiles()}) <= max_folders


def test_writer_cleans_up_only_its_own_files(spark, store):
    second_store = Store(spark, store.path)
    for batch_id, writer in enumerate([store, second_store, second_store]):
        apply_once(
            writer,
            Delivery(str(batch_id), spark.range(1)),
            lambda commit, df: commit.replace("one", df),
        )
        if writer is store:
            first_folder = store.folder("one")
    assert second_store.unused_paths() == [first_folder]


def test_compacting_small_appends_does_not_rewrite_bulk_files(spark, tmp_path):
    def append(commit, df):
        commit.append("all", df)

    store = Store(spark, str(tmp_path), max_folders=8)
    apply_once(store, Delivery("bulk", spark.range(100, 500_000)), append)
    bulk_files = store.read("all").inputFiles()
    for batch_id in range(100):
        apply_once(
            store,
            Delivery(
                "small", spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
            ),
            append,
        )
    assert set(bulk_files) < set(store.read("all").inputFiles())
    assert len(list((tmp_path / "data").iterdir())) <= 8
    assert store.read("all").selectExpr("count(*)", "sum(id)").first() == (
        500_000,
        sum(range(500_000)),
    )


@pytest.mark.parametrize("keys", [[], [7, None, 9000], range(0, 10_000, 37)])
def test_lookup_returns_matching_keys_and_pushes_down_range_filters(
    spark, store, keys, capsys
):
    with store.commit("first") as commit:
        commit.append("all", spark.range(10_000), order=["id"])
        matched_df = commit.read("all", matching=make_df(spark, zip(keys), "id bigint"))
    assert rows_of(matched_df) == [(key,) for key in keys if key is not None]
    matched_df.explain("formatted")
    assert (
        7 not in keys
        or "And(GreaterThanOrEqual(id,7),LessThanOrEqual(id,7))"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize("step", [997, 3])
def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, step):
    df = spark.range(300_000).selectExpr(
        "id DIV 100 AS first", "id % 100 AS second", f"id % {step} = 0 AS wanted"
    )
    keys_df = df.filter("wanted").selectExpr("int(first)", "second")
    match_counts = dict(
        df.filter(KeyFilter.of(keys_df).condition).groupBy("wanted").count().collect()
    )
    assert match_counts[True] == keys_df.count()
    assert match_counts.get(False, 0) < 300


def test_lookup_prunes_buckets_across_folders_of_different_sizes(spark, tmp_path):
    store = Store(spark, str(tmp_path), bucket_bytes=20_000)
    for version, size in enumerate([200_000, 30_000, 10]):
        with store.commit(str(version)) as commit:
            df = spark.range(size).selectExpr(
                "id", f"{version} AS version", "hash(id) AS noise"
            )
            commit.merge("all", ["id"], df)
    store.remove_superseded()
    with Store(spark, store.path).commit("later job") as commit:
        matched_df = commit.read(
            "all", matching=make_df(spark, zip([3, 20_000, 150_000, -1]), "id int")
        )
        assert commit.read(
            "all", matching=make_df(spark, [(None,)], "id int")
        ).isEmpty()
    assert rows_of(matched_df.drop("noise")) == [(3, 2), (20_000, 1), (150_000, 0)]
    assert len(matched_df.inputFiles()) < len(store.read("all").inputFiles()) / 4
    assert store.read("all").selectExpr("count(*)", "sum(version)").first() == (
        200_000,
        30_010,
    )
    assert not store.unused_paths()


def test_sparse_key_lookup_avoids_full_shuffle_with_broadcast_disabled(
    spark, store, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with store.commit("first") as commit:
        commit.append("all", spark.range(1_000_000), order=["id"])
        with work_done(spark) as metrics:
            assert (
                commit.read("all", matching=spark.range(0, 1_000_000, 1000)).count()
                == 1000
            )
    assert metrics.shuffled_rows < 6000


def test_refresh_writes_only_changed_rows_within_scope(spark, store):
    with store.commit("first") as commit:
        commit.merge(
            "names",
            ["id"],
            make_df(
                spark,
                [(1, "same"), (2, "old"), (3, "gone"), (5, "outside")],
                ROW_SCHEMA,
            ),
        )
    with store.commit("second") as commit:
        scope_df = make_df(spark, zip(range(5)), "id int")
        source_df = make_df(spark, [(1, "same"), (2, None), (4, "new")], ROW_SCHEMA)
        changes_df = commit.refresh("names", ["id"], scope_df, source_df)
    assert rows_of(changes_df) == [(2, None, False), (3, None, True), (4, "new", False)]
    assert rows_of(store.read("names")) == [
        (1, "same"),
        (2, None),
        (4, "new"),
        (5, "outside"),
    ]


def test_deliveries_cover_all_rows_and_apply_exactly_once(spark, store):
    ratings_df = make_ratings_df(
        spark,
        [rated(day, 1, 3.0, f"2022-01-{day:02}") for day in (1, 2, 9, 10, 11, 31)],
    )
    deliveries = list(split_by_load_date(ratings_df, count=4))
    for delivery in [
        *deliveries,
        *deliveries,
        Delivery("nothing", ratings_df.limit(0)),
    ]:
        apply_once(store, delivery, lambda commit, df: commit.append("all", df))
    assert len(deliveries) == 4
    assert rows_of(store.read("all")) == rows_of(ratings_df)
