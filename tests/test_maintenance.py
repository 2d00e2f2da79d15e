"""Incrementally maintained tables match a full recomputation."""

from functools import partial

import pytest

from reelkin import Thresholds, item_similarities, valid_ratings
from reelkin.maintenance import lists, similarities, upserts
from reelkin.maintenance.similarities import PAIR_SUMS, COMPACTED_SUMS, SIMILARITIES
from reelkin.maintenance.yearly import backfill_years, read_years
from reelkin.plans import similar_titles_sql, streams_sql, updates_sql
from reelkin.sources.deliveries import Delivery, apply_once, split_by_load_date
from reelkin.sources.store import Store
from reelkin.sources.tables import SCHEMAS, read_table
from tests.comparing import assert_matches_sql
from tests.made_up import INF, co_ratings, make_df, rated, make_ratings_df, rows_of
from tests.measuring import work_done

LOOSE_THRESHOLDS = Thresholds(support_above=1)


def delivered(spark, label, ratings, at="2022-01-01"):
    return Delivery(label, make_ratings_df(spark, [rated(*row, at) for row in ratings]))


def make_removal_delivery(spark, label, rating_keys):
    rows = [
        (i, user, movie, rated(user, movie, 0)[3])
        for i, (user, movie) in enumerate(rating_keys)
    ]
    return Delivery(label, make_df(spark, rows, SCHEMAS["rating_removals"]))


@pytest.mark.parametrize(
    ("source", "step", "table", "sql"),
    [
        (
            "ratings",
            upserts.merge_current_ratings,
            upserts.CURRENT_RATINGS,
            updates_sql.CURRENT_RATINGS,
        ),
        ("movies", upserts.merge_catalog, upserts.CATALOG, updates_sql.CURRENT_CATALOG),
        (
            "movies",
            upserts.merge_catalog,
            upserts.CATALOG_QUARANTINE,
            "FROM movies WHERE movie_id IS NULL",
        ),
        (
            "ratings",
            similarities.add_ratings,
            SIMILARITIES,
            similar_titles_sql.SIMILARITIES,
        ),
        (
            "ratings",
            similarities.replace_ratings,
            SIMILARITIES,
            streams_sql.CURRENT_SIMILARITIES,
        ),
    ],
    ids=["ratings", "catalog", "quarantine", "added", "replaced"],
)
def test_deliveries_are_idempotent_and_order_independent(
    spark, tmp_path, odd_dir, source, step, table, sql
):
    store = Store(spark, str(tmp_path), max_folders=1)
    first, second = split_by_load_date(read_table(spark, odd_dir, source), count=2)
    for delivery in (second, first, second):
        apply_once(store, delivery, step)
    assert assert_matches_sql(store.read(table), sql, odd_dir)


def test_delivery_updates_only_affected_pairs(spark, store):
    add = partial(similarities.add_ratings, thresholds=LOOSE_THRESHOLDS)
    apply_once(
        store,
        delivered(spark, "first", co_ratings((1, 2, 3, 5, 5), (3, 4, 3, 5, 5))),
        add,
    )
    before_df = store.read(PAIR_SUMS)
    apply_once(store, delivered(spark, "second", [(1, 9, 4.0)]), add)
    assert [row[:3] for row in rows_of(store.read(PAIR_SUMS).exceptAll(before_df))] == [
        (1, 9, 1),
        (2, 9, 1),
    ]


def test_unaffected_pairs_are_not_rescored_with_auto_broadcast_disabled(
    spark, store, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    first = delivered(spark, "first", co_ratings((1, 2, 3, 5, 5), (1, 4, 3, 5, 5)))
    apply_once(
        store, first, partial(similarities.add_ratings, thresholds=LOOSE_THRESHOLDS)
    )
    # The default thresholds filter out any pair that gets rescored.
    apply_once(
        store,
        delivered(spark, "second", [(99, 1, 5.0), (99, 2, 5.0)]),
        similarities.add_ratings,
    )
    assert rows_of(store.read(SIMILARITIES)) == [(1, 4, 1.0, 3)]


def test_sparse_delivery_shuffles_far_less_than_full_rebuild(
    spark, store, data_dir, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ratings_df = read_table(spark, data_dir, "ratings")
    is_late = "pmod(hash(user_id), 70) = 0 AND hash(movie_id) % 5 = 0"
    apply_once(
        store,
        Delivery("bulk", ratings_df.filter(f"NOT ({is_late})")),
        similarities.add_ratings,
    )
    with work_done(spark) as update_metrics:
        apply_once(
            store,
            Delivery("late", ratings_df.filter(is_late)),
            similarities.add_ratings,
        )
    with work_done(spark) as rebuild_metrics:
        expected = rows_of(item_similarities(valid_ratings(ratings_df)))
    assert rows_of(store.read(SIMILARITIES)) == expected
    assert update_metrics.shuffled_bytes < rebuild_metrics.shuffled_bytes / 10
    pair_count = store.read(COMPACTED_SUMS).count()
    rating_count = store.read(upserts.RATINGS).count()
    assert update_metrics.shuffled_rows < (pair_count + rating_count) / 10
    assert store.read(PAIR_SUMS).count() < pair_count / 4


def test_delivery_skips_low_support_pairs_until_one_can_reach_threshold(spark, store):
    long_history = [(99, movie, 4.0) for movie in range(1, 200)]
    apply_once(
        store,
        delivered(spark, "bulk", long_history + co_ratings((1, 2, 4, 5, 5))),
        similarities.add_ratings,
    )
    new_ratings = [(user, movie, 5.0) for user in range(100, 106) for movie in (1, 2)]
    with work_done(spark) as metrics:
        apply_once(
            store,
            delivered(spark, "sixth to tenth", new_ratings[2:]),
            similarities.add_ratings,
        )
    assert metrics.read_rows < store.read(COMPACTED_SUMS).count() / 10
    assert rows_of(store.read(SIMILARITIES)) == []
    apply_once(
        store, delivered(spark, "eleventh", new_ratings[:2]), similarities.add_ratings
    )
    assert rows_of(store.read(SIMILARITIES)) == [(1, 2, 1.0, 11)]


def test_pairs_are_added_removed_and_restored_across_log_merges_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(similarities, "SETTLING_INTERVAL", 4)
    store = Store(spark, str(tmp_path), max_folders=1)
    thresholds = Thresholds(support_above=2)
    add = partial(similarities.add_ratings, thresholds=thresholds)

    def add_and_get_support(label, users, histories):
        ratings = [(user, movie, 4.0) for user in users for movie in histories[user]]
        apply_once(store, delivered(spark, label, ratings), add)
        return {row[:2]: row[3] for row in rows_of(store.read(SIMILARITIES))}

    histories = {
        1: [1, 2],
        2: [1, 2],
        3: [1, 2],
        4: [3, 4],
        5: [5, 5],
        6: [3, 4],
        7: [3, 4],
        8: [1, 2],
        9: [1, 2],
    }
    histories |= {10: [6, 7], 11: [6, 7], 12: [6, 7], 13: [5, 5], 14: [5, 5, 1, 2]}
    assert add_and_get_support("start", range(1, 6), histories) == {(1, 2): 3}
    removals = make_removal_delivery(spark, "vanish", [(1, 1), (2, 1), (3, 1)])
    apply_once(
        store, removals, partial(similarities.withdraw_ratings, thresholds=thresholds)
    )
    assert add_and_get_support("rise", [6, 7], histories) == {(3, 4): 3}
    assert add_and_get_support("settle", [8, 9, 10], histories) == {(3, 4): 3}
    assert [row[:3] for row in rows_of(store.read(PAIR_SUMS))] == [
        (1, 2, 2),
        (3, 4, 3),
        (5, 5, 1),
    ]
    assert add_and_get_support("return", range(11, 15), histories) == {
        (1, 2): 3,
        (3, 4): 3,
        (5, 5): 3,
        (6, 7): 3,
    }


def test_bulk_delivery_is_compacted_immediately_with_log(
    spark, store, odd_dir, monkeypatch
):
    first, second, third = split_by_load_date(read_table(spark, odd_dir, "ratings"))
    for delivery in (first, second):
        apply_once(store, delivery, similarities.add_ratings)
    assert not store.read(PAIR_SUMS).filter("NOT whole").isEmpty()
    monkeypatch.setattr(similarities, "BULK_BYTES", 0)
    apply_once(store, third, similarities.add_ratings)
    assert store.read(PAIR_SUMS).filter("NOT whole").isEmpty()
    assert assert_matches_sql(
        store.read(SIMILARITIES), similar_titles_sql.SIMILARITIES, odd_dir
    )


def test_bucketed_store_applies_deliveries_and_removals(spark, tmp_path, small_dir):
    store = Store(spark, str(tmp_path), max_folders=2, bucket_bytes=6000)
    for delivery in split_by_load_date(read_table(spark, small_dir, "ratings")):
        apply_once(store, delivery, similarities.add_ratings)
    removals = Delivery("removals", read_table(spark, small_dir, "rating_removals"))
    apply_once(store, removals, similarities.withdraw_ratings)
    assert any("/bucket=" in file for file in store.read(upserts.RATINGS).inputFiles())
    assert assert_matches_sql(
        store.read(upserts.RATINGS), updates_sql.SURVIVING_RATINGS, small_dir
    )
    assert assert_matches_sql(
        store.read(SIMILARITIES), updates_sql.SURVIVING_SIMILARITIES, small_dir
    )


def test_later_job_logs_unreferenced_files_containing_deleted_ratings(
    spark, store, caplog
):
    apply_once(
        store,
        delivered(spark, "all", [(1, 1, 3.0), (2, 1, 3.0)]),
        upserts.append_ratings,
    )
    apply_once(
        Store(spark, store.path),
        make_removal_delivery(spark, "one", [(1, 1)]),
        upserts.erase_ratings,
    )
    (unreferenced_path,) = store.unused_paths()
    assert unreferenced_path in caplog.text
    assert [row[0] for row in rows_of(store.read(upserts.RATINGS))] == [2]


def test_hard_delete_rewrites_only_affected_file(spark, store):
    ratings_df = make_ratings_df(
        spark, [rated(user, movie, 3.0) for user in range(20) for movie in (1, 2)]
    )
    apply_once(
        store,
        Delivery("all", ratings_df.repartition(4, "user_id")),
        upserts.append_ratings,
    )
    files_before = set(store.read(upserts.RATINGS).inputFiles())
    apply_once(
        store, make_removal_delivery(spark, "one", [(3, 1)]), upserts.erase_ratings
    )
    assert (
        len(files_before - set(store.read(upserts.RATINGS).inputFiles()))
        == 1
        < len(files_before)
    )
    on_disk_df = spark.read.parquet(f"{store.path}/data/*")
    assert rows_of(on_disk_df) == rows_of(
        ratings_df.filter("user_id <> 3 OR movie_id <> 1")
    )


def test_catalog_entries_are_deduplicated_across_deliveries(spark, store, odd_dir):
    movies_df = read_table(spark, odd_dir, "movies")
    for label, df in (
        ("some", movies_df.filter("entry_no % 2 = 0")),
        ("all", movies_df.union(movies_df)),
    ):
        apply_once(store, Delivery(label, df), upserts.merge_catalog)
    assert assert_matches_sql(
        store.read(upserts.CATALOG), updates_sql.CURRENT_CATALOG, odd_dir
    )


def test_removals_drop_and_restore_pairs_idempotently(spark, store):
    ratings = co_ratings((1, 2, 2, 5, 5), (3, 4, 2, 5, 5), (3, 4, 1, INF, 5))
    apply_once(
        store,
        delivered(spark, "all", ratings),
        partial(similarities.add_ratings, thresholds=LOOSE_THRESHOLDS),
    )
    assert rows_of(store.read(SIMILARITIES)) == [(1, 2, 1.0, 2)]
    for label in ("removals", "the same under another label"):
        removals = make_removal_delivery(
            spark, label, [(1, None), (1, 2), (5, 3), (5, 3), (77, None)]
        )
        apply_once(
            store,
            removals,
            partial(similarities.withdraw_ratings, thresholds=LOOSE_THRESHOLDS),
        )
        assert rows_of(store.read(SIMILARITIES)) == [(3, 4, 1.0, 2)]
        assert store.read(upserts.RATINGS).count() == 7


def test_replace_ratings_applies_newer_rating_and_ignores_older(spark, store):
    replace = partial(similarities.replace_ratings, thresholds=LOOSE_THRESHOLDS)
    apply_once(store, delivered(spark, "first", co_ratings((1, 2, 2, 5, 5))), replace)
    apply_once(
        store, delivered(spark, "older", [(1, 1, 0.5)], at="2021-01-01"), replace
    )
    assert rows_of(store.read(SIMILARITIES)) == [(1, 2, 1.0, 2)]
    apply_once(
        store, delivered(spark, "newer", [(1, 1, 0.5)], at="2023-01-01"), replace
    )
    assert store.read(SIMILARITIES).isEmpty()


def test_publish_lists_applies_and_records_changes(spark, store):
    old = [(1, 2, 1), (1, 3, 2), (1, 4, 3)]
    new = [(1, 2, 1), (1, 4, 2), (1, 5, 3)]
    for label, rows in (("old", old), ("new", new)):
        ranks_df = make_df(
            spark, rows, "movie_id bigint, neighbour_id bigint, rank int"
        )
        apply_once(store, Delivery(label, ranks_df), lists.publish_lists)
    assert rows_of(store.read(lists.LISTS)) == new
    expected = [
        (1, 3, "dropped", 2, None),
        (1, 4, "moved", 3, 2),
        (1, 5, "added", None, 3),
    ]
    assert rows_of(store.read(lists.LAST_CHANGES)) == expected


def test_backfill_overwrites_only_requested_year_even_with_empty_result(spark, store):
    rows = [
        rated(*row, f"{year}-06-01")
        for year in (2021, 2022)
        for row in co_ratings((1, 2, 11, 5, 5))
    ]
    backfill_years(store, make_ratings_df(spark, rows))
    assert rows_of(read_years(store)) == [
        (2021, 1, 2, 1.0, 11, None),
        (2022, 1, 2, 1.0, 11, 1.0),
    ]
    backfill_years(store, make_ratings_df(spark, rows[:4]), years=[2021])
    assert rows_of(read_years(store)) == [(2022, 1, 2, 1.0, 11, None)]
