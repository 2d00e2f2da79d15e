"""A few deleted or duplicate ratings do not trigger a shuffle of all other ratings."""

from datetime import datetime

from reelkin.maintenance import similarities, upserts
from reelkin.sources.deliveries import Delivery, apply_once
from reelkin.sources.store import Store
from reelkin.sources.tables import SCHEMAS
from tests.made_up import make_df, rated, make_ratings_df, rows_of
from tests.measuring import work_done

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SINGLETON_RATINGS = [rated(user, user, 4.0) for user in range(5000)]


def test_delete_rewrites_file_without_shuffling_ratings_of_other_users(
    spark, store, settings
):
    settings(NO_BROADCAST)
    others = [rated(7, 8, 1.0), rated(None, 7, 2.0)]
    apply_once(
        store,
        Delivery(
            "ratings", make_ratings_df(spark, SINGLETON_RATINGS + others).coalesce(1)
        ),
        upserts.append_ratings,
    )
    removals_df = make_df(
        spark, [(1, 7, 7, datetime(2023, 1, 1))], SCHEMAS["rating_removals"]
    )
    with work_done(spark) as metrics:
        apply_once(store, Delivery("removals", removals_df), upserts.erase_ratings)
    assert rows_of(store.read(upserts.RATINGS)) == rows_of(
        make_ratings_df(spark, SINGLETON_RATINGS[:7] + SINGLETON_RATINGS[8:] + others)
    )
    assert metrics.shuffled_rows < len(SINGLETON_RATINGS) / 10


def test_duplicate_rating_does_not_trigger_extra_shuffle_of_entire_delivery(
    spark, tmp_path, settings
):
    settings(NO_BROADCAST)
    ratings = [rated(movie % 50, movie, 4.0) for movie in range(500)]
    shuffled_row_counts = []
    for name, duplicates in {"without": [], "with": [rated(-1, 0, 4.0)] * 6}.items():
        store = Store(spark, str(tmp_path / name))
        with work_done(spark) as metrics:
            apply_once(
                store,
                Delivery(name, make_ratings_df(spark, ratings + duplicates)),
                similarities.add_ratings,
            )
        shuffled_row_counts.append(metrics.shuffled_rows)
    assert rows_of(store.read(similarities.SIMILARITIES)) == [(0, 0, 1.0, 15)]
    assert shuffled_row_counts[1] - shuffled_row_counts[0] < len(ratings) / 5
