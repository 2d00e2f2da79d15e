"""Test models against brute-force results and on unseen inputs."""

import random

import numpy as np
import pytest
from reelkin.models.genres import infer_genres
from reelkin.models.tastes import cluster_tastes
from reelkin.operators.ratings import current_ratings, hold_out_latest
from tests.made_up import make_df, rated, make_ratings_df, rows_of

AUDIENCES_SCHEMA = "user_id bigint, movie_id bigint"
GENRE_SETS_SCHEMA = "movie_id bigint, genres array<string>"
TARGETS_SCHEMA = "user_id bigint, movie_id bigint, target double"
HUGE_ID = 2**50


def collect_vectors(df):
    return np.array([row[1] for row in rows_of(df)])


@pytest.fixture(scope="module")
def good_and_bad(spark):
    """Return ratings that are mostly high for movies 0 to 3 and mostly low for movies 4 to 7."""
    rng = random.Random(0)
    stars = {True: [3.0, 4.0, 5.0, 5.0], False: [-1.0, 2.0, 2.0, 4.0]}
    return make_df(
        spark,
        [
            (HUGE_ID + user, m, rng.choice(stars[m < 4]))
            for user in range(40)
            for m in range(8)
        ],
    )


def test_holds_out_only_latest_rating_of_active_users(spark):
    rows = [rated(1, movie, 3.0) for movie in (1, 2, 3, 4)] + [
        rated(1, 9, 1.0, None),
        rated(2, 1, 5.0),
    ]
    train_df, holdout_df = hold_out_latest(
        current_ratings(make_ratings_df(spark, rows))
    )
    assert rows_of(holdout_df) == [(1, 4, 3.0)]
    assert [row[:2] for row in rows_of(train_df)] == [
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 9),
        (2, 1),
    ]


def test_taste_clusters_remain_distinct_with_hundreds_of_genres(spark):
    genre_sets_df = make_df(
        spark,
        [(movie, [f"genre {movie // 5:03}"]) for movie in range(1500)],
        GENRE_SETS_SCHEMA,
    )
    single_genre_rows = [
        (user, 5 * (0, 256, 299)[user % 3] + offset)
        for user in range(90)
        for offset in range(5)
    ]
    all_genre_rows = [(-1, movie) for movie in range(1500)]
    rows = cluster_tastes(
        make_df(spark, single_genre_rows + all_genre_rows, AUDIENCES_SCHEMA),
        genre_sets_df,
    ).collect()
    assert len({row.cluster_id for row in rows}) == 4
    assert max(row.distance for row in rows) < 1e-6


def test_genre_inference_excludes_target_movie_labels(spark):
    audiences_df = make_df(
        spark,
        [(user, movie) for user in range(3) for movie in (1, 2, 3)] + [(9, 4)],
        AUDIENCES_SCHEMA,
    )

    def predict(genre_sets):
        return [
            row[2:]
            for row in rows_of(
                infer_genres(
                    audiences_df, make_df(spark, genre_sets, GENRE_SETS_SCHEMA), 0
                )
            )
        ]

    expected = [("Drama", False), ("Western", False), ("Drama", None), ("Drama", False)]
    assert predict([(1, ["Western"]), (2, ["Drama"]), (4, ["Comedy"])]) == expected
    assert predict([(1, ["Western"])]) == [(None, None), *[("Western", None)] * 3]
