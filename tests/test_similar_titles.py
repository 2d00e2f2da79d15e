"""Tests for each rule of the similar-titles computation, using minimal inputs."""

import pytest

from reelkin import Thresholds, item_similarities, similar_items, valid_ratings
from reelkin.operators.catalog import attach_titles
from reelkin.operators.neighbours import filter_confident, top_neighbours
from reelkin.operators.ratings import current_ratings, incomplete_ratings
from reelkin.operators.similarity import (
    co_rated_pairs,
    cosine_scores,
    pair_stats,
    round_scores,
)
from tests.made_up import INF, NAN, co_ratings, make_df, rated, make_ratings_df, rows_of

SIMILARITIES_SCHEMA = "movie_a bigint, movie_b bigint, score double, co_ratings bigint"


def titles(spark, without=(), **overrides):
    title_by_id = {movie: f"T{movie}" for movie in range(30) if movie not in without}
    title_by_id.update(
        {movie: title for title, movies in overrides.items() for movie in movies}
    )
    return make_df(spark, title_by_id.items(), "movie_id bigint, title string")


def test_norms_use_only_common_raters_and_ids_compare_numerically(spark):
    ratings = [
        (1, 1, 5),
        (1, 2, 3),
        (1, 10, 4),
        (2, 1, 4),
        (2, 2, 4),
        (3, 2, 2),
        (3, 10, 5),
        (4, 1, 1),
    ]
    stats_df = pair_stats(make_df(spark, ratings))
    assert rows_of(stats_df) == [
        (1, 2, 2, 41, 25, 31),
        (1, 10, 1, 25, 16, 20),
        (2, 10, 2, 13, 41, 22),
    ]
    assert [row[2] for row in rows_of(round_scores(cosine_scores(stats_df)))] == [
        0.9683,
        1.0,
        0.9529,
    ]


def test_support_must_exceed_ten_to_be_similar_and_reach_fifty_to_be_published(spark):
    ratings_df = make_df(
        spark,
        co_ratings(
            (1, 2, 10, 5, 5), (3, 4, 11, 5, 5), (5, 6, 49, 5, 5), (7, 8, 50, 5, 5)
        ),
    )
    assert [row[:2] for row in rows_of(item_similarities(ratings_df))] == [
        (3, 4),
        (5, 6),
        (7, 8),
    ]
    assert rows_of(similar_items(ratings_df, titles(spark))) == [
        (7, 8, "T7", "T8", 1.0, 50, 1)
    ]


def test_similarity_threshold_is_exclusive(spark):
    groups = (
        (1, 2, 5, 5, 3),
        (1, 2, 5, 3, 5),
        (1, 2, 9, 5, 5),
        (1, 2, 1, 2, 2),
        (1, 2, 1, 1, 1),
    )
    ratings_df = make_df(spark, co_ratings(*groups))
    assert item_similarities(ratings_df).isEmpty()
    assert rows_of(item_similarities(ratings_df, Thresholds(score_above=0.9499))) == [
        (1, 2, 0.95, 21)
    ]


def test_low_support_pairs_are_filtered_after_top_n_ranking(spark):
    low_support_groups = [(1, other, 11, 5, 5) for other in range(2, 12)]
    ratings_df = make_df(
        spark, co_ratings(*low_support_groups, (1, 12, 30, 5, 4), (1, 12, 30, 4, 5))
    )
    assert similar_items(ratings_df, titles(spark)).isEmpty()
    top_11_df = similar_items(ratings_df, titles(spark), Thresholds(list_length=11))
    assert rows_of(top_11_df) == [(1, 12, "T1", "T12", 0.9756, 60, 11)]


@pytest.mark.parametrize(
    ("catalog", "title"), [({"Same": (1, 2)}, "Same"), ({"without": (1, 2)}, "Unknown")]
)
def test_movies_with_same_title_share_neighbour_list(spark, catalog, title):
    pairs = [
        (movie, 10 * movie + other, 1.0, 50)
        for movie in (2, 1)
        for other in range(1, 7)
    ]
    ranked_df = top_neighbours(
        attach_titles(
            make_df(spark, pairs, SIMILARITIES_SCHEMA), titles(spark, **catalog)
        )
    )
    expected = [
        (title, rank, movie)
        for rank, movie in enumerate([11, 12, 13, 14, 15, 16, 21, 22, 23, 24], 1)
    ]
    assert rows_of(ranked_df.select("title_a", "rank", "movie_b")) == expected


def test_repeated_ratings_count_separately_and_produce_self_pairs(spark):
    ratings_df = make_df(spark, [(1, 7, 5), (1, 7, 3), (1, 9, 4), (2, 7, 1)])
    assert rows_of(co_rated_pairs(ratings_df, pair_stats(ratings_df))) == [
        (7, 7, 3, 5, 1),
        (7, 9, 3, 4, 1),
        (7, 9, 5, 4, 1),
    ]


def test_zero_and_non_finite_ratings_produce_no_similar_pairs(spark):
    groups = (
        (1, 2, 11, 0, 5),
        (3, 4, 11, 5, 5),
        (3, 4, 1, NAN, 5),
        (5, 6, 11, 5, 5),
        (5, 6, 1, INF, 5),
    )
    ratings_df = make_df(spark, co_ratings(*groups))
    scores = [row[-1] for row in rows_of(cosine_scores(pair_stats(ratings_df)))]
    assert scores == pytest.approx([0.0, NAN, NAN], nan_ok=True)
    assert item_similarities(ratings_df).isEmpty()


def test_scores_round_half_up_before_ranking(spark):
    raw_scores = [
        (1, 2, 0.97871, 50),
        (1, 3, 0.97874, 50),
        (1, 4, 0.96865, 50),
        (1, 5, 0.95004, 50),
    ]
    rounded_df = round_scores(
        make_df(spark, raw_scores, SIMILARITIES_SCHEMA).withColumnRenamed(
            "score", "raw_score"
        )
    )
    ranked_df = top_neighbours(rounded_df, by="movie_a").select(
        "rank", "movie_b", "score"
    )
    assert rows_of(ranked_df) == [
        (1, 2, 0.9787),
        (2, 3, 0.9787),
        (3, 4, 0.9687),
        (4, 5, 0.95),
    ]
    assert filter_confident(rounded_df, Thresholds(min_score=0.9687)).count() == 3


def test_valid_ratings_accepts_custom_columns(spark):
    df = make_df(
        spark,
        [(1, "a", "4.5"), (1, "b", "n/a"), (None, "c", "1")],
        "buyer int, sku string, stars string",
    )
    assert rows_of(valid_ratings(df, "buyer", "sku", "stars")) == [(1, "a", 4.5)]


def test_incomplete_ratings_reports_null_columns(spark):
    ratings_df = make_df(spark, [(1, 2, NAN), (1, None, 3.0), (None, 2, None)])
    assert rows_of(incomplete_ratings(ratings_df)) == [
        (1, None, 3.0, "movie_id"),
        (None, 2, None, "user_id,rating"),
    ]


def test_current_ratings_keeps_latest_finite_rating(spark):
    rows = [
        rated(1, 1, 5.0, None),
        rated(1, 1, 2.0),
        rated(1, 1, 3.0),
        rated(1, 1, NAN, "2023-01-01"),
    ]
    assert [
        row[:3] for row in rows_of(current_ratings(make_ratings_df(spark, rows)))
    ] == [(1, 1, 3.0)]


@pytest.mark.parametrize(
    "wrong", [{"support_above": -1}, {"list_length": 0}, {"score_above": 95}]
)
def test_invalid_thresholds_raise_value_error(wrong):
    with pytest.raises(ValueError):
        Thresholds(**wrong)
