"""Tests that stripe aggregation produces the same sums as pairwise aggregation with a much smaller shuffle."""

import random
from itertools import combinations

import pytest

from reelkin.functions.terms import once
from reelkin.operators import stripes
from reelkin.operators.measures import find_similar_users
from reelkin.operators.pairing import direct_sums, pair_sums
from reelkin.operators.similarity import COSINE_TERMS, pair_stats
from reelkin.operators.tiling import ACTIVE, GUARDED, PASSIVE
from tests.brute_force import assert_pair_sums, brute_force_pair_sums
from tests.made_up import INF, NAN, make_df, rows_of
from tests.measuring import work_done


@pytest.fixture
def striped(monkeypatch):
    monkeypatch.setattr(stripes, "PLAIN_PAIRS", 0)


def make_skewed_ratings(seed, rating_values):
    """Generate ratings with three movies rated by every user and a long tail of IDs that are negative or exceed 32 bits."""
    rng = random.Random(seed)
    tail_ids = [(i - 150) * 2**33 for i in range(300)]
    histories = (
        [1, 2, 3, *rng.sample(tail_ids, rng.choice([1, 5, 20, 90]))] for _ in range(60)
    )
    return [
        (user, movie, rng.choice(rating_values))
        for user, movies in enumerate(histories)
        for movie in movies
    ]


@pytest.mark.parametrize(("support_above", "block"), [(0, None), (3, 16)])
def test_striped_sums_match_brute_force(spark, striped, support_above, block):
    ratings = make_skewed_ratings(
        support_above, [0.5, 3.0, 5.0] * 20 + [-1.0, 0.0, INF, -INF, NAN]
    )
    ratings += [(user, movie, 0.0) for user, movie, _ in ratings[::19]]
    expected = brute_force_pair_sums(ratings, support_above)
    assert_pair_sums(
        pair_stats(make_df(spark, ratings), support_above, block), expected
    )


def test_stripes_aggregate_each_group_separately(spark, striped):
    ratings_by_year = {
        year: make_skewed_ratings(year, [1.0, 4.5]) for year in (2021, 2022)
    }
    rows = [
        (year, f"user {user}", *rest)
        for year, ratings in ratings_by_year.items()
        for user, *rest in ratings
    ]
    ratings_df = make_df(
        spark, rows, "year int, user_id string, movie_id bigint, rating double"
    )
    sums_df = pair_sums(ratings_df, COSINE_TERMS, 3, within=["year"])
    for year, ratings in ratings_by_year.items():
        assert_pair_sums(
            sums_df.filter(f"year = {year}"), brute_force_pair_sums(ratings, 3)
        )


def test_stripes_pair_only_compatible_tiers(spark, striped):
    rows = [
        (movie % 7 % 4, movie, [ACTIVE, GUARDED, PASSIVE][movie % 3])
        for movie in range(210)
    ]
    expected = [
        (a[1], b[1], 1)
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and a[2] + b[2] >= ACTIVE
    ]
    sums_df = direct_sums(
        make_df(spark, rows, "user_id int, movie_id int, tier int"),
        {"met": once},
        block=40,
    )
    assert sums_df.dtypes == [("movie_a", "int"), ("movie_b", "int"), ("met", "bigint")]
    assert rows_of(sums_df) == expected


def test_low_overlap_user_pairs_are_not_shuffled(spark):
    rng = random.Random(0)
    random_ratings = [
        (user, movie, 4.0)
        for user in range(2000)
        for movie in rng.sample(range(250), 12)
    ]
    identical_ratings = [(user, movie, 4.0) for user in (-1, -2) for movie in range(11)]
    with work_done(spark) as metrics:
        actual = rows_of(
            find_similar_users(make_df(spark, random_ratings + identical_ratings))
        )
    assert actual == [(-2, -1, 1.0, 11, 1), (-1, -2, 1.0, 11, 1)]
    assert metrics.shuffled_rows < 10 * len(random_ratings)
