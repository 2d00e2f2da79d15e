"""Tiling and deferring long histories do not change the generated pairs or their sums."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings, strategies

from reelkin.operators.pairing import pair_sums
from reelkin.operators.similarity import COSINE_TERMS, pair_stats
from reelkin.operators.tiling import ACTIVE, GUARDED, PASSIVE, tiled_pairs
from tests.brute_force import assert_pair_sums, brute_force_pair_sums
from tests.made_up import INF, NAN, make_df, rows_of


def make_long_tailed_ratings(seed, users=90, movies=40):
    """Generate ratings with varied user history lengths and long-tailed movie popularity."""
    rng = random.Random(seed)
    return [
        (user, movie, rng.randint(1, 10) / 2)
        for user in range(users)
        for movie in range(movies)
        if rng.random() < (1 + user) / users * 8 / (8 + movie)
    ]


@pytest.mark.parametrize("block", [1, 4, 100])
def test_tiling_emits_each_pair_with_compatible_tiers_exactly_once(spark, block):
    rng = random.Random(block)
    tier_mixes = [
        [ACTIVE],
        [PASSIVE],
        [GUARDED, PASSIVE],
        [ACTIVE, PASSIVE],
        [ACTIVE, GUARDED, PASSIVE],
    ]
    entries = [
        (group, rng.randrange(25), rng.choice(mix))
        for group, mix in enumerate(tier_mixes)
        for _ in range(30)
    ]
    incompatible_tiers = [{PASSIVE}, {PASSIVE, GUARDED}]
    expected = [
        (a[0], a[1], b[1])
        for a, b in combinations(sorted(entries), 2)
        if a[0] == b[0] and a[1] != b[1] and {a[2], b[2]} not in incompatible_tiers
    ]
    pairs_df = tiled_pairs(
        make_df(spark, entries, "grp int, member int, tier int"),
        ["grp"],
        "member",
        block,
    )
    assert rows_of(pairs_df.select("grp", "a.member", "b.member")) == sorted(expected)


@pytest.mark.parametrize(
    ("support_above", "block"), [(0, 4), (2, 8), (10, 3), (10, 14), (45, 2)]
)
def test_deferring_long_histories_matches_brute_force(spark, support_above, block):
    ratings = make_long_tailed_ratings(support_above, users=160)
    expected = brute_force_pair_sums(ratings, support_above)
    assert expected
    assert_pair_sums(
        pair_sums(make_df(spark, ratings), COSINE_TERMS, support_above, block=block),
        expected,
    )


def test_deferring_matches_brute_force_with_duplicate_ratings(spark):
    ratings = make_long_tailed_ratings(1)
    rng = random.Random(1)
    ratings += [
        (user, movie, 1.5) for user, movie, _ in rng.sample(ratings, 60)
    ] + rng.sample(ratings, 4) * 12
    ratings += [row for row in ratings if row[0] % 7 == 4]
    assert_pair_sums(
        pair_stats(make_df(spark, ratings), support_above=10, block=5),
        brute_force_pair_sums(ratings, 10),
    )


def test_pair_sums_are_computed_independently_per_group(spark):
    ratings_by_year = {year: make_long_tailed_ratings(year) for year in (2021, 2022)}
    rows = [
        (year, *row) for year, ratings in ratings_by_year.items() for row in ratings
    ]
    ratings_df = make_df(
        spark, rows, "year int, user_id bigint, movie_id bigint, rating double"
    )
    sums_df = pair_sums(ratings_df, COSINE_TERMS, 5, within=["year"], block=6)
    for year, ratings in ratings_by_year.items():
        assert_pair_sums(
            sums_df.filter(f"year = {year}"), brute_force_pair_sums(ratings, 5)
        )


def test_long_history_is_not_expanded_into_all_pairs(spark):
    """The user's 45 billion co-ratings are too many to generate, but the user still counts toward the supported pair."""
    long_history_df = spark.range(300_000).selectExpr(
        "0L AS user_id", "id AS movie_id", "2D AS rating"
    )
    others_df = make_df(
        spark, [(user, movie, 1.0) for user in range(1, 11) for movie in (5, 77)]
    )
    assert_pair_sums(
        pair_sums(long_history_df.union(others_df), COSINE_TERMS, 10),
        {(5, 77): (11, 14, 14, 14)},
    )


def test_duplicated_long_history_is_not_expanded_into_all_pairs(spark):
    long_history_df = spark.range(100_000).selectExpr(
        "0L AS user_id", "id AS movie_id", "2D AS rating"
    )
    others_df = make_df(
        spark, [(user, movie, 1.0) for user in range(1, 8) for movie in (5, 77)]
    )
    assert_pair_sums(
        pair_stats(long_history_df.union(long_history_df).union(others_df), 10),
        {(5, 77): (11, 23, 23, 23)},
    )


def test_million_duplicate_ratings_are_aggregated_without_expansion(spark):
    duplicates_df = spark.range(10**6).selectExpr(
        "1L AS user_id", "7L AS movie_id", "2D AS rating"
    )
    pair_count = 10**6 * (10**6 - 1) // 2
    expected = {
        (7, 7): (pair_count, 4 * pair_count, 4 * pair_count, 4 * pair_count),
        (7, 9): (10**6, 4e6, 9e6, 6e6),
    }
    assert_pair_sums(
        pair_stats(duplicates_df.union(make_df(spark, [(1, 9, 3.0)]))), expected
    )


def test_non_finite_duplicates_propagate_as_in_brute_force(spark):
    values = [-INF, -1.0, 0.0, 3.0, INF, NAN]
    multisets = [
        multiset
        for size in (1, 2, 3)
        for multiset in combinations(values + [0.0, INF], size)
    ]
    rng = random.Random(0)
    ratings = [
        (user, 2 * user + i, value)
        for user in range(1500)
        for i in (0, 1)
        for value in rng.choice(multisets)
    ]
    assert_pair_sums(
        pair_stats(make_df(spark, ratings)), brute_force_pair_sums(ratings)
    )


_ROWS = strategies.tuples(
    strategies.integers(1, 3),
    strategies.sampled_from([-1, 2, 10, 2**40]),
    strategies.floats(-5, 10, width=16),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    ratings=strategies.lists(_ROWS, max_size=40), partitions=strategies.integers(1, 5)
)
def test_sums_are_independent_of_row_order_and_partitioning(spark, ratings, partitions):
    assert_pair_sums(
        pair_stats(make_df(spark, ratings).repartition(partitions)),
        brute_force_pair_sums(ratings),
    )
