"""Tests that searches which avoid all-pairs comparison match brute-force results."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from reelkin.operators.approximate import (
    estimate_full_cosines,
    sample_histories,
    well_supported_pairs,
)
from reelkin.operators.copycats import find_near_duplicate_users
from reelkin.operators.full_cosine import full_cosine_lists
from reelkin.operators.itemsets import find_frequent_itemsets
from reelkin.operators.matching import match_titles
from tests.brute_force import brute_force_pair_sums
from tests.made_up import make_df, rows_of
from tests.measuring import work_done

TITLES_SCHEMA = "movie_id bigint, title string"
AUDIENCES_SCHEMA = "user_id bigint, movie_id bigint"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def flatten_histories(histories):
    return [(user, movie) for user, movies in histories.items() for movie in movies]


def test_match_titles_prefers_lowest_edit_distance_then_lowest_id(spark):
    rng = random.Random(0)
    source, target = (
        ["".join(rng.choices("béc", k=rng.randint(1, 6))) for _ in range(n)]
        for n in (200, 60)
    )
    expected = []
    for movie, title in enumerate(source):
        distance, match_id = min(
            (edit_distance(title, other), other_id)
            for other_id, other in enumerate(target)
        )
        expected.append(
            (movie, match_id, distance) if distance <= 1 else (movie, None, None)
        )
    matches_df = match_titles(
        make_df(spark, enumerate(source), TITLES_SCHEMA),
        make_df(spark, enumerate(target), TITLES_SCHEMA),
    )
    assert rows_of(matches_df) == expected


def test_match_titles_ignores_case_punctuation_and_articles_but_not_accents(spark):
    source = [
        (1, "The HARBOUR: a tale (1990)"),
        (2, "Hárbour Tále 1990"),
        (3, "The"),
        (4, None),
    ]
    target = [(7, "Harbour Tale, The (1990)"), (8, "A"), (9, "x")]
    expected = [(1, 7, 0), (2, None, None), (3, None, None), (4, None, None)]
    assert (
        rows_of(
            match_titles(
                make_df(spark, source, TITLES_SCHEMA),
                make_df(spark, target, TITLES_SCHEMA),
            )
        )
        == expected
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(0)
    likes = {
        user: [movie for movie in range(9) if rng.random() < 0.25 + movie % 4 / 6]
        for user in range(60)
    }
    counts = Counter(
        s
        for movies in likes.values()
        for size in (2, 3, 4, 5)
        for s in combinations(movies, size)
    )
    expected = sorted(
        (list(movies), support) for movies, support in counts.items() if support >= 4
    )
    assert max(len(movies) for movies, _ in expected) == 5
    assert (
        rows_of(
            find_frequent_itemsets(
                make_df(spark, flatten_histories(likes), AUDIENCES_SCHEMA),
                min_fans=4,
                max_size=5,
            )
        )
        == expected
    )


def test_near_duplicate_users_pair_with_every_member_of_identical_group(spark):
    histories = {user: set(range(user % 3 * 2, 40)) for user in range(12)}
    histories |= {20: set(range(20, 60)), 21: set(range(19)), 22: set(range(19))}
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(histories.items(), 2)
        if min(len(x), len(y)) >= 20 and len(x & y) / len(x | y) >= 0.8
    ]
    assert (
        rows_of(
            find_near_duplicate_users(
                make_df(spark, flatten_histories(histories), AUDIENCES_SCHEMA)
            )
        )
        == expected
    )


def make_ratings_with_disagreeing_heavy_raters():
    rng = random.Random(0)
    typical_rows = [
        (user, (user + step) % 30, 4.0) for user in range(90) for step in range(12)
    ]
    heavy_rows = [
        (-user, movie, rng.choice([2.0, 5.0]))
        for user in range(1, 14)
        for movie in rng.sample(range(200), 170)
    ]
    return typical_rows + heavy_rows


def reference_full_cosines(ratings):
    squared_norms = Counter()
    for _, movie, rating in ratings:
        squared_norms[movie] += rating * rating
    sums = brute_force_pair_sums(ratings).items()
    return {
        (a, b): (xy / math.sqrt(squared_norms[a] * squared_norms[b]), count)
        for (a, b), (count, _, _, xy) in sums
    }


def test_well_supported_pairs_include_heavy_raters(spark):
    ratings = make_ratings_with_disagreeing_heavy_raters()
    scored = [
        (*pair, xy / math.sqrt(xx * yy), n)
        for pair, (n, xx, yy, xy) in brute_force_pair_sums(ratings, 19).items()
    ]
    expected = sorted(
        (a, b, round(score, 4), n) for a, b, score, n in scored if score > 0.95
    )
    assert 0 < len(expected) < len(scored)
    assert rows_of(well_supported_pairs(make_df(spark, ratings), 20)) == expected


def test_estimated_full_cosines_are_exact_without_sampling(spark):
    ratings = make_ratings_with_disagreeing_heavy_raters()
    result_df = estimate_full_cosines(
        make_df(spark, ratings), 0.555, raters_above=0, oversampling=1e9
    )
    expected = {
        pair: cosine
        for pair, (cosine, _) in reference_full_cosines(ratings).items()
        if cosine >= 0.555
    }
    assert {row[:2]: row[2] for row in rows_of(result_df)} == pytest.approx(expected)


def test_pruned_full_cosine_lists_match_brute_force(spark):
    rng = random.Random(0)
    neighbours = defaultdict(list)
    lengths = [120, 60, 30] + [3] * 60
    rating_values = [-1.0] + [1.0, 3.0, 5.0] * 9
    ratings = [
        (user, m, rng.choice(rating_values))
        for user, n in enumerate(lengths)
        for m in rng.sample(range(150), n)
    ]
    for pair, (cosine, count) in reference_full_cosines(ratings).items():
        for movie, neighbour in (pair, pair[::-1]) if cosine > 0 else ():
            neighbours[movie].append((-round(cosine, 9), neighbour, count))
    expected = [
        (m, *row[1:], rank)
        for m, rows in neighbours.items()
        for rank, row in enumerate(sorted(rows)[:4], 1)
    ]
    for long_history in (20, 100):
        result_df = full_cosine_lists(
            make_df(spark, ratings), n=4, block=20, long_history=long_history
        )
        assert rows_of(result_df.drop("similarity")) == sorted(expected)


def test_full_cosine_lists_avoid_pair_explosion_when_one_user_rates_all_movies(spark):
    ratings_df = spark.range(30_000).selectExpr(
        "0L AS user_id", "id AS movie_id", "2D AS rating"
    )
    counts_df = full_cosine_lists(ratings_df, n=2).groupBy("neighbour_id").count()
    assert rows_of(counts_df) == [(0, 29_999), (1, 29_999), (2, 2)]


def test_full_cosine_lists_avoid_pair_explosion_when_three_users_rate_all_movies(spark):
    rng, num_movies = np.random.default_rng(0), 20_000
    matrix = (
        rng.integers(1, 11, (303, num_movies))
        / 2
        * (rng.random((303, num_movies)) < [[1]] * 3 + [[0.001]] * 300)
    )
    ratings_df = make_df(
        spark,
        [
            (user, movie, matrix[user, movie])
            for user, movie in np.argwhere(matrix).tolist()
        ],
    )
    with work_done(spark) as metrics:
        neighbours = (
            full_cosine_lists(ratings_df)
            .toArrow()
            .sort_by([("movie_id", "ascending"), ("rank", "ascending")])
        )
    assert metrics.shuffled_rows < num_movies**2 / 100
    normalized = matrix / np.linalg.norm(matrix, axis=0)
    sample_ids = np.arange(0, num_movies, 40)
    cosines = (normalized[:, sample_ids].T @ normalized).round(9)
    cosines[np.arange(len(sample_ids)), sample_ids] = 0
    actual = neighbours["neighbour_id"].to_numpy().reshape(num_movies, 10)[sample_ids]
    np.testing.assert_array_equal(actual, np.argsort(-cosines, kind="stable")[:, :10])


def test_full_cosine_lists_prune_low_similarity_pairs_before_shuffle(spark):
    rng, num_movies = np.random.default_rng(0), 2000
    matrix = rng.integers(1, 11, (12, num_movies)) / 2
    ratings_df = make_df(
        spark, [(user, movie, value) for (user, movie), value in np.ndenumerate(matrix)]
    )
    with work_done(spark) as metrics:
        neighbours = (
            full_cosine_lists(ratings_df, n=3)
            .toArrow()
            .sort_by([("movie_id", "ascending"), ("rank", "ascending")])
        )
    assert metrics.shuffled_rows < num_movies**2 / 8
    normalized = matrix / np.linalg.norm(matrix, axis=0)
    cosines = (normalized.T @ normalized).round(9) - np.eye(num_movies)
    actual = neighbours["neighbour_id"].to_numpy().reshape(num_movies, 3)
    np.testing.assert_array_equal(actual, np.argsort(-cosines, kind="stable")[:, :3])


def test_sample_histories_depends_on_seed_but_not_row_order(spark):
    ratings = [(1, movie, 3.0) for movie in range(50)]
    baseline, reordered, reseeded = (
        rows_of(sample_histories(make_df(spark, rows), keep=10, seed=seed))
        for rows, seed in ((ratings, 1), (ratings[::-1], 1), (ratings, 2))
    )
    assert baseline == reordered != reseeded
