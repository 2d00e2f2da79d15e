"""Brute-force reference implementation of the pair sums, used to verify the distributed results."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import DataFrame


def brute_force_pair_sums(ratings, support_above: int = 0) -> dict[tuple, tuple]:
    """Compute co-rating count, Σx², Σy² and Σxy per movie pair from (user, movie, rating) rows, including duplicates."""
    ratings_by_user = defaultdict(list)
    for user, movie, rating in ratings:
        ratings_by_user[user].append((movie, math.isnan(rating), rating))
    sums = defaultdict(lambda: (0, 0.0, 0.0, 0.0))
    for user_ratings in ratings_by_user.values():
        for (movie_a, _, x), (movie_b, _, y) in combinations(sorted(user_ratings), 2):
            count, sum_xx, sum_yy, sum_xy = sums[movie_a, movie_b]
            sums[movie_a, movie_b] = (
                count + 1,
                sum_xx + x * x,
                sum_yy + y * y,
                sum_xy + x * y,
            )
    return {pair: values for pair, values in sums.items() if values[0] > support_above}


def assert_pair_sums(result: DataFrame, expected: dict[tuple, tuple]) -> None:
    rows = result.select(
        "movie_a", "movie_b", "co_ratings", "sum_xx", "sum_yy", "sum_xy"
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        assert row[2:] == pytest.approx(expected[row[:2]], nan_ok=True), row
