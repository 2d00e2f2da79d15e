"""Test that campaign allocation avoids shuffling every offer while producing the same results."""

import random

import pytest

from reelkin.operators import allocation, recommending
from tests.made_up import make_df, rows_of
from tests.measuring import work_done
from tests.test_allocation import (
    CAPACITIES_SCHEMA,
    STRENGTHS_SCHEMA,
    reference_greedy_allocation,
)


def test_offers_for_fully_allocated_users_are_not_shuffled(spark):
    offers = [
        (user, movie, 1.0 + (movie == user % 200))
        for user in range(201)
        for movie in range(200)
    ]
    capacities = {movie: 1 + (movie > 0) for movie in range(200)}
    with work_done(spark) as metrics:
        result_df = allocation.allocate(
            make_df(spark, offers, STRENGTHS_SCHEMA),
            make_df(spark, capacities.items(), CAPACITIES_SCHEMA),
            1,
        )
    assert rows_of(result_df) == reference_greedy_allocation(offers, capacities, 1)
    assert metrics.shuffled_rows < len(offers) / 10


def test_cutoffs_still_prune_offers_when_over_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(allocation, "SHARED_BARS", 1)
    offers = [
        (user, movie, 9.0 - movie) for user in range(4) for movie in (user % 2, 2, 3)
    ]
    capacities = {0: 1, 1: 1, 3: 2}
    result_df = allocation.allocate(
        make_df(spark, offers, STRENGTHS_SCHEMA),
        make_df(spark, capacities.items(), CAPACITIES_SCHEMA),
        1,
    )
    assert rows_of(result_df) == reference_greedy_allocation(offers, capacities, 1)


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_blockwise_scoring_matches_join_based_scoring(spark, id_type):
    rng = random.Random(0)
    as_id = str if id_type == "string" else lambda n: (n - 20) << 40
    histories = [
        range(55),
        *(rng.sample(range(60), rng.randint(1, 9)) for _ in range(80)),
    ]
    rows = [
        (as_id(user), as_id(m), rng.randint(6, 10) / 2)
        for user, movies in enumerate(histories)
        for m in movies
    ]
    edges = [
        (as_id(m), as_id(other), rng.randint(3, 4) / 4)
        for m in range(50)
        for other in rng.sample(range(70), 5)
    ]
    ratings_df = make_df(
        spark, rows, f"user_id {id_type}, movie_id {id_type}, rating double"
    )
    neighbours_df = make_df(
        spark, edges, f"movie_id {id_type}, neighbour_id {id_type}, score double"
    )
    expected = rows_of(recommending.score_candidates(ratings_df, neighbours_df))
    assert as_id(0) in {row[0] for row in expected}
    assert (
        rows_of(
            recommending.score_candidates(ratings_df, neighbours_df, block_ratings=40)
        )
        == expected
    )
