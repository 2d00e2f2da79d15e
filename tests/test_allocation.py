"""Test that parallel allocation matches a sequential greedy reference implementation."""

import random
from collections import Counter

import pytest

from reelkin.operators.allocation import allocate
from reelkin.plans.inputs_sql import AUDIENCES
from reelkin.plans.recommendations import promotion_allocation_job
from reelkin.plans.recommendations_sql import RECOMMENDATION_CANDIDATES
from tests.comparing import assert_same_table, run_sql_to_pandas
from tests.made_up import make_arrow_table, make_df, rows_of

STRENGTHS_SCHEMA = "user_id bigint, movie_id bigint, strength double"
CAPACITIES_SCHEMA = "movie_id bigint, capacity bigint"
ALLOCATION_SCHEMA = "user_id bigint, slot int, movie_id bigint, strength double"


def reference_greedy_allocation(offers, capacities, max_per_user=3):
    user_counts = Counter()
    movie_counts = Counter()
    allocations = []
    for user, movie, strength in sorted(
        offers, key=lambda offer: (-round(offer[2], 6), *offer[:2])
    ):
        if user_counts[user] < max_per_user and movie_counts[movie] < capacities.get(
            movie, 0
        ):
            user_counts[user] += 1
            movie_counts[movie] += 1
            allocations.append((user, user_counts[user], movie, strength))
    return sorted(allocations)


@pytest.mark.parametrize("per_user, slice_rows", [(1, 1000), (3, 100)])
def test_matches_reference_with_low_capacity_ties_and_hot_key(
    spark, per_user, slice_rows
):
    rng = random.Random(per_user)
    pairs = [
        (user, movie)
        for user in range(200)
        for movie in {0, *rng.sample(range(30), rng.randint(0, 8))}
    ]
    offers = [
        (user, movie, rng.randint(1, 4) + 2 * (movie == 0) + rng.random() * 1e-8)
        for user, movie in pairs
    ]
    capacities = {0: 120} | {movie: rng.randint(0, 15) for movie in range(1, 28)}
    result_df = allocate(
        make_df(spark, offers, STRENGTHS_SCHEMA),
        make_df(spark, capacities.items(), CAPACITIES_SCHEMA),
        per_user,
        slice_rows,
    )
    assert rows_of(result_df) == reference_greedy_allocation(
        offers, capacities, per_user
    )


def test_rejection_cascades_to_subsequent_users(spark):
    offers = [
        (0, 0, 9.0),
        *(
            (user, user - 1 + step, 9.0 - user - step / 2)
            for user in range(1, 4)
            for step in (0, 1)
        ),
    ]
    result_df = allocate(
        make_df(spark, offers, STRENGTHS_SCHEMA),
        make_df(spark, [(n, 1) for n in range(3)], CAPACITIES_SCHEMA),
        per_user=1,
    )
    assert [row[:3] for row in rows_of(result_df)] == [(0, 1, 0), (1, 1, 1), (2, 1, 2)]


def test_empty_offers_produce_empty_allocation(spark):
    assert allocate(
        make_df(spark, [], STRENGTHS_SCHEMA), make_df(spark, [], CAPACITIES_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize(
    "folder",
    [
        pytest.param(
            name,
            marks=pytest.mark.result_of(query=promotion_allocation_job, folder=name),
        )
        for name in ("data_dir", "odd_dir")
    ],
)
def test_promotion_allocation_matches_reference_on_full_tables(
    request, result_table, folder
):
    input_dir = request.getfixturevalue(folder)
    offers = (
        run_sql_to_pandas(RECOMMENDATION_CANDIDATES, input_dir)
        .drop(columns="because_of")
        .itertuples(index=False)
    )
    capacities = dict(
        run_sql_to_pandas(f"WITH {AUDIENCES} FROM audience_size", input_dir).itertuples(
            index=False
        )
    )
    assert_same_table(
        result_table,
        make_arrow_table(
            reference_greedy_allocation(offers, capacities), ALLOCATION_SCHEMA
        ),
    )
    assert result_table.num_rows > 0
