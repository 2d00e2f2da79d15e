"""Test graph algorithms on synthetic graphs with known results."""

import random
from itertools import combinations, pairwise

from reelkin.operators.communities import find_communities
from reelkin.operators.graph import connected_groups, dense_core, nearest_starts
from tests.made_up import make_df, rows_of

EDGES_SCHEMA = "movie_id bigint, neighbour_id bigint"


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(0).sample(range(10, 2010), 2000)
    edges = [edge for a, b in [*pairwise(chain), (1, 2)] for edge in ((a, b), (b, a))]
    expected = [(1, 1, 2), (2, 1, 2), *((movie, 10, 2000) for movie in sorted(chain))]
    assert rows_of(connected_groups(make_df(spark, edges, EDGES_SCHEMA))) == expected


def test_bfs_follows_edge_direction_and_breaks_ties_by_lowest_source_id(spark):
    edges = [(1, 10), (2, 10), (2, 1), (3, 1), *pairwise(range(10, 18)), (17, 10)]
    distances_df = nearest_starts(
        make_df(spark, edges, EDGES_SCHEMA),
        make_df(spark, [(2,), (1,)], "movie_id bigint"),
    )
    assert rows_of(distances_df) == [
        (1, 0, 1),
        (2, 0, 2),
        *((movie, movie - 9, 1) for movie in range(10, 18)),
    ]


def test_pruning_cascades_until_only_k_core_remains(spark):
    core = [(user, movie, 3.0) for user in (1, 2) for movie in (1, 2)]
    tail = [(user, movie, 3.0) for user in range(3, 7) for movie in (user - 1, user)]
    assert (
        rows_of(
            dense_core(
                make_df(spark, core + tail), min_user_ratings=2, min_movie_ratings=2
            )
        )
        == core
    )


def test_recovers_planted_communities_despite_hub_vertex(spark):
    cliques = [range(start, start + 8) for start in (10, 20, 30, 40)]
    pairs = [
        (a, b, 1.0) for clique in cliques for a, b in combinations([*clique, 99], 2)
    ] + [(17, 20, 1.0)]
    communities_df = find_communities(
        make_df(spark, pairs, "movie_a bigint, movie_b bigint, score double")
    )
    expected = [(movie, clique[0]) for clique in cliques for movie in clique]
    assert (
        rows_of(
            communities_df.filter("movie_id <> 99").select("movie_id", "community_id")
        )
        == expected
    )
