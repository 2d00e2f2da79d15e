"""Iterative algorithms on the directed graph with edges from ``movie_id`` to ``neighbour_id``.

Each iteration is a join and an aggregation. Intermediate state is materialized to truncate lineage,
so query plans stay small and losing an executor means recomputing at most a few iterations.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import round_to_decimals
from reelkin.operators.ratings import USER_MOVIE
from reelkin.operators.skew import prepare_for_skew_join, top_k
from reelkin.scratch import IterationState, materialize, self_cleaning
from reelkin.thresholds import LIST_LENGTH

LINK = ["movie_id", "neighbour_id"]
DAMPING = 0.85

# Maximum number of iterations in one query plan before the result is materialized.
_STEPS_PER_PLAN = 5

# Number of leader pointers each node follows in one contraction step.
_LEADER_HOPS = 3


def mutual_links(lists: DataFrame) -> DataFrame:
    """Return a materialized table of the edges that exist in both directions."""
    links = materialize(lists, *LINK)
    return materialize(links.join(links.toDF(*reversed(LINK)), LINK, "left_semi"))


def contract_graph(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``label``. Expects one label per ``movie_id``."""
    return (
        links.join(labels.selectExpr("movie_id", "label AS from_label"), "movie_id")
        .join(
            labels.selectExpr("movie_id AS neighbour_id", "label AS to_label"),
            "neighbour_id",
        )
        .drop(*LINK)
        .withColumnsRenamed({"from_label": "movie_id", "to_label": "neighbour_id"})
    )


def resolve_final_labels(label_tables: list[DataFrame]) -> DataFrame:
    """Resolve each movie's final ``label`` by composing successive label tables."""
    # The last tables are the smallest, so join them first.
    labels = label_tables[-1]
    for earlier in reversed(label_tables[:-1]):
        later = labels.selectExpr("movie_id AS label", "label AS later_label")
        labels = earlier.join(later, "label", "left").selectExpr(
            "movie_id", "coalesce(later_label, label) AS label"
        )
    return materialize(labels)


def assign_group_ids(labels: DataFrame) -> DataFrame:
    """Return each movie's ``group_id`` (the lowest movie id with the same label) and ``group_size``."""
    groups = labels.groupBy("label").agg(
        F.expr("min(movie_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    return labels.join(prepare_for_skew_join(groups), "label").select(
        "movie_id", "group_id", "group_size"
    )


@self_cleaning
def connected_groups(links: DataFrame) -> DataFrame:
    """Return the ``group_id`` and ``group_size`` of each movie's connected component. Edges must be symmetric.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into its leader,
    the node with the lowest hash among itself and its neighbours. The graph shrinks by a constant factor
    per iteration, so even a long chain converges in a logarithmic number of iterations.
    """
    label_tables = []
    leader_state = IterationState()
    link_state = IterationState()
    for step in count():
        src_hash = f"xxhash64(movie_id, {step})"
        dst_hash = f"xxhash64(neighbour_id, {step})"
        leader_expr = F.expr(
            f"if(min({dst_hash}) < {src_hash}, min_by(neighbour_id, {dst_hash}), movie_id) AS label"
        )
        leaders = leader_state.advance(links.groupBy("movie_id").agg(leader_expr))
        label_tables.append(resolve_final_labels([leaders] * _LEADER_HOPS))
        links = link_state.advance(
            contract_graph(links, label_tables[-1])
            .filter("movie_id <> neighbour_id")
            .distinct()
        )
        if links.isEmpty():
            break
    return assign_group_ids(resolve_final_labels(label_tables))


@self_cleaning
def nearest_starts(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from ``starts``.

    Returns each reachable movie's minimum ``hops`` and nearest ``start_id``, with ties broken by lower id.
    """
    links = materialize(links, *LINK)
    frontier = materialize(
        starts.selectExpr("movie_id", "0 AS hops", "movie_id AS start_id")
    )
    levels = [frontier]
    visited_state = IterationState()
    while not frontier.isEmpty():
        if len(levels) > _STEPS_PER_PLAN:
            levels = [visited_state.advance(reduce(DataFrame.unionByName, levels))]
        frontier = materialize(
            frontier.join(links, "movie_id")
            .groupBy(F.expr("neighbour_id AS movie_id"))
            .agg(F.expr("min(hops) + 1 AS hops"), F.expr("min(start_id) AS start_id"))
            .join(reduce(DataFrame.unionByName, levels), "movie_id", "left_anti")
        )
        levels.append(frontier)
    return reduce(DataFrame.unionByName, levels)


@self_cleaning
def walk_with_restart(
    lists: DataFrame, starts: DataFrame, steps: int, weight: str = "1"
) -> DataFrame:
    """Run a random walk with restart over neighbour lists. ``value`` in ``starts`` is the restart distribution.

    Transition probabilities are proportional to ``weight``. Any additional columns in ``starts``
    identify independent walks, which are all computed together.
    """
    transition_expr = (
        f"{DAMPING}D * {weight} / sum({weight}) OVER (PARTITION BY movie_id) AS share"
    )
    links = materialize(lists.selectExpr(*LINK, transition_expr))
    walk_keys = [name for name in starts.columns if name not in ("movie_id", "value")]
    values = starts = materialize(starts)
    restart = starts.selectExpr(
        *walk_keys, "movie_id", f"(1 - {DAMPING}) * value AS value"
    )
    state = IterationState()
    for step in range(1, steps + 1):
        values = (
            values.join(links, "movie_id")
            .selectExpr(
                *walk_keys, "neighbour_id AS movie_id", "share * value AS value"
            )
            .unionByName(restart)
            .groupBy(*walk_keys, "movie_id")
            .agg(F.expr("sum(value) AS value"))
        )
        if step % _STEPS_PER_PLAN == 0 and step < steps:
            values = state.advance(values)
    return values


def pagerank(lists: DataFrame, steps: int = 20) -> DataFrame:
    """Compute the score-weighted ``pagerank`` and in-degree (``listed_by``) of each movie with a neighbour list."""
    lists = materialize(lists)
    movies = lists.select("movie_id").distinct()
    starts = movies.withColumn("value", F.lit(1 / max(movies.count(), 1)))
    in_degrees = lists.groupBy(F.expr("neighbour_id AS movie_id")).agg(
        F.expr("count(*) AS listed_by")
    )
    return (
        walk_with_restart(lists, starts, steps, weight="score")
        .join(in_degrees, "movie_id", "left")
        .selectExpr(
            "movie_id", "value AS pagerank", "coalesce(listed_by, 0) AS listed_by"
        )
    )


def genre_crossovers(
    lists: DataFrame, genre_sets: DataFrame, n: int = LIST_LENGTH, steps: int = 10
) -> DataFrame:
    """Return the top ``n`` movies outside each genre by ``affinity``, a personalized PageRank seeded from the genre."""
    lists = materialize(lists)
    movie_genres = genre_sets.selectExpr("movie_id", "explode(genres) AS genre")
    members = movie_genres.join(lists, "movie_id", "left_semi")
    starts = members.join(
        prepare_for_skew_join(
            members.groupBy("genre").agg(F.expr("1 / count(*) AS value"))
        ),
        "genre",
    )
    out_of_genre = (
        walk_with_restart(lists, starts, steps)
        .join(movie_genres, ["genre", "movie_id"], "left_anti")
        .filter("value > 0")
        .withColumnRenamed("value", "affinity")
    )
    return top_k(
        out_of_genre,
        ["genre"],
        [F.desc(round_to_decimals("affinity", 12)), "movie_id"],
        n,
    )


@self_cleaning
def dense_core(
    current: DataFrame, min_user_ratings: int = 5, min_movie_ratings: int = 11
) -> DataFrame:
    """Return the k-core: the largest subset of ratings in which every user and movie meets its minimum count.

    The only state carried between iterations is ``spare``, each user's or movie's rating count minus its
    minimum. Each iteration prunes the nodes where it is negative and decrements their neighbours' counts.
    """
    ratings = materialize(current)
    surplus_expr = F.expr(
        f"count(*) - if(movie_id IS NULL, {min_user_ratings}, {min_movie_ratings}) AS spare"
    )
    node_state = IterationState()
    pruned_state = IterationState()
    nodes = node_state.advance(
        ratings.groupingSets([["user_id"], ["movie_id"]], *USER_MOVIE).agg(surplus_expr)
    )
    while not (pruned := pruned_state.advance(nodes.filter("spare < 0"))).isEmpty():
        nodes = node_state.advance(
            nodes.filter("spare >= 0")
            .union(
                ratings.join(pruned, "user_id", "left_semi").selectExpr(
                    "NULL", "movie_id", "-1L"
                )
            )
            .union(
                ratings.join(pruned, "movie_id", "left_semi").selectExpr(
                    "user_id", "NULL", "-1L"
                )
            )
            .groupBy(*USER_MOVIE)
            .agg(
                F.expr("sum(spare) AS left_over"), F.expr("max(spare) >= 0 AS still_in")
            )
            .filter("still_in")
            .selectExpr(*USER_MOVIE, "left_over AS spare")
        )
    return (
        ratings.join(nodes, "user_id", "left_semi")
        .join(nodes, "movie_id", "left_semi")
        .select(*current.columns)
    )
