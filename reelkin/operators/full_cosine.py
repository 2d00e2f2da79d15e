"""Neighbour lists by cosine similarity of full rating vectors, which penalizes pairs with few common raters.

There is no support threshold, so a user who rated the whole catalog generates every possible movie pair. The
longest histories are therefore not expanded into pairs. Each becomes one axis of a small per-movie vector, and the
dot products give those users' contribution to each cosine. A movie's top neighbours either share another rater with
it or rank highest on that contribution alone, in which case an exact vector search finds them.

When all histories can be expanded, most pairs score far too low to reach the top N. Each movie's top neighbours
within one catalog partition give a lower bound for its list, and pairs below the bounds of both movies are pruned
during aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import round_to_decimals, is_finite
from reelkin.functions.terms import least, once, product
from reelkin.models.cells import best_matches
from reelkin.operators.measures import with_movie_norms
from reelkin.operators.neighbours import neighbour_lists
from reelkin.operators.pairing import (
    PAIR,
    symmetrize_pairs,
    direct_sums,
    join_both_sides,
)
from reelkin.operators.skew import find_hot_keys, top_k
from reelkin.operators.tiling import BLOCK, choose_block_size
from reelkin.scratch import materialize
from reelkin.thresholds import LIST_LENGTH

LONG_HISTORY = 4 * BLOCK

# Long histories beyond this count are expanded in tiles, like any other history.
_MAX_AXES = 64
_DECIMALS = 9

# More partitions make the lower bounds cheaper to compute, but looser.
_CATALOG_PARTITIONS = 16

# Carry the movie norm on each rating row, which is far cheaper than joining norms to pairs.
_TERMS = {
    "co_ratings": once,
    "sum_xy": product("rating", "rating"),
    "sum_norms": product("norm", "norm"),
}


def full_cosine_lists(
    ratings: DataFrame,
    n: int = LIST_LENGTH,
    block: int | None = None,
    long_history: int | None = None,
) -> DataFrame:
    """Return each movie's top ``n`` neighbours with a positive ``similarity``.

    Similarities are compared at nine decimals, with ties broken by lower id. Only histories longer than
    ``long_history`` become vector axes; by default, those that are too expensive to expand into pairs.
    """
    entries = materialize(with_movie_norms(ratings))
    if long_history is None:
        long_history = max(choose_block_size(entries, ["user_id"]), LONG_HISTORY)
    hot_users = find_hot_keys(entries, ["user_id"], long_history).orderBy(
        F.desc("key_rows"), "user_id"
    )
    if axis_users := [row.user_id for row in hot_users.take(_MAX_AXES)]:
        pairs = _candidate_pairs_with_axes(entries, axis_users, n, block)
    else:
        pairs = _candidate_pairs_by_lower_bound(entries, n, block)
    scored = pairs.selectExpr(
        *PAIR, "sum_xy / norms AS similarity", "co_ratings"
    ).filter("similarity > 0")
    return neighbour_lists(scored, n, by=round_to_decimals("similarity", _DECIMALS))


def _candidate_pairs_by_lower_bound(
    entries: DataFrame, n: int, block: int | None
) -> DataFrame:
    """Return ``co_ratings``, ``sum_xy`` and ``norms`` for the pairs that remain after lower-bound pruning."""
    partitioned = entries.withColumn(
        "part", F.expr(f"pmod(xxhash64('part', movie_id), {_CATALOG_PARTITIONS})")
    )
    partition_sums = direct_sums(partitioned, _TERMS, block, within=["part"])
    local_top_n = neighbour_lists(
        partition_sums.selectExpr(*PAIR, "sum_xy / (sum_norms / co_ratings) AS score"),
        n,
    )
    # Subtract a tolerance to keep pairs that may tie with the n-th score after rounding.
    lower_bounds = local_top_n.filter(
        is_finite("score") & (F.col("rank") == n)
    ).selectExpr("movie_id", f"score - 2e-{_DECIMALS} AS floor")
    pairs = direct_sums(
        materialize(
            entries.join(materialize(lower_bounds), "movie_id", "left").fillna(
                {"floor": 0.0}
            )
        ),
        {
            **_TERMS,
            "sum_floors": lambda a, b: least(a["floor"], b["floor"])
            * a["norm"]
            * b["norm"],
        },
        block,
        wanted=lambda sums: ~(sums["sum_xy"] * sums["co_ratings"] < sums["sum_floors"]),
    )
    return pairs.withColumn("norms", F.expr("sum_norms / co_ratings"))


def _candidate_pairs_with_axes(
    entries: DataFrame, axis_users: list[int], n: int, block: int | None
) -> DataFrame:
    """Return ``co_ratings``, ``sum_xy`` and ``norms`` for candidate pairs, using ``axis_users`` as vector axes."""
    is_axis_user = F.col("user_id").isin(axis_users)
    axis_ratings = F.array(
        *(
            F.max(F.when(F.col("user_id") == user_id, F.col("rating")))
            for user_id in axis_users
        )
    )
    profiles = materialize(
        entries.filter(is_axis_user)
        .groupBy("movie_id", "norm")
        .agg(axis_ratings.alias("stars"))
    )
    partial_sums = materialize(
        direct_sums(entries.filter(~is_axis_user), _TERMS, block)
    )
    products = [f"stars_a[{axis}] * stars_b[{axis}]" for axis in range(len(axis_users))]
    return join_both_sides(
        partial_sums.join(_top_pairs_by_axes(profiles, partial_sums, n), PAIR, "full"),
        profiles,
    ).selectExpr(
        *PAIR,
        " + ".join(
            [
                "coalesce(co_ratings, 0)",
                *(f"int({term} IS NOT NULL)" for term in products),
            ]
        )
        + " AS co_ratings",
        " + ".join(f"coalesce({term}, 0)" for term in ["sum_xy", *products])
        + " AS sum_xy",
        "coalesce(sum_norms / co_ratings, norm_a * norm_b) AS norms",
    )


def _top_pairs_by_axes(
    profiles: DataFrame, partial_sums: DataFrame, n: int
) -> DataFrame:
    """Pair each movie with its top ``n`` matches based on the axis users alone.

    Pairs with a negative dot product over the remaining users are excluded from the search.
    """
    vector_expr = "transform(stars, rating -> coalesce(rating / norm, 0)) AS vector"
    movies = profiles.filter("exists(stars, rating -> rating <> 0)").selectExpr(
        "movie_id", vector_expr
    )
    negative_pairs = symmetrize_pairs(partial_sums.filter("sum_xy < 0").select(*PAIR))
    excluded = materialize(
        negative_pairs.union(movies.select("movie_id", "movie_id")).toDF(
            "asker_id", "movie_id"
        )
    )
    max_excluded = (
        excluded.groupBy("asker_id").count().agg(F.max("count")).first()[0] or 0
    )
    # Many movies have identical vectors. Ties are broken by lower id, so keep only the lowest ids per vector.
    candidates = materialize(
        top_k(movies, ["vector"], ["movie_id"], n + max_excluded).withColumn(
            "prior", F.lit(0.0)
        )
    )
    top_n = best_matches(
        movies.toDF("asker_id", "vector"), candidates, excluded, n, _DECIMALS
    )
    return top_n.selectExpr(
        "least(asker_id, movie_id) AS movie_a",
        "greatest(asker_id, movie_id) AS movie_b",
    ).distinct()
