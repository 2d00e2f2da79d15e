"""Frequent itemset mining and heavy-hitter detection for movies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.pairing import pair_sums, join_both_sides
from reelkin.operators.ratings import USER_MOVIE, history_lengths
from reelkin.operators.skew import find_hot_keys
from reelkin.scratch import materialize


def find_frequent_itemsets(
    likes: DataFrame, min_fans: int = 50, max_size: int = 4
) -> DataFrame:
    """Return every itemset of 2 to ``max_size`` ``movies`` with a support of at least ``min_fans`` users.

    Itemsets grow one movie at a time, as in Apriori (Agrawal and Srikant, VLDB 1994), in ascending order
    of movie support. Each candidate is checked against the users who support its prefix, so the subsets
    of a history are never enumerated and a popular movie's users are looked up rather than expanded.
    """
    likes = materialize(likes, *USER_MOVIE)
    frequent_movies = find_hot_keys(likes, ["movie_id"], min_fans - 1).toDF(
        "movie_id", "fans"
    )
    likes = materialize(likes.join(frequent_movies, "movie_id", "left_semi"))
    extensions = materialize(
        join_both_sides(pair_sums(likes, {}, min_fans - 1), frequent_movies).selectExpr(
            "if(fans_a <= fans_b, movie_a, movie_b) AS last_id",
            "if(fans_a <= fans_b, movie_b, movie_a) AS movie_id",
        )
    )

    levels = [frequent_movies.selectExpr("array(movie_id) AS movies", "fans")]
    user_itemsets = likes.selectExpr("user_id", "array(movie_id) AS movies")
    for size in range(2, max_size + 1):
        candidates = (
            levels[-1]
            .selectExpr("movies", "element_at(movies, -1) AS last_id")
            .join(extensions, "last_id")
        )
        for drop_index in range(size - 1):
            subset_expr = f"array_append(array_remove(movies, movies[{drop_index}]), movie_id) AS subset"
            candidates = candidates.selectExpr("movies", "movie_id", subset_expr).join(
                levels[-1].selectExpr("movies AS subset"), "subset", "left_semi"
            )
        user_itemsets = materialize(
            user_itemsets.join(materialize(candidates.drop("subset")), "movies")
            .join(likes, USER_MOVIE, "left_semi")
            .selectExpr("user_id", "array_append(movies, movie_id) AS movies")
        )
        support_counts = user_itemsets.groupBy("movies").agg(F.expr("count(*) AS fans"))
        levels.append(materialize(support_counts.filter(f"fans >= {min_fans}")))
    return reduce(DataFrame.unionByName, levels[1:]).selectExpr(
        "sort_array(movies) AS movies", "fans"
    )


def find_heavy_hitter_pairs(
    interactions: DataFrame, share_denominator: int = 10_000
) -> DataFrame:
    """Return the pairs with at least ``1 / share_denominator`` of all co-ratings, and their ``co_raters``.

    The total is derived from history lengths alone. A pair cannot have more raters than either of its movies,
    so only the few movies above the threshold are paired, which makes exact counting affordable.
    """
    interactions = materialize(interactions)
    co_ratings_expr = "sum(history_length * (history_length - 1) DIV 2)"
    total_co_ratings = (
        history_lengths(interactions).selectExpr(co_ratings_expr).first()[0] or 1
    )
    support_above = (total_co_ratings - 1) // share_denominator
    candidates = interactions.join(
        find_hot_keys(interactions, ["movie_id"], support_above),
        "movie_id",
        "left_semi",
    )
    return pair_sums(materialize(candidates), {}, support_above).withColumnRenamed(
        "co_ratings", "co_raters"
    )
