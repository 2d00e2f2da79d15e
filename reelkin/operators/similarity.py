"""Cosine similarity of two movies over the users who rated both.

Norms cover only a pair's co-ratings and ratings are not mean-centred, so a user who rated just one of the
two movies contributes nothing. Each pair appears once, lower id first. There are two ways to count:

* :func:`item_similarities` uses ratings without deduplication. Any two ratings by the same user form a
  co-rating, so a duplicate rating counts again and also pairs a movie with itself.
* :func:`similar_pairs` uses current ratings, and so counts each user once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import cosine, is_finite
from reelkin.functions.terms import finite_or, product
from reelkin.operators.pairing import (
    PAIR,
    entries_for_pairs,
    filter_to_paired_movies,
    pair_sums,
)
from reelkin.operators.ratings import RATING_FIELDS, USER_MOVIE
from reelkin.operators.skew import aggregate_clustered
from reelkin.scratch import materialize
from reelkin.sources.lookup import KeyFilter
from reelkin.thresholds import SCORE_DECIMALS, DEFAULT_THRESHOLDS, Thresholds

COSINE_TERMS = {
    "sum_xx": lambda a, b: a["rating"] * a["rating"],
    "sum_yy": lambda a, b: b["rating"] * b["rating"],
    "sum_xy": product("rating", "rating"),
}

_RATING_AGGREGATES = [
    "count(*) AS copies",
    "sum(rating) AS total",
    "sum(rating * rating) AS squares",
    "min(rating) AS low",
    "max(rating) AS high",
]

# The cosine sums over all combinations of one user's ratings of two movies, from per-movie aggregates.
# Multiplying totals masks the NaN from an infinity times zero or times both signs; using min and max preserves it.
_AGGREGATE_TERMS = {
    "sum_xx": product("squares", "copies"),
    "sum_yy": product("copies", "squares"),
    "sum_xy": lambda a, b: finite_or(
        a["total"] * b["total"],
        lambda: a["low"] * b["low"]
        + a["low"] * b["high"]
        + a["high"] * b["low"]
        + a["high"] * b["high"],
    ),
}


def pair_stats(
    ratings: DataFrame, support_above: int = 0, block: int | None = None
) -> DataFrame:
    """Compute ``co_ratings``, ``sum_xx``, ``sum_yy`` and ``sum_xy`` per movie pair from valid ratings.

    A user's duplicate ratings of a movie are pre-aggregated and never expanded, so a million copies
    of a row cost no more than one. Non-finite ratings propagate as in IEEE arithmetic.
    """
    aggregated = materialize(
        aggregate_clustered(
            ratings, *USER_MOVIE, [F.expr(agg) for agg in _RATING_AGGREGATES]
        )
    )
    cross_pairs = pair_sums(aggregated, _AGGREGATE_TERMS, support_above, block=block)
    duplicates = aggregated.filter("copies > 1")
    if duplicates.isEmpty():
        return cross_pairs
    self_pairs = self_pair_stats(
        rating_counts(_recover_duplicate_ratings(duplicates, ratings))
    )
    return cross_pairs.unionByName(self_pairs.filter(f"co_ratings > {support_above}"))


def _recover_duplicate_ratings(duplicates: DataFrame, ratings: DataFrame) -> DataFrame:
    """Recover the individual ratings behind the aggregated ``duplicates``.

    Groups of two are rebuilt from their min and max. Larger groups are read from ``ratings``, prefiltered before any shuffle.
    """
    from_min_max = duplicates.filter("copies = 2").selectExpr(
        *USER_MOVIE, "explode(array(low, high)) AS rating"
    )
    larger_groups = duplicates.filter("copies > 2")
    key_hash = F.xxhash64(*USER_MOVIE).alias("key")
    prefiltered = ratings.select(*RATING_FIELDS, key_hash).filter(
        KeyFilter.of(larger_groups.select(key_hash)).condition
    )
    return from_min_max.unionByName(
        prefiltered.drop("key").join(larger_groups, USER_MOVIE, "left_semi")
    )


def rating_counts(ratings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count the rows per user, movie and rating value as ``copies``."""
    return ratings.groupBy(*within, *RATING_FIELDS).agg(F.expr("count(*) AS copies"))


def self_pair_stats(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the sums for each movie paired with itself, over all pairs of its ratings by the same user.

    ``counts`` comes from :func:`rating_counts`. The lower rating is x, so with a user's distinct values
    sorted, each is x when paired with a higher rating, y with a lower one, and both with its own duplicates.
    """
    partition_clause = f"PARTITION BY {', '.join([*within, *USER_MOVIE])}"
    lower_window = f"({partition_clause} ORDER BY rating ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    windowed = counts.selectExpr(
        "*",
        "copies * (copies - 1) DIV 2 AS among_equals",
        f"sum(copies) OVER ({partition_clause}) AS all_copies",
        f"coalesce(sum(copies) OVER {lower_window}, 0) AS lower_copies",
        f"rating * copies * sum(rating * copies) OVER {lower_window} AS by_total",
        f"rating * min(rating) OVER {lower_window} + rating * max(rating) OVER {lower_window} AS by_extremes",
    )

    def weighted_square_sql(count_expr: str) -> str:
        return f"if({count_expr} > 0, rating * rating * ({count_expr}), 0)"

    x_count = "among_equals + copies * (all_copies - lower_copies - copies)"
    y_count = "among_equals + copies * lower_copies"
    cross_terms = (
        "coalesce(if(abs(by_total) < double('Infinity'), by_total, by_extremes), 0)"
    )
    return (
        windowed.filter("all_copies > 1")
        .groupBy(*within, F.expr("movie_id AS movie_a"), F.expr("movie_id AS movie_b"))
        .agg(
            F.expr(f"sum({y_count}) AS co_ratings"),
            F.expr(f"sum({weighted_square_sql(x_count)}) AS sum_xx"),
            F.expr(f"sum({weighted_square_sql(y_count)}) AS sum_yy"),
            F.expr(
                f"sum({weighted_square_sql('among_equals')} + {cross_terms}) AS sum_xy"
            ),
        )
    )


def co_rated_pairs(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the ``co_ratings`` of the given movie pairs per ``rating_a`` and ``rating_b``."""
    combinations = "if(a = b, a.copies * (a.copies - 1) DIV 2, a.copies * b.copies)"
    pairs = materialize(pairs, *PAIR)
    return (
        entries_for_pairs(
            materialize(rating_counts(filter_to_paired_movies(ratings, pairs))), pairs
        )
        .filter("movie_a <> movie_b OR a.rating <= b.rating")
        .groupBy(*PAIR, F.expr("a.rating AS rating_a"), F.expr("b.rating AS rating_b"))
        .agg(F.expr(f"sum({combinations}) AS co_ratings"))
        .filter("co_ratings > 0")
    )


def cosine_scores(stats: DataFrame) -> DataFrame:
    """Add the unrounded cosine as ``raw_score``; 0 if either movie's ratings are all zero."""
    return stats.withColumn("raw_score", cosine())


def is_similar(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return whether a scored pair is strictly above both the support and score thresholds.

    Spark treats NaN as greater than any number, so non-finite scores must be excluded explicitly.
    """
    above_thresholds = F.expr(
        f"co_ratings > {thresholds.support_above} AND raw_score > {thresholds.score_above}D"
    )
    return above_thresholds & is_finite("raw_score")


def filter_similar(
    scored: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Keep the scored pairs that pass the similarity thresholds, using the unrounded score."""
    return scored.filter(is_similar(thresholds))


def round_scores(
    scored: DataFrame, decimals: int = SCORE_DECIMALS, within: Sequence[str] = ()
) -> DataFrame:
    """Select each pair's ``score``, rounded half-up, and ``co_ratings``. Ranking uses this rounded score."""
    return scored.selectExpr(
        *within, *PAIR, f"round(raw_score, {decimals}) AS score", "co_ratings"
    )


def similarities_from_sums(
    sums: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Score, filter and round pair sums."""
    return round_scores(filter_similar(cosine_scores(sums), thresholds), within=within)


def item_similarities(
    ratings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find similar movie pairs from valid ratings, including duplicates."""
    return similarities_from_sums(
        pair_stats(ratings, thresholds.support_above), thresholds
    )


def similar_pairs(
    current: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    within: Sequence[str] = (),
    block: int | None = None,
) -> DataFrame:
    """Find similar movie pairs from ratings deduplicated to one row per user and movie."""
    entries = materialize(current, *within, *RATING_FIELDS)
    sums = pair_sums(entries, COSINE_TERMS, thresholds.support_above, within, block)
    return similarities_from_sums(sums, thresholds, within)
