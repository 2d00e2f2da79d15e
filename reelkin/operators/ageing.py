"""Measure how fast neighbour lists go stale by backtesting lists built at earlier dates against later ratings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.graph import LINK
from reelkin.operators.pairing import symmetrize_pairs
from reelkin.operators.ratings import USER_MOVIE, current_ratings, finite_ratings
from reelkin.operators.similarity import similar_pairs
from reelkin.operators.skew import prepare_for_skew_join, top_k
from reelkin.scratch import materialize, self_cleaning
from reelkin.thresholds import LIST_LENGTH


@self_cleaning
def list_ageing(
    ratings: DataFrame, build_dates: Sequence[date], n: int = LIST_LENGTH
) -> DataFrame:
    """Compute the hit rate of each build date's neighbour lists for every month starting on or after that date.

    Each (user, movie) pair is dated by its earliest ``loaded_on``. It counts as a *test* if the user has other
    movies with earlier dates, and as a *hit* if the movie is in the neighbour list of one of those.
    """
    built_on = F.explode(F.lit(list(build_dates))).alias("built_on")
    first_ratings = materialize(
        finite_ratings(ratings)
        .groupBy(*USER_MOVIE)
        .agg(F.expr("min(loaded_on) AS found_on"))
    )
    month_start = F.expr("trunc(found_on, 'month') AS month_start")
    test_counts = (
        first_ratings.join(
            prepare_for_skew_join(
                first_ratings.groupBy("user_id").agg(
                    F.expr("min(found_on) AS first_on")
                )
            ),
            "user_id",
        )
        .filter("found_on > first_on")
        .groupBy(month_start)
        .agg(F.expr("count(*) AS tests"))
    )
    hit_counts = (
        first_ratings.join(
            _build_lists_by_date(ratings.select("*", built_on), n), "movie_id"
        )
        .selectExpr(
            "user_id", "neighbour_id AS movie_id", "found_on AS suggested_on", "builds"
        )
        .join(first_ratings, USER_MOVIE)
        .filter("found_on > suggested_on")
        .select(*USER_MOVIE, month_start, F.explode("builds").alias("built_on"))
        .distinct()
        .groupBy("built_on", "month_start")
        .agg(F.expr("count(*) AS hits"))
    )
    return (
        test_counts.select(built_on, "*")
        .filter("month_start >= built_on")
        .join(hit_counts, ["built_on", "month_start"], "left")
        .fillna({"hits": 0})
        .withColumn("hit_rate", F.expr("hits / tests"))
    )


def _build_lists_by_date(ratings: DataFrame, n: int) -> DataFrame:
    """Return each top-``n`` edge with the ``builds`` that include it. ``ratings`` must be replicated per ``built_on``."""
    snapshots = current_ratings(
        ratings.filter("loaded_on < built_on"), within=["built_on"]
    )
    edges = symmetrize_pairs(similar_pairs(snapshots, within=["built_on"]))
    top_neighbours = top_k(
        edges, ["built_on", "movie_id"], [F.desc("score"), "neighbour_id"], n
    )
    return materialize(
        top_neighbours.groupBy(*LINK).agg(F.expr("collect_list(built_on) AS builds"))
    )
