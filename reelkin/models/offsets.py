"""Baseline predictors: movie and user offsets (biases) from the overall mean rating (Koren, KDD 2008)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.ratings import RATING_FIELDS, USER_MOVIE, overall_mean
from reelkin.operators.skew import prepare_for_skew_join
from reelkin.scratch import materialize

_PASSES_PER_PLAN = 4


class Offsets(NamedTuple):
    """The overall mean, with a ``movie_offset`` per movie and a ``user_offset`` per user."""

    mean: float
    movies: DataFrame
    users: DataFrame


def fit_offsets(
    ratings: DataFrame, passes: int = 10, movie_damping: int = 10, user_damping: int = 5
) -> Offsets:
    """Alternately fit movie and user offsets on materialized ratings. Damping shrinks low-support offsets toward zero.

    Several passes run as one query plan, in which Spark reuses the ratings' shuffles by movie and by user.
    """
    mean = overall_mean(ratings)
    centered = ratings.select(*USER_MOVIE, (F.col("rating") - mean).alias("surplus"))

    def update_offsets(
        df: DataFrame,
        side: str,
        other_offset: str,
        damping: int,
        should_materialize: bool,
    ) -> DataFrame:
        offset = F.expr(
            f"sum(surplus - {other_offset}) / (count(*) + {damping}) AS {side}_offset"
        )
        offsets = df.groupBy(f"{side}_id").agg(offset)
        return (
            materialize(offsets)
            if should_materialize
            else prepare_for_skew_join(offsets)
        )

    with_user_offsets = centered.withColumn("user_offset", F.lit(0.0))
    for passes_left in reversed(range(passes)):
        should_materialize = passes_left % _PASSES_PER_PLAN == 0
        movies = update_offsets(
            with_user_offsets, "movie", "user_offset", movie_damping, should_materialize
        )
        users = update_offsets(
            centered.join(movies, "movie_id"),
            "user",
            "movie_offset",
            user_damping,
            passes_left == 0,
        )
        with_user_offsets = centered.join(users, "user_id")
    return Offsets(mean, movies, users)


def adjusted_movie_means(ratings: DataFrame) -> DataFrame:
    """Return each movie's mean current rating and its ``adjusted_mean``, which corrects for user bias."""
    ratings = materialize(ratings, *RATING_FIELDS)
    offsets = fit_offsets(ratings)
    return (
        ratings.groupBy("movie_id")
        .agg(F.expr("count(*) AS raters"), F.expr("avg(rating) AS mean_rating"))
        .join(offsets.movies, "movie_id")
        .withColumn("adjusted_mean", F.col("movie_offset") + offsets.mean)
        .drop("movie_offset")
    )
