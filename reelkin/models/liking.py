"""Predict the probability that a user likes a movie, using logistic regression on user and movie features.

The features are damped means: the movie's rating bias, the user's residual after removing that bias, and
the user's residual within the movie's genres. Training features are computed leave-one-out to avoid
target leakage, so a training rating looks to the regression just like an unseen one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import clip_to_rating_scale
from reelkin.models.regression import fit_regression, with_log_odds
from reelkin.operators.ratings import USER_MOVIE, overall_mean
from reelkin.scratch import materialize
from reelkin.thresholds import MIN_LIKED_RATING

# Leave-one-out: ``own`` is 1 for a rating included in the totals; ``surplus`` and ``residual`` are its contributions.
_MOVIE_BIAS = "coalesce((movie_total - surplus) / (movie_count - own + 5), 0)"
_USER_BIAS = "coalesce((user_total - residual) / (user_count - own + 3), 0)"
_GENRE_BIAS = "coalesce((genre_total - residual) / (genre_count - own + 3), 0)"
_FEATURES = ["movie_level", "user_level", "genre_level"]


class LikeModel(NamedTuple):
    """Totals and counts per movie, user and (user, genre), plus a single row of regression weights."""

    movies: DataFrame
    users: DataFrame
    user_genres: DataFrame
    regression: DataFrame

    @classmethod
    def fit(cls, training: DataFrame, genre_sets: DataFrame) -> LikeModel:
        """Fit the model on materialized current ratings and the catalog's genres."""
        ratings = training.select(
            *USER_MOVIE, clip_to_rating_scale("rating").alias("rating")
        )
        labeled = ratings.selectExpr(
            *USER_MOVIE,
            f"rating >= {MIN_LIKED_RATING} AS liked",
            f"rating - {overall_mean(ratings)}D AS surplus",
            "1 AS own",
        )
        movies = materialize(
            _aggregate_totals(labeled, ["movie_id"], "surplus", "movie").join(
                genre_sets, "movie_id", "full"
            )
        )
        labeled = labeled.join(movies, "movie_id").selectExpr(
            "*", f"surplus - {_MOVIE_BIAS} AS residual"
        )
        users = materialize(_aggregate_totals(labeled, ["user_id"], "residual", "user"))
        by_genre = labeled.selectExpr("*", "explode(genres) AS genre")
        user_genres = materialize(
            _aggregate_totals(by_genre, ["user_id", "genre"], "residual", "genre")
        )
        examples = _build_features(
            labeled, users, user_genres, [*USER_MOVIE, "liked"]
        ).drop(*USER_MOVIE)
        return cls(
            movies,
            users,
            user_genres,
            fit_regression(materialize(examples), "liked", len(_FEATURES)),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of a like. Unknown users and movies are treated as average."""
        unrated = df.selectExpr(
            *USER_MOVIE, "0D AS surplus", "0D AS residual", "0 AS own"
        ).distinct()
        features = _build_features(
            unrated.join(self.movies, "movie_id", "left"),
            self.users,
            self.user_genres,
            USER_MOVIE,
        )
        scored = with_log_odds(features, self.regression, len(_FEATURES))
        probability = (1 / (1 + F.exp(-F.col("log_odds")))).alias("probability")
        return df.join(scored.select(*USER_MOVIE, probability), USER_MOVIE, "left")


def _aggregate_totals(
    df: DataFrame, keys: list[str], value_column: str, prefix: str
) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.expr(f"sum({value_column}) AS {prefix}_total"),
        F.expr(f"count(*) AS {prefix}_count"),
    )


def _build_features(
    df: DataFrame, users: DataFrame, user_genres: DataFrame, keys: list[str]
) -> DataFrame:
    """Build a ``features`` array per row. ``df`` must already include the movie totals and genres."""
    return (
        df.join(users, "user_id", "left")
        .selectExpr("*", f"{_MOVIE_BIAS} AS movie_level", f"{_USER_BIAS} AS user_level")
        .selectExpr("*", "explode_outer(genres) AS genre")
        .join(user_genres, ["user_id", "genre"], "left")
        .groupBy(*keys, "movie_level", "user_level")
        .agg(F.expr(f"avg({_GENRE_BIAS}) AS genre_level"))
        .select(*keys, F.array(*_FEATURES).alias("features"))
    )
