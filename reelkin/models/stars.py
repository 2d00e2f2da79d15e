"""Predict ratings as mean + movie offset + user offset + the dot product of user and movie latent factors."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import clip_to_rating_scale
from reelkin.functions.vectors import dot
from reelkin.models.factors import explicit_factors, vector_length
from reelkin.models.offsets import fit_offsets
from reelkin.operators.ratings import USER_MOVIE
from reelkin.scratch import materialize


class StarModel(NamedTuple):
    """A single row with the overall ``mean``, plus an offset and a factor vector per user and per movie."""

    overall: DataFrame
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(cls, training: DataFrame, rank: int = 8) -> StarModel:
        """Fit the offsets on materialized current ratings, then fit the latent factors on the residuals."""
        ratings = training.select(
            *USER_MOVIE, clip_to_rating_scale("rating").alias("rating")
        )
        offsets = fit_offsets(ratings, passes=2, movie_damping=5, user_damping=3)
        residuals = (
            ratings.join(offsets.movies, "movie_id")
            .join(offsets.users, "user_id")
            .select(
                *USER_MOVIE,
                (F.expr("rating - movie_offset - user_offset") - offsets.mean).alias(
                    "target"
                ),
            )
        )
        factors = explicit_factors(materialize(residuals), rank)
        return cls(
            overall=training.sparkSession.range(1, numPartitions=1).select(
                F.lit(offsets.mean).alias("mean")
            ),
            users=offsets.users.join(factors.users, "user_id"),
            movies=offsets.movies.join(factors.movies, "movie_id"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating scale. Unknown users and movies are treated as average."""
        interaction = dot(
            "user_vector", "movie_vector", vector_length(self.movies, "movie_vector")
        )
        terms = [
            F.coalesce(term, F.lit(0.0))
            for term in (interaction, "user_offset", "movie_offset")
        ]
        return (
            df.join(self.users, "user_id", "left")
            .join(self.movies, "movie_id", "left")
            .withColumn("stars", sum(terms, self.overall.scalar()))
            .select(*df.columns, clip_to_rating_scale("stars").alias("prediction"))
        )
