"""Infer a movie's genre from the other movies its raters have rated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.ratings import history_lengths, rater_counts
from reelkin.operators.skew import top_k
from reelkin.scratch import materialize
from reelkin.thresholds import SUPPORT_THRESHOLD

# Down-weight popular movies, which say little about a user's preferences. Weights are integers so that
# a movie's own weight can be subtracted from a sum with no rounding error.
_WEIGHT = "bigint(ceil(1e6 / sqrt(raters)))"

# The most frequent of the top genres after excluding the current movie; null if no other movie has any of them.
_MOST_COMMON_GENRE_EXCLUDING_SELF = """array_min(filter(
    transform(leaders, g -> struct(if(array_contains(genres, g.genre), 1, 0) - g.movies AS rarity, g.genre)),
    g -> g.rarity < 0
)).genre"""


def infer_genres(
    audiences: DataFrame,
    genre_sets: DataFrame,
    support_threshold: int = SUPPORT_THRESHOLD,
) -> DataFrame:
    """Return a ``predicted_genre`` and a ``correct`` flag for each movie with more than ``support_threshold`` raters.

    Each rater votes for the genres of their other movies, with votes normalized by history length.
    A movie with no votes falls back to the most common genre among the other movies. Its own catalog
    entry is always excluded (leave-one-out), so the prediction can be used to validate that entry.
    """
    audiences = materialize(audiences)
    movies = materialize(
        rater_counts(audiences)
        .selectExpr("*", f"{_WEIGHT} AS weight")
        .join(genre_sets, "movie_id", "left")
    )
    user_movies = audiences.join(movies, "movie_id")
    genre_affinities = materialize(
        user_movies.selectExpr("user_id", "weight", "explode(genres) AS genre")
        .groupBy("user_id", "genre")
        .agg(F.expr("sum(weight) AS taste"))
        .join(history_lengths(audiences), "user_id")
    )
    affinity_excluding_self = "taste - if(array_contains(genres, genre), weight, 0)"
    votes = (
        user_movies.filter(F.col("raters") > support_threshold)
        .join(genre_affinities, "user_id")
        .groupBy("movie_id", "genre")
        .agg(F.expr(f"sum(({affinity_excluding_self}) DIV history_length) AS votes"))
        .filter("votes > 0")
    )
    predictions = top_k(votes, ["movie_id"], [F.desc("votes"), "genre"], 1)
    return (
        movies.filter(F.col("raters") > support_threshold)
        .join(predictions, "movie_id", "left")
        .withColumn("leaders", _most_common_genres(genre_sets).scalar())
        .selectExpr(
            "movie_id",
            "raters",
            "genres",
            f"coalesce(genre, {_MOST_COMMON_GENRE_EXCLUDING_SELF}) AS predicted_genre",
        )
        .selectExpr(
            "* EXCEPT (genres)", "array_contains(genres, predicted_genre) AS correct"
        )
    )


def _most_common_genres(genre_sets: DataFrame) -> DataFrame:
    """Collect the top N + 1 genres and their movie counts into one array, where N is the most genres any movie has."""
    max_genres_per_movie = genre_sets.selectExpr(
        "coalesce(max(size(genres)), 0)"
    ).first()[0]
    return (
        genre_sets.selectExpr("explode(genres) AS genre")
        .groupBy("genre")
        .agg(F.expr("count(*) AS movies"))
        .orderBy(F.desc("movies"), "genre")
        .limit(max_genres_per_movie + 1)
        .selectExpr("collect_list(struct(genre, movies))")
    )
