"""Derive movie titles and genres from a log of catalog entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.titles import UNKNOWN_TITLE, genre_list, title_or_unknown
from reelkin.operators.skew import prepare_for_skew_join
from reelkin.scratch import materialize


def current_catalog(movies: DataFrame) -> DataFrame:
    """Return each movie's ``title`` and ``genres`` from its latest entry by ``entry_no``."""
    return (
        movies.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(
            F.expr("max_by(title, entry_no) AS title"),
            F.expr("max_by(genres, entry_no) AS genres"),
        )
    )


def genre_sets(movies: DataFrame) -> DataFrame:
    """Return a materialized table of the movies that have a genre, with their sorted ``genres``."""
    movie_genres = current_catalog(movies).select(
        "movie_id", genre_list("genres").alias("genres")
    )
    return materialize(movie_genres.filter("size(genres) > 0"))


def with_title(
    pairs: DataFrame, titles: DataFrame, side: str, default: str = UNKNOWN_TITLE
) -> DataFrame:
    """Add the title of ``movie_a`` or ``movie_b``. ``titles`` has one row per movie, so the row count is preserved."""
    join_key = f"movie_{side}"
    title_column = f"title_{side}"
    lookup = prepare_for_skew_join(
        titles.selectExpr(f"movie_id AS {join_key}", f"title AS {title_column}")
    )
    return pairs.join(lookup, join_key, "left").withColumn(
        title_column, title_or_unknown(title_column, default)
    )


def reorder_title_columns(df: DataFrame) -> DataFrame:
    """Move the movie id and title columns to the front."""
    leading_columns = ["movie_a", "movie_b", "title_a", "title_b"]
    return df.selectExpr(
        *leading_columns, *(name for name in df.columns if name not in leading_columns)
    )


def attach_titles(
    pairs: DataFrame, titles: DataFrame, default: str = UNKNOWN_TITLE
) -> DataFrame:
    """Add ``title_a`` and ``title_b``, using ``default`` for missing titles."""
    return reorder_title_columns(
        with_title(with_title(pairs, titles, "a", default), titles, "b", default)
    )
