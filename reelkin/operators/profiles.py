"""Summary statistics for movies, users and genres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.titles import title_or_unknown
from reelkin.operators.skew import (
    SLICE_ROWS,
    prepare_for_skew_join,
    with_row_number,
    slice_hot_keys,
    top_k,
)
from reelkin.scratch import materialize
from reelkin.thresholds import LIST_LENGTH


def movie_summaries(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rater count, rating statistics and first and last rating times of each catalogued or rated movie.

    All statistics come from a histogram of each movie's rating values, so the exact median does not
    require collecting a movie's ratings in one task.
    """
    histogram = materialize(
        current.groupBy("movie_id", "rating").agg(
            F.expr("count(*) AS copies"),
            F.expr("min(rated_at) AS first_rated_at"),
            F.expr("max(rated_at) AS last_rated_at"),
        )
    )
    totals = histogram.groupBy("movie_id").agg(
        F.expr("sum(copies) AS raters"),
        F.expr("sum(rating * copies) / sum(copies) AS mean_rating"),
    )
    is_median_bin = (
        "position >= (raters + 1) DIV 2 AND position - copies <= raters DIV 2"
    )
    stddev = "sqrt(sum(copies * pow(rating - mean_rating, 2)) / raters)"
    movie_stats = (
        with_row_number(histogram, ["movie_id"], ["rating"], weight="copies")
        .join(prepare_for_skew_join(totals), "movie_id")
        .groupBy("movie_id", "raters", "mean_rating")
        .agg(
            F.expr(f"avg(rating) FILTER (WHERE {is_median_bin}) AS median_rating"),
            F.expr(f"if(count(*) = 1, 0D, {stddev}) AS rating_stddev"),
            F.expr("min(first_rated_at) AS first_rated_at"),
            F.expr("max(last_rated_at) AS last_rated_at"),
        )
    )
    return (
        catalog.select("movie_id", "title")
        .join(movie_stats, "movie_id", "full")
        .withColumn("title", title_or_unknown("title"))
        .fillna({"raters": 0})
    )


def genre_profiles(current: DataFrame, genre_sets: DataFrame) -> DataFrame:
    """Return the rating count, mean rating, share of the user's ratings and favourite flag per user and genre."""
    # Each rating also counts under a null genre, which yields the user's total in the same pass.
    per_genre = (
        current.join(genre_sets, "movie_id", "left")
        .selectExpr(
            "user_id",
            "rating",
            "explode(array_append(coalesce(genres, array()), NULL)) AS genre",
        )
        .groupBy("user_id", "genre")
        .agg(F.expr("count(*) AS rated"), F.expr("avg(rating) AS mean_rating"))
    )
    return per_genre.selectExpr(
        "*",
        "rated / max(rated) OVER (PARTITION BY user_id) AS share",
        "row_number() OVER (PARTITION BY user_id ORDER BY genre IS NULL, rated DESC, genre) = 1 AS is_favourite",
    ).filter("genre IS NOT NULL")


def genre_coverage(neighbour_lists: DataFrame, genre_sets: DataFrame) -> DataFrame:
    """Count each genre's movies that have or appear in a neighbour list, and compute its share of same-genre links."""
    neighbour_lists = materialize(neighbour_lists, "movie_id", "neighbour_id")
    movie_genres = genre_sets.selectExpr("movie_id", "explode(genres) AS genre")
    listed_movies = neighbour_lists.selectExpr(
        "neighbour_id AS movie_id", "true AS is_listed"
    ).distinct()
    links = neighbour_lists.join(
        genre_sets.toDF("neighbour_id", "neighbour_genres"), "neighbour_id", "left"
    )
    per_movie_genre = (
        movie_genres.join(listed_movies, "movie_id", "left")
        .join(links, "movie_id", "left")
        .groupBy("movie_id", "genre", "is_listed")
        .agg(
            F.expr("count(neighbour_id) AS links"),
            F.expr("count_if(array_contains(neighbour_genres, genre)) AS same_genre"),
        )
    )
    return per_movie_genre.groupBy("genre").agg(
        F.expr("count(*) AS movie_count"),
        F.expr("count_if(links > 0) AS with_list"),
        F.expr("count(is_listed) AS listed"),
        F.expr("sum(links) AS links"),
        F.expr("try_divide(sum(same_genre), sum(links)) AS same_genre_share"),
    )


def top_next_movies(
    current: DataFrame, n: int = LIST_LENGTH, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return the ``n`` movies most often rated right after each movie, with their ``share`` of its transitions."""
    dated = materialize(
        current.filter("rated_at IS NOT NULL").select("user_id", "movie_id", "rated_at")
    )
    sliced = slice_hot_keys(dated, ["user_id"], ["rated_at", "movie_id"], slice_rows)
    # Long histories are sliced. Copy each slice's first rating to the previous slice to keep the transition between them.
    boundary_rows = (
        sliced.filter("slice > 0")
        .groupBy("user_id", "slice")
        .agg(F.expr("min(struct(rated_at, movie_id)) AS opening"))
        .selectExpr("user_id", "slice - 1 AS slice", "opening.*")
    )
    next_movie = "lead(movie_id) OVER (PARTITION BY user_id, slice ORDER BY rated_at, movie_id) AS next_id"
    transition_counts = materialize(
        sliced.unionByName(boundary_rows)
        .selectExpr("movie_id", next_movie)
        .filter("next_id IS NOT NULL")
        .groupBy("movie_id", "next_id")
        .agg(F.expr("count(*) AS transitions"))
    )
    outgoing_totals = transition_counts.groupBy("movie_id").agg(
        F.expr("sum(transitions) AS leaving")
    )
    return (
        top_k(transition_counts, ["movie_id"], [F.desc("transitions"), "next_id"], n)
        .join(outgoing_totals, "movie_id")
        .selectExpr(
            "movie_id",
            "next_id",
            "transitions",
            "transitions / leaving AS share",
            "rank",
        )
    )
