"""Base views of the ratings log, used by all downstream operators.

*Valid* ratings have a user, a movie and a value, and may include duplicates. *Finite* ratings are valid
ratings that are neither NaN nor infinite. *Current* ratings are each user's latest finite rating of each movie.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import is_finite
from reelkin.operators.skew import aggregate_clustered
from reelkin.scratch import materialize

USER_MOVIE = ["user_id", "movie_id"]
RATING_FIELDS = [*USER_MOVIE, "rating"]
_COMPLETE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"

# Select the latest rating, breaking ties by highest value. Nulls sort first in structs, so undated ratings count as oldest.
LATEST_RATING = "max(struct(rated_at, rating))"


def valid_ratings(
    df: DataFrame,
    user_col: str = "user_id",
    item_col: str = "movie_id",
    rating_col: str = "rating",
) -> DataFrame:
    """Select the given columns as ``user_id``, ``movie_id`` and ``rating``, dropping rows where any is null.

    A non-numeric rating counts as null. NaN, infinite and out-of-range values are kept.
    """
    return df.select(
        F.col(user_col).alias("user_id"),
        F.col(item_col).alias("movie_id"),
        F.col(rating_col).try_cast("double").alias("rating"),
    ).filter(_COMPLETE)


def incomplete_ratings(ratings: DataFrame) -> DataFrame:
    """Return the full rows that :func:`valid_ratings` drops, with their null fields listed in ``missing``."""
    missing_fields = (F.when(F.isnull(name), name) for name in RATING_FIELDS)
    return ratings.filter(f"NOT ({_COMPLETE})").withColumn(
        "missing", F.concat_ws(",", *missing_fields)
    )


def finite_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with both ids and a finite rating."""
    return ratings.filter(_COMPLETE).filter(is_finite("rating"))


def dated_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with both ids, a finite rating and a timestamp."""
    return finite_ratings(ratings).filter("rated_at IS NOT NULL")


def is_timely(max_delay_days: int = 7) -> Column:
    """Return whether a row was loaded at most ``max_delay_days`` after its rating date."""
    return F.expr(f"datediff(loaded_on, date(rated_at)) <= {max_delay_days}")


def current_ratings(ratings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to the latest finite ``rating`` and its ``rated_at`` per user, movie and ``within`` group."""
    finite = finite_ratings(ratings)
    latest_agg = F.expr(f"{LATEST_RATING} AS latest")
    if within or ratings.isStreaming:
        deduplicated = finite.groupBy(*within, *USER_MOVIE).agg(latest_agg)
    else:
        deduplicated = aggregate_clustered(finite, *USER_MOVIE, [latest_agg])
    return deduplicated.selectExpr(
        *within, *USER_MOVIE, "latest.rating", "latest.rated_at"
    )


def distinct_user_movies(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` and ``movie_id`` pairs that have a finite rating."""
    return finite_ratings(ratings).select(*USER_MOVIE).distinct()


def distinct_users(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values as a materialized DataFrame."""
    return materialize(ratings.select("user_id").distinct())


def rater_counts(entries: DataFrame) -> DataFrame:
    """Count ``raters`` per movie. The input must have one row per user and movie."""
    return entries.groupBy("movie_id").agg(F.expr("count(*) AS raters"))


def history_lengths(ratings: DataFrame) -> DataFrame:
    """Count each user's rows as ``history_length``."""
    return ratings.groupBy("user_id").agg(F.expr("count(*) AS history_length"))


def overall_mean(ratings: DataFrame) -> float:
    """Return the mean of all ratings, or 0 if there are none."""
    return ratings.agg(F.avg("rating")).first()[0] or 0.0


class TrainTestSplit(NamedTuple):
    """Current ratings split into training and holdout sets for offline evaluation."""

    training: DataFrame
    held_out: DataFrame


def hold_out_latest(current: DataFrame, min_history: int = 5) -> TrainTestSplit:
    """Hold out the latest rating (ties: highest movie id) of each user with at least ``min_history`` ratings."""
    current = materialize(current)
    held_out = materialize(
        current.groupBy("user_id")
        .agg(
            F.expr("count(*) AS rated"),
            F.expr("max(struct(rated_at, movie_id, rating)) AS latest"),
        )
        .filter(f"rated >= {min_history}")
        .selectExpr("user_id", "latest.movie_id", "latest.rating")
    )
    return TrainTestSplit(
        materialize(current.join(held_out, USER_MOVIE, "left_anti")), held_out
    )


def flag_erased(ratings: DataFrame, removals: DataFrame) -> DataFrame:
    """Add an ``erased`` flag that marks the rows covered by a removal request.

    A request covers the user's ratings of the given movie, or of all movies if ``movie_id`` is null, that
    are undated or no later than ``removed_at``. Only the latest request per key matters, so requests are
    deduplicated first and the joins never fan out.
    """
    latest_removals = materialize(
        removals.groupBy(*USER_MOVIE).agg(F.expr("max(removed_at) AS removed_at"))
    )
    movie_removals = latest_removals.filter("movie_id IS NOT NULL").withColumnRenamed(
        "removed_at", "movie_removed_at"
    )
    history_removals = latest_removals.filter("movie_id IS NULL").selectExpr(
        "user_id", "removed_at AS history_removed_at"
    )
    cutoff = "greatest(movie_removed_at, history_removed_at)"
    is_erased = (
        f"{cutoff} IS NOT NULL AND (rated_at IS NULL OR rated_at <= {cutoff}) AS erased"
    )
    return (
        ratings.join(movie_removals, USER_MOVIE, "left")
        .join(history_removals, "user_id", "left")
        .selectExpr(*ratings.columns, is_erased)
    )
