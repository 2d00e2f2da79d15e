"""Queries that replay a full table through a streaming job and return its sink table.

The job stops after each batch and resumes from its checkpoint for the next.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelkin.maintenance.similarities import SIMILARITIES
from reelkin.maintenance.upserts import RATINGS
from reelkin.plans import inputs
from reelkin.sources.archive import COLON_ARCHIVE
from reelkin.sources.deliveries import Delivery, apply_once
from reelkin.sources.store import Store
from reelkin.sources.tables import read_table
from reelkin.streaming import loading, movies, suggestions, users
from reelkin.streaming.running import replay_lines, replay_table

MODEL_CUTOFF = date(2023, 7, 1)


def stream_load_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``::``-delimited files as they arrive and return the deduplicated ratings."""
    store = inputs.store(spark)
    replay_lines(
        read_table(spark, data_dir, COLON_ARCHIVE.rating_table),
        partial(loading.start_loading, store=store),
    )
    return store.read(RATINGS)


def stream_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's history summary and ten most recently rated movies."""
    return _replay_to_store(spark, data_dir, users.start_user_summaries).read(
        users.USERS
    )


def stream_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return similar pairs for the current ratings, maintained incrementally as ratings are added or updated."""
    return _replay_to_store(spark, data_dir, movies.start_similarities).read(
        SIMILARITIES
    )


def stream_daily_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's daily rating count and mean, excluding rows beyond the allowed lateness."""
    return _replay_to_store(spark, data_dir, movies.start_daily_ratings).read(
        movies.DAILY_RATINGS
    )


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten movies by week-over-week increase in rating count."""
    return _replay_to_store(spark, data_dir, movies.start_trending).read(
        movies.TRENDING
    )


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings, starting a new session after a gap of more than 30 minutes."""
    return _replay_to_store(spark, data_dir, users.start_sessions).read(users.SESSIONS)


def stream_co_ratings_within_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of movies rated by the same user within an hour of each other."""
    return _replay_to_store(spark, data_dir, users.start_co_ratings).read(
        users.CO_RATINGS
    )


def stream_suggestions(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Return one suggestion per high rating loaded on or after ``cutoff``, using a model trained on earlier data."""
    ratings = inputs.ratings(spark, data_dir)
    before_cutoff = F.col("loaded_on") < cutoff
    store = inputs.store(spark)
    apply_once(
        store,
        Delivery(f"model before {cutoff}", ratings.filter(before_cutoff)),
        suggestions.build_model,
    )
    replay_table(
        ratings.filter(~before_cutoff),
        partial(suggestions.start_suggestions, store=store),
    )
    return store.read(suggestions.SUGGESTIONS)


def _replay_to_store(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, Store], list[StreamingQuery]],
) -> Store:
    store = inputs.store(spark)
    replay_table(inputs.ratings(spark, data_dir), lambda ratings: start(ratings, store))
    return store
