"""Shared query inputs, loaded from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import catalog as catalog_ops
from reelkin.operators import ratings as rating_ops
from reelkin.operators.neighbours import neighbour_lists
from reelkin.operators.similarity import similar_pairs
from reelkin.scratch import new_scratch_path
from reelkin.sources.store import Store
from reelkin.sources.tables import read_table


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ratings table."""
    return read_table(spark, data_dir, "ratings")


def load_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings with a non-null user, movie and value."""
    return rating_ops.valid_ratings(ratings(spark, data_dir))


def load_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest finite rating per user and movie."""
    return rating_ops.current_ratings(ratings(spark, data_dir))


def load_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct (user, movie) pairs from the ratings."""
    return rating_ops.distinct_user_movies(ratings(spark, data_dir))


def split(spark: SparkSession, data_dir: str) -> rating_ops.TrainTestSplit:
    """Split the current ratings into train and test sets, holding out each active user's latest rating."""
    return rating_ops.hold_out_latest(load_current_ratings(spark, data_dir))


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute similar movie pairs from the current ratings."""
    return similar_pairs(load_current_ratings(spark, data_dir))


def lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's nearest neighbours from the current ratings."""
    return neighbour_lists(pairs(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each movie's current title and genres."""
    return catalog_ops.current_catalog(read_table(spark, data_dir, "movies"))


def load_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each movie's genre set, excluding movies with no genres."""
    return catalog_ops.genre_sets(read_table(spark, data_dir, "movies"))


def store(spark: SparkSession, path: str | None = None) -> Store:
    """Return the store at ``path``, defaulting to a new, empty store in the shared scratch directory."""
    return Store(spark, path or new_scratch_path(spark, "store"))
