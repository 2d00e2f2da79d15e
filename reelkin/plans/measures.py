"""Queries that compare movies or users using alternatives to the published cosine similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.maintenance.yearly import backfill_years, read_years
from reelkin.operators import measures
from reelkin.operators.full_cosine import full_cosine_lists
from reelkin.operators.itemsets import find_frequent_itemsets
from reelkin.plans import inputs
from reelkin.scratch import new_scratch_path
from reelkin.sources.datasets import store_neighbour_lists
from reelkin.thresholds import MIN_LIKED_RATING


def movie_neighbours(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the serving table of each movie's ten nearest neighbours, using pairs in both directions."""
    return store_neighbour_lists(
        inputs.lists(spark, data_dir), output_path or new_scratch_path(spark, "lists")
    )


def pearson_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar movie pairs by Pearson correlation, which cosine on positive ratings captures poorly."""
    return measures.correlated_pairs(inputs.load_current_ratings(spark, data_dir))


def adjusted_cosine_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar movie pairs after mean-centring each user's ratings to remove user bias."""
    return measures.adjusted_cosine_pairs(inputs.load_current_ratings(spark, data_dir))


def full_cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbours by cosine similarity over full rating vectors."""
    return full_cosine_lists(inputs.load_current_ratings(spark, data_dir))


def shrunk_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build neighbour lists that penalize low support with shrinkage instead of a hard cutoff."""
    return measures.shrunk_lists(inputs.pairs(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience overlap metrics for movie pairs, ignoring rating values."""
    return measures.overlap_measures(inputs.load_audiences(spark, data_dir))


def log_likelihood_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten co-rated movies by log-likelihood ratio, to reduce popularity bias."""
    return measures.log_likelihood_lists(inputs.load_audiences(spark, data_dir))


def time_decayed_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar movie pairs using exponential time decay with a one-year half-life."""
    return measures.time_decayed_pairs(inputs.load_current_ratings(spark, data_dir))


def yearly_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill similar pairs for every calendar year and return each with its previous year's score."""
    store = inputs.store(spark)
    backfill_years(store, inputs.ratings(spark, data_dir))
    return read_years(store)


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most similar users."""
    return measures.find_similar_users(inputs.load_current_ratings(spark, data_dir))


def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four movies liked by at least 50 users, for bundles and collections."""
    likes = inputs.load_current_ratings(spark, data_dir).filter(
        F.col("rating") >= MIN_LIKED_RATING
    )
    return find_frequent_itemsets(likes).selectExpr(
        "array_join(movies, ',') AS movie_ids", "size(movies) AS set_size", "fans"
    )
