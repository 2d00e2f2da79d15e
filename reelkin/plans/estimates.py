"""Approximate queries that trade bounded error for lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import approximate
from reelkin.operators.copycats import find_near_duplicate_users
from reelkin.operators.itemsets import find_heavy_hitter_pairs
from reelkin.plans import inputs
from reelkin.scratch import new_scratch_path, write_table


def approx_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-support similar pairs without expanding the longest user histories into pairs."""
    return approximate.well_supported_pairs(
        inputs.load_current_ratings(spark, data_dir)
    )


def approx_full_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with high cosine similarity over full rating vectors, estimated from sampled co-ratings."""
    return approximate.estimate_full_cosines(
        inputs.load_current_ratings(spark, data_dir)
    )


def copycat_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with long, near-duplicate histories, which inflate support and distort similarities."""
    return find_near_duplicate_users(inputs.load_audiences(spark, data_dir))


def sample_user_histories(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Randomly downsample the current ratings to at most 100 per user."""
    return approximate.sample_histories(
        inputs.load_current_ratings(spark, data_dir), seed=seed
    )


def approx_genre_reach(
    spark: SparkSession, data_dir: str, sketches_path: str | None = None
) -> DataFrame:
    """Estimate monthly and all-time distinct raters per genre from stored monthly sketches."""
    sketches = write_table(
        approximate.monthly_reach_sketches(
            inputs.ratings(spark, data_dir), inputs.load_genre_sets(spark, data_dir)
        ),
        sketches_path or new_scratch_path(spark, "sketches"),
    )
    monthly_reach = approximate.reach_from_sketches(
        sketches, "format_string('%04d-%02d', year(month), month(month))"
    )
    return monthly_reach.unionByName(approximate.reach_from_sketches(sketches, "'all'"))


def approx_cosine_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cosine similarity quantiles at each support level, for threshold tuning."""
    return approximate.cosine_quantiles(inputs.load_current_ratings(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently co-rated pairs (heavy hitters) without keeping a count for every pair."""
    return find_heavy_hitter_pairs(inputs.load_audiences(spark, data_dir))
