"""Queries for data quality audits, pipeline diagnostics, and movie and user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import audits, profiles, trust, tuning
from reelkin.plans import inputs
from reelkin.sources.tables import read_table


def rating_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid, duplicate and late-arriving ratings in each daily batch."""
    return audits.audit_deliveries(inputs.ratings(spark, data_dir))


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that are missing from the catalog, are unrated, or have a blank, duplicate or changed title."""
    return audits.audit_catalog(
        inputs.ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each movie's daily rater count, which may indicate a rating campaign."""
    return audits.detect_rating_spikes(inputs.ratings(spark, data_dir))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records at each stage of the similar-titles job to help diagnose short neighbour lists."""
    return tuning.count_funnel_stages(
        inputs.ratings(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and movies retained by each combination of support and score thresholds."""
    return tuning.sweep_thresholds(inputs.load_valid_ratings(spark, data_dir))


def pair_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket users by history length and report each bucket's share of the pair fan-out."""
    return tuning.fanout_profile(inputs.load_valid_ratings(spark, data_dir))


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jackknife each high-support pair's score to measure its sensitivity to individual raters."""
    return trust.jackknife_scores(inputs.load_current_ratings(spark, data_dir))


def duplicate_account_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar pairs inflated by duplicate accounts and check whether they qualify after deduplication."""
    return trust.inflated_pairs(inputs.load_current_ratings(spark, data_dir))


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rater count, rating statistics, and first and last rating timestamps."""
    return profiles.movie_summaries(
        inputs.load_current_ratings(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's genre preferences, for filtering and explaining recommendations."""
    return profiles.genre_profiles(
        inputs.load_current_ratings(spark, data_dir),
        inputs.load_genre_sets(spark, data_dir),
    )


def neighbour_coverage_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbour lists' catalog coverage and share of same-genre neighbours for each genre."""
    return profiles.genre_coverage(
        inputs.lists(spark, data_dir), inputs.load_genre_sets(spark, data_dir)
    )
