"""Queries that generate recommendations from similarities and evaluate them offline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import evaluation, recommending
from reelkin.operators.ageing import list_ageing
from reelkin.operators.allocation import allocate
from reelkin.operators.neighbours import neighbour_lists
from reelkin.operators.profiles import top_next_movies
from reelkin.operators.ratings import RATING_FIELDS, rater_counts
from reelkin.operators.similarity import similar_pairs
from reelkin.plans import inputs
from reelkin.scratch import materialize, new_scratch_path, scratch_scope
from reelkin.sources.datasets import store_promotions

BUILD_DATES = (date(2022, 1, 1), date(2022, 7, 1), date(2023, 1, 1), date(2023, 7, 1))


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated movies per user from the neighbours of liked movies, each with its main reason."""
    ratings = materialize(inputs.load_current_ratings(spark, data_dir), *RATING_FIELDS)
    return recommending.recommend(
        ratings, materialize(neighbour_lists(similar_pairs(ratings)))
    )


def promotion_allocation_job(
    spark: SparkSession, data_dir: str, plan_path: str | None = None
) -> DataFrame:
    """Allocate up to three unrated movies per user for a campaign, capping each movie at its rater count."""
    plan_path = plan_path or new_scratch_path(spark, "promotions")
    with scratch_scope(spark):
        ratings = materialize(
            inputs.load_current_ratings(spark, data_dir), *RATING_FIELDS
        )
        candidates = recommending.score_candidates(
            ratings, materialize(neighbour_lists(similar_pairs(ratings)))
        )
        return store_promotions(
            allocate(candidates, rater_counts(ratings).toDF("movie_id", "capacity")),
            plan_path,
        )


def two_hop_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-hop neighbours to expand each movie's candidate set."""
    return recommending.two_hop_lists(inputs.lists(spark, data_dir))


def diverse_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five diverse neighbours per movie so that near-duplicates do not dominate a list."""
    return recommending.diverse_lists(inputs.pairs(spark, data_dir))


def cold_start_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build genre-based fallback lists for movies with too few raters to compute similarities."""
    return recommending.cold_start_lists(
        inputs.load_audiences(spark, data_dir), inputs.load_genre_sets(spark, data_dir)
    )


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movies per genre, as a fallback for users with no rating history."""
    return recommending.top_movies_by_genre(
        inputs.load_current_ratings(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def rated_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that users most often rate immediately after each movie."""
    return top_next_movies(inputs.load_current_ratings(spark, data_dir))


def neighbour_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active user's latest rating from their ratings of similar movies."""
    return evaluation.predict_from_neighbours(inputs.split(spark, data_dir))


def slope_one_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active user's latest rating with Slope One (mean differences between co-rated movies)."""
    return evaluation.predict_slope_one(inputs.split(spark, data_dir))


def recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the next-movie hit rate of neighbour-based recommendations with a popularity baseline."""
    return evaluation.compare_list_methods(inputs.split(spark, data_dir))


def list_ageing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest lists built at earlier dates by their monthly hit rate on users' newly rated movies."""
    return list_ageing(inputs.ratings(spark, data_dir), BUILD_DATES)
