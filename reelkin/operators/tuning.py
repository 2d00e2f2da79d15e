"""Diagnostic reports for a similarity run: expected cost and where pairs are filtered out."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import is_finite
from reelkin.operators.neighbours import is_confident, rank_titles
from reelkin.operators.pairing import PAIR
from reelkin.operators.ratings import history_lengths, valid_ratings
from reelkin.operators.similarity import (
    cosine_scores,
    is_similar,
    pair_stats,
    round_scores,
)
from reelkin.scratch import materialize
from reelkin.thresholds import DEFAULT_THRESHOLDS, Thresholds

SUPPORT_GRID = (5, 10, 25, 49, 100)
SCORE_GRID = (0.9, 0.95, 0.97, 0.99)


def fanout_profile(valid_df: DataFrame) -> DataFrame:
    """Bucket users into power-of-two bands by history length and report each band's pair fan-out."""
    bands = materialize(
        history_lengths(valid_df)
        .groupBy(
            F.expr("shiftleft(1L, length(bin(history_length)) - 1) AS length_from")
        )
        .agg(
            F.expr("count(*) AS user_count"),
            F.expr("sum(history_length) AS rating_count"),
            F.expr("max(history_length) AS longest"),
            F.expr("sum(history_length * (history_length - 1) DIV 2) AS co_ratings"),
        )
    )
    total_co_ratings = F.lit(bands.agg(F.sum("co_ratings")).first()[0] or 0)
    return bands.withColumn(
        "work_share",
        F.coalesce(F.try_divide("co_ratings", total_co_ratings), F.lit(0.0)),
    )


def count_funnel_stages(
    ratings: DataFrame, titles: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row with the record count at each pipeline stage, from input ratings to published pairs.

    ``crowded_out`` counts the well-supported pairs displaced from the ranking by low-support pairs.
    """
    valid_df = valid_ratings(ratings)
    # Generate pairs only once: keep one row per similar pair and aggregate all others into a single row.
    similar_pair = F.when(is_similar(thresholds), F.struct(*PAIR, "raw_score"))
    pair_counts = materialize(
        cosine_scores(pair_stats(valid_df))
        .groupBy(similar_pair.alias("pair"))
        .agg(
            F.expr("sum(co_ratings) AS co_ratings"),
            F.expr("count(*) AS movie_pairs"),
            F.expr(f"count_if(co_ratings > {thresholds.support_above}) AS supported"),
        )
    )
    similar_df = round_scores(
        pair_counts.filter("pair IS NOT NULL").select("pair.*", "co_ratings")
    )
    ranked_df = materialize(rank_titles(similar_df, titles, thresholds))
    confident_count = F.count_if(is_confident(thresholds))
    stage_counts = {
        "input_rows": ratings.selectExpr("count(*)"),
        "valid_ratings": valid_df.selectExpr("count(*)"),
        "histories": valid_df.selectExpr("count(DISTINCT user_id)"),
        "co_ratings": pair_counts.selectExpr("coalesce(sum(co_ratings), 0)"),
        "movie_pairs": pair_counts.selectExpr("coalesce(sum(movie_pairs), 0)"),
        "supported": pair_counts.selectExpr("coalesce(sum(supported), 0)"),
        "similar_pairs": similar_df.selectExpr("count(*)"),
        "top_ten": ranked_df.selectExpr("count(*)"),
        "published": ranked_df.select(confident_count),
        "confident": similar_df.select(confident_count),
    }
    funnel_df = ratings.sparkSession.range(1).select(
        *(count_df.scalar().alias(name) for name, count_df in stage_counts.items())
    )
    return funnel_df.selectExpr(
        "* EXCEPT (confident)", "confident - published AS crowded_out"
    )


def sweep_thresholds(
    valid_df: DataFrame,
    support_grid: Sequence[int] = SUPPORT_GRID,
    score_grid: Sequence[float] = SCORE_GRID,
) -> DataFrame:
    """Count the passing pairs and their distinct movies for each ``support_above`` and ``score_above`` combination."""
    threshold_cols = ["support_above", "score_above"]
    grid_values = ", ".join(
        f"({support}, {score}D)" for support, score in product(support_grid, score_grid)
    )
    grid_expr = f"inline(array({grid_values})) AS (support_above, score_above)"
    passing_counts = (
        cosine_scores(pair_stats(valid_df, min(support_grid)))
        .filter(is_finite("raw_score"))
        .selectExpr("*", grid_expr)
        .filter("co_ratings > support_above AND raw_score > score_above")
        .selectExpr(*threshold_cols, "explode(array(movie_a, movie_b)) AS movie_id")
        .groupBy(*threshold_cols)
        .agg(
            F.expr("count(*) DIV 2 AS pair_count"),
            F.expr("count(DISTINCT movie_id) AS movie_count"),
        )
    )
    return (
        valid_df.sparkSession.range(1)
        .selectExpr(grid_expr)
        .join(passing_counts, threshold_cols, "left")
        .fillna(0)
    )
