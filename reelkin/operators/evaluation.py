"""Offline evaluation of item similarities against held-out ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import round_to_decimals, clip_to_rating_scale
from reelkin.operators.neighbours import neighbour_lists
from reelkin.operators.pairing import PAIR, pair_sums
from reelkin.operators.ratings import (
    RATING_FIELDS,
    USER_MOVIE,
    TrainTestSplit,
    rater_counts,
)
from reelkin.operators.similarity import similar_pairs
from reelkin.operators.skew import with_global_row_number, top_k
from reelkin.scratch import materialize
from reelkin.thresholds import (
    SCORE_DECIMALS,
    DEFAULT_THRESHOLDS,
    SUPPORT_THRESHOLD,
    Thresholds,
)


def predict_from_neighbours(
    split: TrainTestSplit, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Predict each held-out rating as the score-weighted mean of the user's ratings of similar movies."""
    return _predict(
        split,
        similar_pairs(split.training, thresholds),
        estimate="known_rating",
        weight="score",
    )


def predict_slope_one(
    split: TrainTestSplit, support_above: int = SUPPORT_THRESHOLD
) -> DataFrame:
    """Predict each held-out rating using weighted Slope One (Lemire and Maclachlan, SDM 2005).

    Each of the user's ratings is offset by the mean rating difference between the two movies.
    """
    ratings = split.training.select(*RATING_FIELDS)
    differences = pair_sums(
        ratings, {"a_over_b": lambda a, b: a["rating"] - b["rating"]}, support_above
    )
    estimate = "known_rating + if(held_is_a, a_over_b, -a_over_b) / co_ratings"
    predictions = _predict(split, differences, estimate, weight="co_ratings")
    return predictions.withColumn("prediction", clip_to_rating_scale("prediction"))


def _predict(
    split: TrainTestSplit, pairs: DataFrame, estimate: str, weight: str
) -> DataFrame:
    """Predict each held-out rating as the weighted mean of the SQL expression ``estimate``.

    The mean is taken over the ``pairs`` that link the held-out movie to the user's training movies.
    """
    train_ratings = split.training.selectExpr(
        "user_id", "movie_id AS known_id", "rating AS known_rating"
    )
    predictions = (
        train_ratings.join(split.held_out, "user_id")
        .selectExpr(
            "user_id",
            "known_rating",
            "least(movie_id, known_id) AS movie_a",
            "greatest(movie_id, known_id) AS movie_b",
            "movie_id < known_id AS held_is_a",
        )
        .join(materialize(pairs), PAIR)
        .groupBy("user_id")
        .agg(
            F.expr(
                f"try_divide(sum(({estimate}) * {weight}), sum({weight})) AS prediction"
            ),
            F.expr("int(count(*)) AS movies_used"),
        )
    )
    return split.held_out.join(predictions, "user_id", "left").fillna(
        {"movies_used": 0}
    )


def compare_list_methods(
    split: TrainTestSplit, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute hit rate and NDCG for the ``neighbours`` recommender and the ``popular`` baseline."""
    num_test_users = split.held_out.count()
    ranks = {
        "neighbours": _ranks_by_neighbours(split, thresholds),
        "popular": _ranks_by_popularity(split),
    }
    neighbour_metrics, popularity_metrics = (
        method_ranks.filter(f"rank <= {thresholds.list_length}").selectExpr(
            f"'{method}' AS method",
            f"{num_test_users}L AS tested_users",
            "count(*) AS hits",
            f"try_divide(count(*), {num_test_users}) AS hit_rate",
            f"try_divide(coalesce(sum(1 / log2(rank + 1)), 0), {num_test_users}) AS ndcg",
        )
        for method, method_ranks in ranks.items()
    )
    return neighbour_metrics.unionByName(popularity_metrics)


def _ranks_by_neighbours(split: TrainTestSplit, thresholds: Thresholds) -> DataFrame:
    """Return the ``rank`` of each held-out movie found in its user's top neighbour-based recommendations."""
    n = thresholds.list_length
    neighbours = materialize(
        neighbour_lists(similar_pairs(split.training, thresholds), n)
    )
    train_ratings = split.training.join(split.held_out, "user_id", "left_semi")
    candidates = (
        train_ratings.join(neighbours, "movie_id")
        .groupBy("user_id", F.expr("neighbour_id AS movie_id"))
        .agg(F.expr("sum(score) AS strength"))
        .join(split.training, USER_MOVIE, "left_anti")
    )
    order_by = [F.desc(round_to_decimals("strength", SCORE_DECIMALS)), "movie_id"]
    return top_k(candidates, ["user_id"], order_by, n).join(
        split.held_out, USER_MOVIE, "left_semi"
    )


def _ranks_by_popularity(split: TrainTestSplit) -> DataFrame:
    """Return the popularity ``rank`` of each held-out movie, excluding movies the user has already rated."""
    popularity = materialize(
        with_global_row_number(
            rater_counts(split.training), [F.desc("raters"), "movie_id"]
        )
    )
    targets = materialize(
        split.held_out.join(popularity, "movie_id").selectExpr(
            "user_id", "position AS target"
        )
    )
    return materialize(
        split.training.join(popularity, "movie_id")
        .join(targets, "user_id")
        .groupBy("user_id", "target")
        .agg(F.expr("target - count_if(position < target) AS rank"))
    )
