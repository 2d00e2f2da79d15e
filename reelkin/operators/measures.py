"""Alternatives to raw cosine similarity, all built on the shared pairing step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import (
    round_to_decimals,
    cosine,
    exceeds,
    log_likelihood_ratio,
    pearson,
)
from reelkin.functions.terms import Fields, Values, least, weighted
from reelkin.operators.neighbours import neighbour_lists
from reelkin.operators.pairing import PAIR, pair_sums, join_both_sides
from reelkin.operators.ratings import (
    RATING_FIELDS,
    USER_MOVIE,
    current_ratings,
    dated_ratings,
    rater_counts,
)
from reelkin.operators.similarity import COSINE_TERMS, similar_pairs
from reelkin.operators.skew import find_hot_keys
from reelkin.scratch import materialize
from reelkin.thresholds import (
    LIST_LENGTH,
    DEFAULT_THRESHOLDS,
    SUPPORT_THRESHOLD,
    Thresholds,
)


def correlated_pairs(
    ratings: DataFrame,
    support_above: int = SUPPORT_THRESHOLD,
    correlation_above: float = 0.3,
) -> DataFrame:
    """Return pairs with a Pearson ``correlation`` above the threshold, using means over common raters only."""
    terms = {
        "sum_x": lambda a, b: a["rating"],
        "sum_y": lambda a, b: b["rating"],
        **COSINE_TERMS,
    }
    sums = pair_sums(materialize(ratings, *RATING_FIELDS), terms, support_above)
    correlation = pearson("co_ratings", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")
    scored = sums.select(*PAIR, correlation.alias("correlation"), "co_ratings")
    return scored.filter(exceeds("correlation", correlation_above))


def adjusted_cosine_pairs(
    ratings: DataFrame,
    support_above: int = SUPPORT_THRESHOLD,
    similarity_above: float = 0.3,
) -> DataFrame:
    """Return pairs with a cosine ``similarity`` above the threshold after mean-centring each user's ratings."""
    ratings = materialize(ratings, *RATING_FIELDS)
    # Averaging identical values can introduce floating-point error, which would be mistaken for a preference.
    user_mean = F.expr(
        "if(min(rating) = max(rating), min(rating), avg(rating)) AS user_mean"
    )
    centred = ratings.join(
        materialize(ratings.groupBy("user_id").agg(user_mean)), "user_id"
    ).selectExpr(*USER_MOVIE, "rating - user_mean AS rating")
    sums = pair_sums(centred, COSINE_TERMS, support_above)
    return sums.select(*PAIR, cosine().alias("similarity"), "co_ratings").filter(
        exceeds("similarity", similarity_above)
    )


def with_movie_norms(ratings: DataFrame, raters_above: int = 0) -> DataFrame:
    """Add the L2 ``norm`` of each movie's ratings, dropping movies with a zero norm or too few raters."""
    ratings = materialize(ratings, *RATING_FIELDS)
    norms = (
        ratings.groupBy("movie_id")
        .agg(F.expr("sqrt(sum(rating * rating)) AS norm"), F.expr("count(*) AS raters"))
        .filter(f"norm > 0 AND raters > {raters_above}")
    )
    return ratings.join(materialize(norms.drop("raters")), "movie_id")


def shrunk_lists(
    pairs: DataFrame, n: int = LIST_LENGTH, shrinkage: int = 50
) -> DataFrame:
    """Build neighbour lists ranked by ``shrunk_score``. A score based on ``shrinkage`` co-ratings is halved."""
    shrunk = pairs.selectExpr(
        "*", f"score * co_ratings / (co_ratings + {shrinkage}) AS shrunk_score"
    )
    return neighbour_lists(shrunk, n, by=round_to_decimals("shrunk_score", 9))


def _audience_counts(
    interactions: DataFrame, support_above: int
) -> tuple[DataFrame, int]:
    """Return pairs with ``co_raters``, ``raters_a`` and ``raters_b``, and the number of distinct users."""
    interactions = materialize(interactions)
    pairs = pair_sums(interactions, {}, support_above).withColumnRenamed(
        "co_ratings", "co_raters"
    )
    num_users = interactions.select("user_id").distinct().count()
    return join_both_sides(pairs, materialize(rater_counts(interactions))), num_users


def overlap_measures(
    interactions: DataFrame, support_above: int = SUPPORT_THRESHOLD
) -> DataFrame:
    """Compute the Jaccard index, confidence in both directions and lift for pairs above the support threshold."""
    counts, num_users = _audience_counts(interactions, support_above)
    return counts.selectExpr(
        *PAIR,
        "co_raters",
        "co_raters / (raters_a + raters_b - co_raters) AS jaccard",
        "co_raters / raters_a AS confidence_ab",
        "co_raters / raters_b AS confidence_ba",
        f"double(co_raters) * {num_users} / (double(raters_a) * raters_b) AS lift",
    )


def log_likelihood_lists(
    interactions: DataFrame,
    n: int = LIST_LENGTH,
    support_above: int = SUPPORT_THRESHOLD,
    llr_above: float = 10,
) -> DataFrame:
    """Build neighbour lists by log-likelihood ratio (``llr``) from pairs that co-occur more often than by chance."""
    counts, num_users = _audience_counts(interactions, support_above)
    llr = log_likelihood_ratio("co_raters", "raters_a", "raters_b", num_users)
    significant_pairs = (
        counts.filter(f"double(co_raters) * {num_users} > double(raters_a) * raters_b")
        .select(*PAIR, "co_raters", llr.alias("llr"))
        .filter(F.col("llr") > llr_above)
    )
    return neighbour_lists(significant_pairs, n, by=round_to_decimals("llr", 6))


def time_decayed_pairs(
    ratings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    half_life_days: int = 365,
) -> DataFrame:
    """Return pairs with a time-weighted cosine similarity above the threshold.

    A co-rating's weight decays exponentially with the age of its older rating. Age is measured from
    the latest rating in the data, so reruns give the same result.
    """
    dated = materialize(ratings.filter("rated_at IS NOT NULL"))
    latest_date = dated.agg(F.expr("max(date(rated_at))")).first()[0]
    age_days = F.datediff(F.lit(latest_date).cast("date"), F.expr("date(rated_at)"))
    entries = dated.select(
        *RATING_FIELDS, F.pow(0.5, age_days / half_life_days).alias("weight")
    )

    def min_weight(a: Fields, b: Fields) -> Values:
        return least(a["weight"], b["weight"])

    terms = {
        "total_weight": min_weight,
        **{name: weighted(min_weight, term) for name, term in COSINE_TERMS.items()},
    }
    return (
        pair_sums(entries, terms, thresholds.support_above)
        .select(*PAIR, cosine().alias("similarity"), "total_weight", "co_ratings")
        .filter(exceeds("similarity", thresholds.score_above))
    )


def similar_pairs_by_year(
    ratings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute similar pairs independently for each ``rated_year``, in a single pass."""
    dated = dated_ratings(ratings).withColumn("rated_year", F.year("rated_at"))
    return similar_pairs(
        current_ratings(dated, within=["rated_year"]), thresholds, within=["rated_year"]
    )


def with_previous_score(yearly_pairs: DataFrame) -> DataFrame:
    """Add each pair's score from the previous year, or null if the pair was not similar that year."""
    previous_year_window = "PARTITION BY movie_a, movie_b ORDER BY rated_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return yearly_pairs.selectExpr(
        "*", f"max(score) OVER ({previous_year_window}) AS previous_score"
    )


def find_similar_users(
    ratings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find each user's most similar users by running item similarity on the transposed rating matrix.

    Users with too few ratings to meet the support threshold are dropped first. The pairing step then defers
    each user's most popular movies, which avoids a self-join on all the raters of a popular movie.
    """
    ratings = materialize(ratings, *RATING_FIELDS)
    eligible = ratings.join(
        find_hot_keys(ratings, ["user_id"], thresholds.support_above),
        "user_id",
        "left_semi",
    )
    transposed = eligible.selectExpr(
        "movie_id AS user_id", "user_id AS movie_id", "rating"
    )
    pairs = similar_pairs(transposed, thresholds)
    return neighbour_lists(pairs, thresholds.list_length).withColumnRenamed(
        "movie_id", "user_id"
    )
