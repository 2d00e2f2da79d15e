"""Sampling and cheaper approximations with known error. Randomness is hash-based, so retries are deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import cosine
from reelkin.operators.measures import with_movie_norms
from reelkin.operators.pairing import PAIR, pairs_above_dot_product, pair_sums
from reelkin.operators.ratings import (
    RATING_FIELDS,
    USER_MOVIE,
    dated_ratings,
    history_lengths,
)
from reelkin.operators.similarity import COSINE_TERMS, similar_pairs
from reelkin.operators.skew import find_hot_keys, top_k
from reelkin.scratch import materialize
from reelkin.thresholds import (
    MIN_SUPPORT,
    SCORE_THRESHOLD,
    SUPPORT_THRESHOLD,
    Thresholds,
)

# With high thresholds, it is cheaper to defer histories of at least this length. Results are unaffected.
_LONG_HISTORY = 128


def sample_histories(ratings: DataFrame, keep: int = 100, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``keep`` current ratings per user, and add the full ``history_length``."""
    ratings = materialize(ratings, *RATING_FIELDS)
    sample_hash = F.xxhash64(F.lit(seed), *USER_MOVIE)
    sampled = top_k(ratings, ["user_id"], [sample_hash, "movie_id"], keep)
    return sampled.join(history_lengths(ratings), "user_id").selectExpr(
        *RATING_FIELDS, "int(history_length) AS history_length"
    )


def well_supported_pairs(
    ratings: DataFrame,
    min_support: int = MIN_SUPPORT,
    score_above: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Find similar pairs with at least ``min_support`` current co-ratings, without generating most co-ratings.

    The high threshold prunes most movies and lets the rest defer their most expensive raters. That saves
    as much as sampling would, so every rater is counted and the results are exact.
    """
    ratings = materialize(ratings, *RATING_FIELDS)
    eligible = ratings.join(
        find_hot_keys(ratings, ["movie_id"], min_support - 1), "movie_id", "left_semi"
    )
    thresholds = Thresholds(support_above=min_support - 1, score_above=score_above)
    return similar_pairs(eligible, thresholds, block=_LONG_HISTORY)


def estimate_full_cosines(
    ratings: DataFrame,
    min_similarity: float = 0.25,
    raters_above: int = SUPPORT_THRESHOLD,
    oversampling: float = 400.0,
    seed: int = 0,
) -> DataFrame:
    """Find movie pairs whose estimated cosine over all their current ratings is at least ``min_similarity``.

    Ratings of popular movies are sampled as in DIMSUM (Zadeh and Goel, 2013), which is unbiased and has a
    variance of about cosine / ``oversampling``. The sampled co-ratings are summed exactly.
    """
    uniform = (
        f"shiftrightunsigned(xxhash64({seed}, user_id, movie_id), 11) / pow(2, 53)"
    )
    sampled = materialize(
        with_movie_norms(ratings, raters_above)
        .selectExpr(*USER_MOVIE, "rating / norm AS weight")
        .selectExpr("*", f"least(1, abs(weight) * sqrt({oversampling}D)) AS chance")
        .filter(f"{uniform} < chance")
        .selectExpr(*USER_MOVIE, "weight / chance AS weight")
    )
    return pairs_above_dot_product(sampled, min_similarity, _LONG_HISTORY).selectExpr(
        *PAIR, "least(product, 1) AS similarity"
    )


def cosine_quantiles(
    ratings: DataFrame,
    bucket_starts: Sequence[int] = (1, SUPPORT_THRESHOLD + 1, MIN_SUPPORT),
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate cosine percentiles per support bucket from current ratings, with rank error 1 / ``accuracy``."""
    sums = pair_sums(
        materialize(ratings, *RATING_FIELDS), COSINE_TERMS, min(bucket_starts) - 1
    )
    bucket_cases = " ".join(
        f"WHEN co_ratings >= {start} THEN {start}"
        for start in sorted(bucket_starts, reverse=True)
    )
    quantiles = F.percentile_approx(
        cosine(), [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        sums.groupBy(F.expr(f"CASE {bucket_cases} END AS support_from"))
        .agg(
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("by_pct"),
            F.expr("count(*) AS pair_count"),
        )
        .selectExpr("support_from", "explode(by_pct) AS (pct, cosine)", "pair_count")
        .withColumn("cosine", F.round("cosine", 9))
    )


def monthly_reach_sketches(
    ratings: DataFrame, genre_sets: DataFrame, precision: int = 14
) -> DataFrame:
    """Compute a HyperLogLog ``sketch`` of the raters and the exact ``rating_count`` per genre and month.

    A sketch has 2^``precision`` registers; the default gives a relative error of about 1%.
    """
    return (
        dated_ratings(ratings)
        .join(genre_sets, "movie_id")
        .selectExpr(
            "user_id",
            "trunc(date(rated_at), 'month') AS month",
            "explode(genres) AS genre",
        )
        .groupBy("genre", "month")
        .agg(
            F.hll_sketch_agg("user_id", precision).alias("sketch"),
            F.expr("count(*) AS rating_count"),
        )
    )


def reach_from_sketches(sketches: DataFrame, period: str) -> DataFrame:
    """Estimate distinct ``raters`` per genre and ``period``, a SQL expression over ``month``."""
    return sketches.groupBy("genre", F.expr(f"{period} AS period")).agg(
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS raters"),
        F.expr("sum(rating_count) AS rating_count"),
    )
