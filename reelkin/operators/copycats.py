"""Find users with near-duplicate histories using MinHash LSH (Broder, 1997), followed by exact verification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.skew import find_hot_keys
from reelkin.operators.tiling import tiled_pairs
from reelkin.scratch import materialize

_USER_PAIR = ["user_a", "user_b"]


def find_near_duplicate_users(
    audiences: DataFrame,
    min_movies: int = 20,
    min_jaccard: float = 0.8,
    num_bands: int = 20,
    hashes_per_band: int = 5,
) -> DataFrame:
    """Find pairs of users with at least ``min_movies`` movies each and a Jaccard similarity of at least ``min_jaccard``.

    Identical histories are always found, and are deduplicated before the LSH search. Any other pair is missed
    with probability (1 - jaccard^hashes_per_band)^num_bands, which is below 0.1% with the defaults.
    """
    audiences = materialize(audiences)
    history_lengths = find_hot_keys(audiences, ["user_id"], min_movies - 1).toDF(
        "user_id", "movies"
    )
    user_movies = materialize(audiences.join(history_lengths, "user_id"))
    users = _with_original_ids(user_movies)
    deduplicated = user_movies.join(
        users.filter("user_id = original_id"), "user_id", "left_semi"
    )

    scored_pairs = _compute_jaccard(
        _find_lsh_candidates(deduplicated, min_jaccard, num_bands, hashes_per_band),
        user_movies,
    )
    near_duplicates = (
        materialize(scored_pairs.filter(F.col("jaccard") >= min_jaccard))
        .join(users.selectExpr("original_id AS user_a", "user_id AS one"), "user_a")
        .join(users.selectExpr("original_id AS user_b", "user_id AS other"), "user_b")
        .selectExpr(
            "least(one, other) AS user_a",
            "greatest(one, other) AS user_b",
            "shared_movies",
            "jaccard",
        )
    )
    exact_duplicates = tiled_pairs(users, ["original_id"], "user_id").selectExpr(
        "a.user_id AS user_a",
        "b.user_id AS user_b",
        "int(a.movies) AS shared_movies",
        "1D AS jaccard",
    )
    return near_duplicates.unionByName(exact_duplicates)


def _with_original_ids(user_movies: DataFrame) -> DataFrame:
    """Map each user to ``original_id``, the lowest user id with the same movies, matched by a 128-bit fingerprint."""
    fingerprint_columns = ["movies", "first_half", "second_half"]
    fingerprints = materialize(
        user_movies.groupBy("user_id", "movies").agg(
            F.expr("bit_xor(xxhash64(1, movie_id)) AS first_half"),
            F.expr("bit_xor(xxhash64(2, movie_id)) AS second_half"),
        )
    )
    original_ids = materialize(
        fingerprints.groupBy(*fingerprint_columns).agg(
            F.expr("min(user_id) AS original_id")
        )
    )
    return fingerprints.join(original_ids, fingerprint_columns).select(
        "user_id", "movies", "original_id"
    )


def _find_lsh_candidates(
    user_movies: DataFrame, min_jaccard: float, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Find user pairs that share an LSH bucket and whose history lengths are close enough to reach ``min_jaccard``."""
    minhash_exprs = ", ".join(
        f"min(xxhash64(band, {index}, movie_id))" for index in range(hashes_per_band)
    )
    buckets = (
        user_movies.selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
        .groupBy("user_id", "movies", "band")
        .agg(F.expr(f"xxhash64(band, {minhash_exprs}) AS bucket"))
        .drop("band")
    )
    return materialize(
        tiled_pairs(materialize(buckets), ["bucket"], "user_id")
        .filter(
            F.expr("least(a.movies, b.movies) / greatest(a.movies, b.movies)")
            >= min_jaccard
        )
        .selectExpr(
            "a.user_id AS user_a",
            "b.user_id AS user_b",
            "a.movies + b.movies AS both_lengths",
        )
        .distinct()
    )


def _compute_jaccard(candidates: DataFrame, user_movies: DataFrame) -> DataFrame:
    """Compute the exact ``shared_movies`` and ``jaccard`` for each candidate pair."""
    return (
        candidates.join(
            user_movies.selectExpr("user_id AS user_a", "movie_id"), "user_a"
        )
        .join(
            user_movies.selectExpr("user_id AS user_b", "movie_id"),
            ["user_b", "movie_id"],
            "left_semi",
        )
        .groupBy(*_USER_PAIR, "both_lengths")
        .agg(F.expr("int(count(*)) AS shared_movies"))
        .selectExpr(
            *_USER_PAIR,
            "shared_movies",
            "shared_movies / (both_lengths - shared_movies) AS jaccard",
        )
    )
