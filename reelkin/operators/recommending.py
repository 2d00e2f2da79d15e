"""Recommendations from neighbour lists, with cold-start fallbacks."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelkin.functions.arrays import run_starts, unique_with_inverse, sort_keys
from reelkin.functions.scores import round_to_decimals
from reelkin.functions.titles import genre_list, title_or_unknown
from reelkin.operators.blocks import apply_in_blocks
from reelkin.operators.pairing import symmetrize_pairs
from reelkin.operators.ratings import RATING_FIELDS, USER_MOVIE, rater_counts
from reelkin.operators.skew import prepare_for_skew_join, find_hot_keys, top_k
from reelkin.scratch import materialize
from reelkin.thresholds import (
    MIN_LIKED_RATING,
    LIST_LENGTH,
    DEFAULT_THRESHOLDS,
    Thresholds,
)

# Approximate number of ratings per task when scoring candidates.
BLOCK_RATINGS = 300_000


def recommend(
    current: DataFrame, neighbour_lists: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``n`` candidates from :func:`score_candidates`, ranked by ``strength``."""
    return top_k(
        score_candidates(current, neighbour_lists),
        ["user_id"],
        [F.desc(round_to_decimals("strength", 6)), "movie_id"],
        n,
    )


def score_candidates(
    current: DataFrame, neighbour_lists: DataFrame, block_ratings: int = BLOCK_RATINGS
) -> DataFrame:
    """Compute the ``strength`` of each user's unrated candidates, and the liked movie that contributes most to each.

    Every movie that a user likes contributes ``score * rating`` to its neighbours. Pass stored DataFrames.

    There are several times more contributions than ratings, so ratings are joined to their neighbour arrays and
    partitioned into blocks of users, where contributions are summed without being shuffled. Small inputs and
    histories too long for a block use a plain join instead.
    """
    num_blocks = current.count() // block_ratings
    if num_blocks == 0:
        return _score_candidates_by_join(current, neighbour_lists)
    hot_users = find_hot_keys(current, ["user_id"], block_ratings // 2)
    hot_user_scores = _score_candidates_by_join(
        current.join(hot_users, "user_id", "left_semi"), neighbour_lists
    )
    has_hot_users = not hot_users.isEmpty()
    schema = hot_user_scores.schema.toNullable()
    regular_ratings = (
        current.join(hot_users, "user_id", "left_anti") if has_hot_users else current
    ).select(*RATING_FIELDS)
    neighbour_arrays = neighbour_lists.groupBy("movie_id").agg(
        F.expr("collect_list(struct(neighbour_id, score)) AS list")
    )
    neighbour_arrays = prepare_for_skew_join(
        neighbour_arrays.selectExpr(
            "movie_id", "list.neighbour_id AS neighbours", "list.score AS scores"
        )
    )
    is_liked = F.coalesce(F.col("rating") >= MIN_LIKED_RATING, F.lit(False))
    enriched = regular_ratings.where(is_liked).join(
        neighbour_arrays, "movie_id", "left"
    )
    enriched = enriched.unionByName(
        regular_ratings.where(~is_liked), allowMissingColumns=True
    )
    enriched = enriched.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("neighbours", "scores")}
    )
    arrow_schema = to_arrow_schema(schema)
    num_blocks = max(
        num_blocks + 1, current.sparkSession.sparkContext.defaultParallelism
    )

    def score_block(block: pa.Table) -> pa.Table:
        return pa.table(_score_block_candidates(block), schema=arrow_schema)

    block_scores = apply_in_blocks(
        enriched, ["user_id"], num_blocks, score_block, schema
    )
    return block_scores.union(hot_user_scores) if has_hot_users else block_scores


def _score_block_candidates(block: pa.Table) -> list[np.ndarray]:
    """Compute the output columns of :func:`score_candidates` for one block.

    The block must hold complete user histories, with ``neighbours`` and ``scores`` for the liked movies.
    """
    neighbours, scores = (
        block[name].combine_chunks() for name in ("neighbours", "scores")
    )
    source_rows = neighbours.value_parent_indices().to_numpy()
    num_ratings = len(block)
    users, user_codes = unique_with_inverse(block["user_id"].to_numpy())
    movies, movie_codes = unique_with_inverse(
        np.append(
            block["movie_id"].to_numpy(),
            neighbours.flatten().to_numpy(zero_copy_only=False),
        )
    )
    contributions = (
        scores.flatten().to_numpy()
        * block["rating"].to_numpy().astype(float)[source_rows]
    )
    contributions = np.append(np.zeros(num_ratings), contributions)
    source_rows = np.append(np.arange(num_ratings), source_rows)
    # The sort is stable, so a user's own rating of a movie comes before any contribution to that movie.
    order, keys = sort_keys(user_codes[source_rows] * len(movies) + movie_codes)
    contributions = contributions[order]
    source_rows = source_rows[order]
    group_starts = run_starts(keys)
    rounded = np.rint(contributions * 1e6) / 1e6
    is_best = rounded == np.repeat(
        np.maximum.reduceat(rounded, group_starts),
        np.diff(group_starts, append=len(keys)),
    )
    top_contributors = np.minimum.reduceat(
        np.where(is_best, movie_codes[source_rows], len(movies) - 1), group_starts
    )
    columns = [
        users[user_codes[source_rows[group_starts]]],
        movies[movie_codes[order[group_starts]]],
        np.add.reduceat(contributions, group_starts),
    ]
    return [
        column[order[group_starts] >= num_ratings]
        for column in (*columns, movies[top_contributors])
    ]


def _score_candidates_by_join(
    current: DataFrame, neighbour_lists: DataFrame
) -> DataFrame:
    return (
        current.where(F.col("rating") >= MIN_LIKED_RATING)
        .join(neighbour_lists, "movie_id")
        .selectExpr(
            "user_id",
            "neighbour_id AS movie_id",
            "movie_id AS liked_id",
            "score * rating AS amount",
        )
        .groupBy(*USER_MOVIE)
        .agg(
            F.expr("sum(amount) AS strength"),
            F.min(F.struct(-round_to_decimals("amount", 6), "liked_id")).liked_id.alias(
                "because_of"
            ),
        )
        .join(current, USER_MOVIE, "left_anti")
    )


def suggest_next_movie(
    ratings: DataFrame, neighbour_lists: DataFrame, seen: DataFrame
) -> DataFrame:
    """Add to each rating the top-ranked neighbour of its movie that the user has not ``seen``, or null if there is none."""
    suggestions = (
        ratings.select(*USER_MOVIE)
        .distinct()
        .join(neighbour_lists, "movie_id")
        .join(
            seen.selectExpr("user_id", "movie_id AS neighbour_id"),
            ["user_id", "neighbour_id"],
            "left_anti",
        )
        .groupBy(*USER_MOVIE)
        .agg(
            F.expr("min_by(neighbour_id, rank) AS suggested_id"),
            F.expr("min_by(score, rank) AS score"),
        )
    )
    return ratings.join(materialize(suggestions), USER_MOVIE, "left")


def two_hop_lists(neighbour_lists: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return each movie's top ``n`` two-hop neighbours, excluding its direct neighbours.

    ``strength`` sums the products of the two scores along each path. Lists are short, so the number
    of paths from a movie is bounded regardless of how many lists it appears in.
    """
    links = materialize(neighbour_lists, "movie_id", "neighbour_id", "score")
    pair_keys = ["movie_id", "candidate_id"]
    candidates = (
        links.toDF("movie_id", "via_id", "first_score")
        .join(links.toDF("via_id", "candidate_id", "second_score"), "via_id")
        .where("candidate_id <> movie_id")
        .groupBy(*pair_keys)
        .agg(
            F.expr("int(count(*)) AS path_count"),
            F.expr("sum(first_score * second_score) AS strength"),
        )
        .join(links.toDF(*pair_keys, "score"), pair_keys, "left_anti")
    )
    return top_k(
        candidates,
        ["movie_id"],
        [F.desc(round_to_decimals("strength", 8)), "candidate_id"],
        n,
    )


def diverse_lists(
    pairs: DataFrame, num_picks: int = 5, redundancy_weight: float = 0.5
) -> DataFrame:
    """Greedily select each movie's neighbours, penalizing candidates similar to an earlier pick.

    This is maximal marginal relevance (Carbonell and Goldstein, SIGIR 1998). Each iteration picks one
    neighbour for every movie, and candidates are compared with the latest pick only, never with each other.
    """
    links = materialize(
        symmetrize_pairs(pairs).select("movie_id", "neighbour_id", "score")
    )
    similarities = links.toDF("picked_id", "neighbour_id", "resemblance")
    negated_mmr = -round_to_decimals(f"score - {redundancy_weight}D * redundancy", 6)
    best_candidate = F.min(F.struct(negated_mmr, "neighbour_id", "score")).alias("best")

    candidates = links.withColumn("redundancy", F.lit(0.0))
    selected: list[DataFrame] = []
    for pick_no in range(1, num_picks + 1):
        if selected:
            candidates = materialize(
                candidates.join(
                    selected[-1].selectExpr("movie_id", "neighbour_id AS picked_id"),
                    "movie_id",
                )
                .where("neighbour_id <> picked_id")
                .join(similarities, ["picked_id", "neighbour_id"], "left")
                .selectExpr(
                    *links.columns, "greatest(redundancy, resemblance) AS redundancy"
                )
            )
        pick = candidates.groupBy("movie_id").agg(best_candidate)
        selected.append(
            materialize(
                pick.selectExpr(
                    "movie_id",
                    f"{pick_no} AS pick_no",
                    "best.neighbour_id",
                    "best.score",
                )
            )
        )
    return reduce(DataFrame.unionByName, selected)


def cold_start_lists(
    user_movies: DataFrame,
    genre_sets: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """For each movie below minimum support, return the established movies with the highest genre Jaccard similarity.

    Movies with the same genres get the same list, and only the most rated movies of each genre set can
    appear in one. The comparison therefore runs between genre sets, whose number does not scale with
    the size of the catalog.
    """
    n = thresholds.list_length
    movies = materialize(
        genre_sets.join(rater_counts(user_movies), "movie_id", "left").fillna(
            {"raters": 0}
        )
    )
    cold_movies = movies.where(f"raters <= {thresholds.support_above}").select(
        "movie_id", "genres"
    )
    established_movies = movies.where(f"raters >= {thresholds.min_support}")
    candidates = top_k(
        established_movies, ["genres"], [F.desc("raters"), "movie_id"], n
    ).selectExpr(
        "movie_id AS neighbour_id",
        "raters AS neighbour_raters",
        "size(genres) AS neighbour_genres",
        "explode(genres) AS genre",
    )
    overlaps = (
        cold_movies.select("genres")
        .distinct()
        .selectExpr("genres", "explode(genres) AS genre")
        .join(candidates, "genre")
        .groupBy("genres", "neighbour_id", "neighbour_raters", "neighbour_genres")
        .agg(
            F.expr(
                "count(*) / (size(genres) + neighbour_genres - count(*)) AS genre_overlap"
            )
        )
    )
    order = [F.desc("genre_overlap"), F.desc("neighbour_raters"), "neighbour_id"]
    return cold_movies.join(
        materialize(top_k(overlaps, ["genres"], order, n)), "genres"
    ).select("movie_id", "neighbour_id", "genre_overlap", "neighbour_raters", "rank")


def top_movies_by_genre(
    current: DataFrame, catalog: DataFrame, n: int = LIST_LENGTH, damping: int = 50
) -> DataFrame:
    """Return each genre's top ``n`` movies by Bayesian average, adding ``damping`` pseudo-ratings at the global mean."""
    per_movie = materialize(
        current.groupBy("movie_id").agg(
            F.expr("count(*) AS raters"), F.expr("sum(rating) AS total")
        )
    )
    global_mean = F.lit(
        per_movie.selectExpr("sum(total) / sum(raters)").first()[0] or 0.0
    )
    candidates = per_movie.join(catalog, "movie_id").select(
        F.explode(genre_list("genres")).alias("genre"),
        "movie_id",
        title_or_unknown("title").alias("title"),
        "raters",
        ((F.col("total") + damping * global_mean) / (F.col("raters") + damping)).alias(
            "damped_mean"
        ),
    )
    return top_k(
        candidates,
        ["genre"],
        [F.desc(round_to_decimals("damped_mean", 9)), "movie_id"],
        n,
    )
