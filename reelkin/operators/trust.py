"""Robustness checks for similarity scores: sensitivity to single raters, duplicate accounts and the data source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import cosine
from reelkin.functions.terms import as_column, once, weighted
from reelkin.operators.copycats import find_near_duplicate_users
from reelkin.operators.matching import Source, match_titles
from reelkin.operators.pairing import PAIR, entries_for_pairs, pair_sums
from reelkin.operators.ratings import RATING_FIELDS, USER_MOVIE, current_ratings
from reelkin.operators.similarity import (
    COSINE_TERMS,
    cosine_scores,
    filter_similar,
    is_similar,
)
from reelkin.scratch import materialize
from reelkin.thresholds import SCORE_DECIMALS, DEFAULT_THRESHOLDS, Thresholds

_SCORE = f"round(raw_score, {SCORE_DECIMALS})"


def jackknife_scores(
    current_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Rescore each well-supported similar pair, leaving out one rater at a time.

    Returns the jackknife ``standard_error`` of the cosine and the ``lowest_cosine``. A pair
    ``is_fragile`` if removing a single rater drops its score to the threshold or below.
    """
    entries = materialize(current_df, *RATING_FIELDS)
    sums_df = pair_sums(
        entries, COSINE_TERMS, max(thresholds.support_above, thresholds.min_support - 1)
    )
    rater_terms = {
        f"own_{name}": as_column(term) for name, term in COSINE_TERMS.items()
    }
    leave_one_out_cosine = cosine(
        **{name: f"{name} - own_{name}" for name in COSINE_TERMS}
    )
    return (
        entries_for_pairs(entries, filter_similar(cosine_scores(sums_df), thresholds))
        .withColumns(rater_terms)
        .withColumn("without_rater", leave_one_out_cosine)
        .groupBy(*PAIR, "raw_score", "co_ratings")
        .agg(
            F.expr("var_pop(without_rater) AS spread"),
            F.expr("min(without_rater) AS lowest_cosine"),
        )
        .selectExpr(
            *PAIR,
            f"{_SCORE} AS score",
            "co_ratings",
            "sqrt((co_ratings - 1) * spread) AS standard_error",
            "lowest_cosine",
            f"lowest_cosine <= {thresholds.score_above}D AS is_fragile",
        )
    )


def inflated_pairs(
    current_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the similar pairs co-rated by duplicate accounts. ``survives`` flags those still similar without them.

    An account is a duplicate if one with a lower id has nearly the same history, so each cluster of duplicates
    counts once. The sums with and without duplicates are computed in a single pass.
    """
    current_df = materialize(current_df, *RATING_FIELDS)
    duplicate_users = (
        find_near_duplicate_users(current_df.select(*USER_MOVIE))
        .selectExpr("user_b AS user_id", "0 AS genuine")
        .distinct()
    )
    entries = current_df.join(materialize(duplicate_users), "user_id", "left").fillna(
        {"genuine": 1}
    )
    terms = {"co_ratings": once, **COSINE_TERMS}
    genuine_terms = {
        f"genuine_{name}": weighted(lambda a, b: a["genuine"], term)
        for name, term in terms.items()
    }
    sums_df = pair_sums(entries, COSINE_TERMS | genuine_terms, thresholds.support_above)
    is_still_similar = (F.col("genuine_co_ratings") > thresholds.support_above) & (
        cosine("genuine_sum_xy", "genuine_sum_xx", "genuine_sum_yy")
        > thresholds.score_above
    )
    return (
        filter_similar(cosine_scores(sums_df), thresholds)
        .filter("genuine_co_ratings < co_ratings")
        .select(
            *PAIR,
            F.expr(f"{_SCORE} AS score"),
            "co_ratings",
            "genuine_co_ratings",
            is_still_similar.alias("survives"),
        )
    )


def compare_sources(
    main: Source, other: Source, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return per-source scores for the pairs that have enough support in both sources' current ratings.

    Movies are matched by title and identified by their ids in ``main``. The sources ``agree`` on a pair if it is
    similar in both or in neither.
    """
    matches = materialize(
        match_titles(other.titles, main.titles).filter("matched_id IS NOT NULL")
    )
    remapped_df = other.ratings.join(matches, "movie_id").withColumn(
        "movie_id", F.col("matched_id")
    )
    columns = [*RATING_FIELDS, "rated_at"]
    combined_df = main.ratings.selectExpr(*columns, "true AS in_main").union(
        remapped_df.selectExpr(*columns, "false")
    )
    entries = materialize(
        current_ratings(combined_df, within=["in_main"]).drop("rated_at")
    )
    scored_df = cosine_scores(
        pair_sums(entries, COSINE_TERMS, thresholds.support_above, within=["in_main"])
    )
    return (
        scored_df.groupBy(*PAIR)
        .agg(
            *(
                F.expr(
                    f"max({value_expr}) FILTER (WHERE {source_filter}) AS {source.name}_{name}"
                )
                for source, source_filter in ((main, "in_main"), (other, "NOT in_main"))
                for name, value_expr in (
                    ("score", _SCORE),
                    ("co_ratings", "co_ratings"),
                )
            ),
            (F.count_if(is_similar(thresholds)) != 1).alias("agree"),
        )
        .dropna()
    )
