"""Data quality checks for ingested ratings and catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.fields import is_non_finite_literal
from reelkin.functions.scores import is_finite
from reelkin.operators.ratings import RATING_FIELDS, dated_ratings
from reelkin.operators.skew import find_hot_keys
from reelkin.scratch import materialize
from reelkin.thresholds import MAX_RATING, MIN_RATING


def count_line_outcomes(parsed: DataFrame) -> DataFrame:
    """Count parsed rating lines per file and ``outcome``: a rejection reason, ``non_finite`` or ``ok``."""
    accepted_outcome = F.when(
        is_non_finite_literal(F.get("fields", 2)), "non_finite"
    ).otherwise("ok")
    return parsed.groupBy(
        "file_name", F.coalesce("reason", accepted_outcome).alias("outcome")
    ).agg(F.expr("count(*) AS line_count"), F.expr("min(line_no) AS first_line_no"))


def audit_deliveries(ratings: DataFrame) -> DataFrame:
    """Count rows and data quality issues per ``loaded_on``. Each issue type is counted independently.

    A row is ``late`` if it was loaded more than a day after it was rated. Among duplicate rows, the first
    loaded is the original and all others count as ``repeats``.
    """
    has_finite_rating = is_finite("rating")
    issue_counts = ratings.groupBy("loaded_on").agg(
        F.expr("count(*) AS row_count"),
        F.expr(
            "count_if(user_id IS NULL OR movie_id IS NULL OR rating IS NULL) AS incomplete"
        ),
        F.count_if(~has_finite_rating).alias("non_finite"),
        F.count_if(
            has_finite_rating & ~F.col("rating").between(MIN_RATING, MAX_RATING)
        ).alias("off_scale"),
        F.expr("count_if(rated_at IS NULL) AS undated"),
        F.expr("count_if(datediff(loaded_on, date(rated_at)) > 1) AS late"),
    )
    deduplicated_counts = (
        ratings.groupBy(*RATING_FIELDS, "rated_at")
        .agg(F.expr("min(loaded_on) AS loaded_on"))
        .groupBy("loaded_on")
        .agg(F.expr("count(*) AS originals"))
    )
    return issue_counts.join(deduplicated_counts, "loaded_on", "left").selectExpr(
        *issue_counts.columns, "row_count - coalesce(originals, 0) AS repeats"
    )


_CATALOG_ISSUES = {
    "uncatalogued": "entries IS NULL",
    "unrated": "rating_rows IS NULL",
    "blank_title": "entries > 0 AND coalesce(title, '') = ''",
    "shared_title": "movies_with_title > 1",
    "retitled": "retitled",
}


def audit_catalog(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per movie and ``issue`` that would distort lists keyed by title, with its ``rating_rows``."""
    catalog = materialize(
        movies.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("max_by(title, entry_no) AS title"),
            F.expr("min(title) IS DISTINCT FROM max(title) AS retitled"),
        )
    )
    duplicate_titles = find_hot_keys(catalog.filter("title <> ''"), ["title"], 1).toDF(
        "title", "movies_with_title"
    )
    rating_counts = (
        ratings.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(F.expr("count(*) AS rating_rows"))
    )
    issue_exprs = ", ".join(
        f"if({condition}, '{issue}', NULL)"
        for issue, condition in _CATALOG_ISSUES.items()
    )
    return (
        catalog.join(duplicate_titles, "title", "left")
        .join(rating_counts, "movie_id", "full")
        .selectExpr(
            "movie_id",
            f"explode(array_compact(array({issue_exprs}))) AS issue",
            "coalesce(rating_rows, 0) AS rating_rows",
        )
    )


def detect_rating_spikes(
    ratings: DataFrame,
    min_raters: int = 5,
    lookback_days: int = 28,
    spike_factor: int = 10,
) -> DataFrame:
    """Find days when a movie has at least ``spike_factor`` times its mean daily raters over the prior ``lookback_days``.

    The window runs over one row per movie and day, so popular movies do not cause skew.
    """
    daily_stats = (
        dated_ratings(ratings)
        .groupBy("movie_id", F.expr("date(rated_at) AS rated_day"))
        .agg(
            F.expr("count(DISTINCT user_id) AS raters"),
            F.expr("avg(rating) AS mean_rating"),
        )
    )
    window = f"""PARTITION BY movie_id ORDER BY unix_date(rated_day)
                 RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"""
    return daily_stats.selectExpr(
        "movie_id",
        "rated_day",
        "raters",
        f"coalesce(sum(raters) OVER ({window}), 0) AS prior_raters",
        "mean_rating",
    ).filter(
        f"raters >= {min_raters} AND {lookback_days} * raters >= {spike_factor} * prior_raters"
    )
