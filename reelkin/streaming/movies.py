"""Movie and movie-pair metrics, updated incrementally from a stream of ratings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelkin.maintenance.similarities import replace_ratings
from reelkin.operators.ratings import dated_ratings, is_timely
from reelkin.operators.skew import top_k
from reelkin.scratch import materialize
from reelkin.sources.store import Commit, Store
from reelkin.streaming.running import (
    AVAILABLE_NOW,
    Trigger,
    stream_to_files,
    stream_to_store,
)
from reelkin.thresholds import LIST_LENGTH, DEFAULT_THRESHOLDS, Thresholds

DAILY_RATINGS = "daily_ratings"
WEEKLY_COUNTS = "weekly_counts"
TRENDING = "chart"

_MOVIE_DAY_KEY = ["movie_id", "rated_day"]
_WEEK_MOVIE_KEY = ["week_start", "movie_id"]


def start_similarities(
    ratings: DataFrame,
    store: Store,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Maintain the store's ``similarities`` table of similar movie pairs from the current ratings."""
    return [
        stream_to_store(
            ratings, store, partial(replace_ratings, thresholds=thresholds), trigger
        )
    ]


def late_ratings_path(store: Store) -> str:
    """Return the Parquet directory where :func:`start_daily_ratings` writes late-arriving rows."""
    return f"{store.path}/late_ratings"


def start_daily_ratings(
    ratings: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Maintain each movie's daily rating count and mean, and route late-arriving rows to a separate sink.

    Lateness is based on each row's own delivery date. A watermark would measure it against other rows,
    so one client sending future timestamps could cause everyone else's rows to be treated as late.
    """
    dated = dated_ratings(ratings)
    daily_stats = (
        dated.filter(is_timely())
        .groupBy("movie_id", F.expr("date(rated_at) AS rated_day"))
        .agg(F.expr("count(*) AS rating_count"), F.expr("avg(rating) AS mean_rating"))
    )
    return [
        stream_to_store(
            daily_stats, store, _upsert_daily_ratings, trigger, output_mode="update"
        ),
        stream_to_files(dated.filter(~is_timely()), late_ratings_path(store), trigger),
    ]


def _upsert_daily_ratings(commit: Commit, changed_days: DataFrame) -> None:
    commit.merge(DAILY_RATINGS, _MOVIE_DAY_KEY, changed_days)


def start_trending(
    ratings: DataFrame,
    store: Store,
    n: int = LIST_LENGTH,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Maintain the top ``n`` movies per week, ranked by week-over-week increase in rating count."""
    weekly_counts = (
        dated_ratings(ratings)
        .groupBy(F.expr("trunc(date(rated_at), 'week') AS week_start"), "movie_id")
        .agg(F.expr("count(*) AS rating_count"))
    )
    return [
        stream_to_store(
            weekly_counts,
            store,
            partial(_update_trending, n=n),
            trigger,
            output_mode="update",
        )
    ]


def _update_trending(commit: Commit, changed_counts: DataFrame, n: int) -> None:
    """Upsert the weekly counts and recompute rankings for each changed week and the week after it."""
    commit.merge(WEEKLY_COUNTS, _WEEK_MOVIE_KEY, changed_counts)
    stale_weeks = _with_adjacent_weeks(changed_counts, days=7)
    prev_week_window = "PARTITION BY movie_id ORDER BY unix_date(week_start) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    gains = (
        commit.read(WEEKLY_COUNTS, matching=_with_adjacent_weeks(stale_weeks, days=-7))
        .selectExpr(
            "*",
            f"rating_count - coalesce(max(rating_count) OVER ({prev_week_window}), 0) AS gain",
        )
        .filter("gain > 0")
        .join(stale_weeks, "week_start", "left_semi")
    )
    commit.refresh(
        TRENDING,
        _WEEK_MOVIE_KEY,
        stale_weeks,
        top_k(gains, ["week_start"], [F.desc("gain"), "movie_id"], n),
    )


def _with_adjacent_weeks(weeks: DataFrame, days: int) -> DataFrame:
    explode_expr = (
        f"explode(array(week_start, date_add(week_start, {days}))) AS week_start"
    )
    return materialize(weeks.selectExpr(explode_expr).distinct())
