"""User activity tables, updated incrementally from a stream of ratings.

Per-user state is stored as table rows rather than as one object in Spark's state store. That object would
have to hold the user's full history and be updated by a single task, whereas rows are distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelkin.maintenance.upserts import CURRENT_RATINGS, merge_current_ratings
from reelkin.operators.ratings import dated_ratings, is_timely, distinct_users
from reelkin.operators.sittings import (
    activity_within,
    co_ratings_within_window,
    sessionize,
    find_adjacent_sessions,
    aggregate_slot_activity,
    slotted_events,
    time_spans,
)
from reelkin.operators.skew import top_k
from reelkin.scratch import materialize
from reelkin.sources.store import Commit, Store
from reelkin.streaming.running import AVAILABLE_NOW, Trigger, stream_to_store
from reelkin.thresholds import LIST_LENGTH

USERS = "users"
ACTIVITY = "activity"
SESSIONS = "sessions"
EVENTS = "events"
CO_RATINGS = "co_ratings"

_SESSION_KEY = ["user_id", "started_at"]


def start_user_summaries(
    ratings: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Maintain the count and mean of each user's current ratings, and their most recently rated movies."""
    return [stream_to_store(ratings, store, _update_summaries, trigger)]


def _update_summaries(commit: Commit, batch: DataFrame) -> None:
    affected_users = distinct_users(merge_current_ratings(commit, batch))
    user_ratings = materialize(commit.read(CURRENT_RATINGS, matching=affected_users))
    user_stats = user_ratings.groupBy("user_id").agg(
        F.expr("count(*) AS rated"),
        F.expr("avg(rating) AS mean_rating"),
        F.expr("max(rated_at) AS last_rated_at"),
    )
    recent_movies = (
        top_k(
            user_ratings,
            ["user_id"],
            [F.desc_nulls_last("rated_at"), "movie_id"],
            LIST_LENGTH,
        )
        .groupBy("user_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rank, movie_id))).movie_id AS recent_movies"
            )
        )
    )
    commit.merge(USERS, ["user_id"], user_stats.join(recent_movies, "user_id"))


def start_sessions(
    ratings: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Maintain each user's sessions. A late-arriving rating can extend a session or merge two sessions."""
    return [stream_to_store(ratings, store, _update_sessions, trigger)]


def _update_sessions(commit: Commit, batch: DataFrame) -> None:
    """Re-sessionize the time span covered by each user's new ratings and any overlapping or adjacent sessions."""
    new_activity = commit.append(
        ACTIVITY, aggregate_slot_activity(dated_ratings(batch)), order=["user_id"]
    )
    spans = materialize(time_spans(new_activity))
    stale_sessions = materialize(
        find_adjacent_sessions(
            commit.read(
                SESSIONS, spans.select("user_id"), like=sessionize(new_activity)
            ),
            spans,
        )
    )
    expanded_spans = materialize(
        time_spans(
            spans.union(stale_sessions.select("user_id", "started_at", "ended_at"))
        )
    )
    min_timestamp = expanded_spans.selectExpr("string(min(first_at))").first()[0]
    candidate_activity = commit.read(ACTIVITY, spans.select("user_id")).filter(
        F.col("first_at") >= F.lit(min_timestamp)
    )
    activity = materialize(activity_within(candidate_activity, expanded_spans))
    commit.refresh(
        SESSIONS,
        _SESSION_KEY,
        stale_sessions.select(*_SESSION_KEY),
        sessionize(activity),
    )


def start_co_ratings(
    ratings: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append a row for each pair of movies a user rates within an hour, excluding late-arriving ratings."""
    return [
        stream_to_store(
            dated_ratings(ratings).filter(is_timely()),
            store,
            _append_co_ratings,
            trigger,
        )
    ]


def _append_co_ratings(commit: Commit, batch: DataFrame) -> None:
    events = slotted_events(batch)
    slot_keys = materialize(
        events.selectExpr(
            "user_id", "explode(array(slot - 1, slot, slot + 1)) AS slot"
        ).distinct()
    )
    # Events are stored in arrival order, so a lower bound on the time slot lets the scan skip old files.
    min_slot = slot_keys.agg(F.min("slot")).first()[0]
    prior_events = commit.read(EVENTS, matching=slot_keys, like=events).filter(
        F.col("slot") >= F.lit(min_slot)
    )
    commit.append(
        CO_RATINGS,
        co_ratings_within_window(
            commit.append(EVENTS, events, order=["user_id"]), prior_events
        ),
    )
