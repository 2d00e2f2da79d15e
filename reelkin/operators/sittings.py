"""Sessionization and time-windowed pairing of each user's ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.times import time_slot
from reelkin.operators.ratings import RATING_FIELDS, USER_MOVIE
from reelkin.operators.skew import prepare_for_skew_join, replicate_rows
from reelkin.operators.tiling import ACTIVE, PASSIVE, tiled_pairs
from reelkin.scratch import materialize

SESSION_GAP_SECONDS = 30 * 60
CO_RATING_SECONDS = 60 * 60

USER_SLOT = ["user_id", "slot"]


def aggregate_slot_activity(
    dated: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate ratings per user, movie and time slot. A slot is as long as the gap, so it never spans two sessions."""
    return dated.groupBy(
        *USER_MOVIE, time_slot("rated_at", gap_seconds).alias("slot")
    ).agg(
        F.expr("min(rated_at) AS first_at"),
        F.expr("max(rated_at) AS last_at"),
        F.expr("count(*) AS copies"),
    )


def sessionize(
    activity: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per user session, starting a new session after more than ``gap_seconds`` of inactivity.

    The window runs over one row per slot, so its size is bounded by the time range, not the user's rating count.
    """
    user_window = "OVER (PARTITION BY user_id ORDER BY slot)"
    continues_session = (
        f"first_at <= lag(last_at) {user_window} + INTERVAL {gap_seconds} SECONDS"
    )
    slots = (
        activity.groupBy(*USER_SLOT)
        .agg(F.expr("min(first_at) AS first_at"), F.expr("max(last_at) AS last_at"))
        .selectExpr(*USER_SLOT, f"if({continues_session}, NULL, first_at) AS opens_at")
        .selectExpr(*USER_SLOT, f"max(opens_at) {user_window} AS started_at")
    )
    return (
        activity.join(prepare_for_skew_join(slots), USER_SLOT)
        .groupBy("user_id", "started_at")
        .agg(
            F.expr("max(last_at) AS ended_at"),
            F.expr("sum(copies) AS rating_count"),
            F.expr("count(DISTINCT movie_id) AS movie_count"),
        )
    )


def time_spans(activity: DataFrame) -> DataFrame:
    """Return each user's earliest ``first_at`` and latest ``last_at``."""
    return activity.groupBy("user_id").agg(
        F.expr("min(first_at) AS first_at"), F.expr("max(last_at) AS last_at")
    )


def find_adjacent_sessions(
    sessions: DataFrame, spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the existing ``sessions`` that a rating within the user's time span could extend or merge."""
    gap = f"INTERVAL {gap_seconds} SECONDS"
    is_adjacent = f"ended_at >= first_at - {gap} AND started_at <= last_at + {gap}"
    return sessions.join(spans, "user_id").filter(is_adjacent).select(*sessions.columns)


def activity_within(activity: DataFrame, spans: DataFrame) -> DataFrame:
    """Keep the activity rows whose ``first_at`` falls within the user's time span."""
    bounds = prepare_for_skew_join(spans.toDF("user_id", "span_start", "span_end"))
    return (
        activity.join(bounds, "user_id")
        .filter("first_at BETWEEN span_start AND span_end")
        .select(*activity.columns)
    )


def slotted_events(
    dated: DataFrame, window_seconds: int = CO_RATING_SECONDS
) -> DataFrame:
    """Deduplicate rating events, adding their time ``slot`` and number of ``copies``."""
    slot = time_slot("rated_at", window_seconds).alias("slot")
    return dated.groupBy(*RATING_FIELDS, "rated_at", slot).agg(
        F.expr("count(*) AS copies")
    )


def co_ratings_within_window(
    new_events: DataFrame,
    existing_events: DataFrame,
    window_seconds: int = CO_RATING_SECONDS,
) -> DataFrame:
    """Pair each user's ratings of different movies at most ``window_seconds`` apart, where at least one is new.

    Both inputs come from :func:`slotted_events`. Each event is replicated to its own slot and the next, and a
    pair is kept only in the slot of its later event, so comparisons never span more than two adjacent slots.
    """
    events = (
        new_events.withColumn("tier", F.lit(ACTIVE))
        .unionByName(existing_events.withColumn("tier", F.lit(PASSIVE)))
        .selectExpr("*", "explode(array(slot, slot + 1)) AS meeting_slot")
    )
    pairs = (
        tiled_pairs(materialize(events), ["user_id", "meeting_slot"], "movie_id")
        .filter("meeting_slot = greatest(a.slot, b.slot)")
        .filter(f"abs(a.rated_at - b.rated_at) <= INTERVAL {window_seconds} SECONDS")
        .selectExpr(
            "user_id",
            "a.movie_id AS movie_a",
            "b.movie_id AS movie_b",
            "a.rating AS rating_a",
            "b.rating AS rating_b",
            "greatest(a.rated_at, b.rated_at) AS paired_at",
            "a.copies * b.copies AS copies",
        )
    )
    return replicate_rows(pairs, "copies").drop("copy_no")
