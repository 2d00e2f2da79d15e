"""Streaming recommendations: suggest one movie to watch next for each incoming positive rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelkin.operators.neighbours import neighbour_lists
from reelkin.operators.ratings import (
    RATING_FIELDS,
    USER_MOVIE,
    current_ratings,
    finite_ratings,
    distinct_users,
)
from reelkin.operators.recommending import suggest_next_movie
from reelkin.operators.similarity import similar_pairs
from reelkin.sources.store import Commit, Store
from reelkin.streaming.running import AVAILABLE_NOW, Trigger, stream_to_store
from reelkin.thresholds import MIN_LIKED_RATING

SEEN = "seen"
NEIGHBOURS = "neighbours"
SUGGESTIONS = "suggestions"


def build_model(commit: Commit, ratings: DataFrame) -> None:
    """Store a snapshot of the current ratings and the neighbour lists computed from it."""
    snapshot = commit.replace(
        SEEN, current_ratings(ratings).select(*RATING_FIELDS), order=["user_id"]
    )
    commit.replace(NEIGHBOURS, neighbour_lists(similar_pairs(snapshot)))


def start_suggestions(
    ratings: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append a suggestion for every liked movie, using the model that is in the store when the stream starts."""
    neighbours = store.read(NEIGHBOURS)

    def append_suggestions(commit: Commit, batch: DataFrame) -> None:
        commit.append(
            SUGGESTIONS,
            suggest_next_movie(
                batch, neighbours, commit.read(SEEN, matching=distinct_users(batch))
            ),
        )

    liked = (
        finite_ratings(ratings)
        .filter(F.col("rating") >= MIN_LIKED_RATING)
        .select(*USER_MOVIE, "rated_at")
    )
    return [stream_to_store(liked, store, append_suggestions, trigger)]
