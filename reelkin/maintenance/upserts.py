"""Upsert deliveries into the stored ratings and catalog tables.

Each rule for merging two versions of a key is associative and commutative, so the final tables do
not depend on how rows are split across deliveries or on the order in which those arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.ratings import (
    LATEST_RATING,
    RATING_FIELDS,
    USER_MOVIE,
    finite_ratings,
    flag_erased,
    distinct_users,
)
from reelkin.scratch import materialize
from reelkin.sources.lookup import KeyFilter
from reelkin.sources.store import Commit

RATINGS = "ratings"
CURRENT_RATINGS = "current_ratings"
CATALOG = "catalog"
MERGED_ENTRIES = "merged_entries"
CATALOG_QUARANTINE = "catalog_quarantine"


def merge_current_ratings(commit: Commit, delivered: DataFrame) -> DataFrame:
    """Upsert the latest rating per user and movie, preserving the earliest load date.

    Returns the merged rows for the keys in the delivery.
    """
    incoming = finite_ratings(delivered).selectExpr(
        *RATING_FIELDS, "rated_at", "loaded_on AS first_loaded_on"
    )
    existing = commit.read(
        CURRENT_RATINGS,
        matching=KeyFilter.of(incoming.select(*USER_MOVIE)),
        like=incoming,
    )
    upserts = (
        incoming.selectExpr("*", "true AS arrived")
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(*USER_MOVIE)
        .agg(
            F.expr(f"{LATEST_RATING} AS latest"),
            F.expr("min(first_loaded_on) AS first_loaded_on"),
            F.expr("any(arrived) AS touched"),
        )
        .filter("touched")
        .selectExpr(*USER_MOVIE, "latest.rating", "latest.rated_at", "first_loaded_on")
    )
    return commit.merge(CURRENT_RATINGS, USER_MOVIE, upserts)


def merge_catalog(commit: Commit, entries: DataFrame) -> None:
    """Upsert each movie's latest entry as a full row, with its entry count. Quarantine entries with no ``movie_id``.

    Each ``entry_no`` is counted once, even if it appears in multiple deliveries.
    """
    entry_numbers = entries.select("entry_no")
    already_merged = commit.read(
        MERGED_ENTRIES, matching=entry_numbers, like=entry_numbers
    )
    entries = materialize(
        entries.join(already_merged, "entry_no", "left_anti").distinct()
    )
    commit.append(MERGED_ENTRIES, entries.select("entry_no"), order=["entry_no"])
    commit.append(CATALOG_QUARANTINE, entries.filter("movie_id IS NULL"))
    incoming = entries.filter("movie_id IS NOT NULL").selectExpr(
        "movie_id",
        "entry_no",
        "title",
        "genres",
        "1L AS entry_count",
        "loaded_on AS first_loaded_on",
    )
    existing = commit.read(
        CATALOG, matching=incoming.select("movie_id").distinct(), like=incoming
    )
    upserts = (
        incoming.unionByName(existing)
        .groupBy("movie_id")
        .agg(
            F.expr("max_by(struct(entry_no, title, genres), entry_no) AS last_entry"),
            F.expr("sum(entry_count) AS entry_count"),
            F.expr("min(first_loaded_on) AS first_loaded_on"),
        )
        .selectExpr("movie_id", "last_entry.*", "entry_count", "first_loaded_on")
    )
    commit.merge(CATALOG, ["movie_id"], upserts)


def append_ratings(commit: Commit, delivered: DataFrame) -> DataFrame:
    """Append all delivered rows, including invalid ones, to the ratings table and return them."""
    return commit.append(RATINGS, delivered, order=["user_id"])


def erase_ratings(commit: Commit, removals: DataFrame) -> DataFrame:
    """Delete the stored ratings that match ``removals`` and return the deleted rows.

    Uses copy-on-write rather than soft deletes, so a withdrawn rating is physically removed as soon
    as the superseded files are.
    """
    return commit.delete(
        RATINGS,
        distinct_users(removals),
        lambda ratings: flag_erased(ratings, removals),
    )
