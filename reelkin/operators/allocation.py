"""Allocate candidate movies (offers) to users under capacity limits on both sides (greedy b-matching).

The result is equivalent to scanning all offers by descending strength and accepting each one whose user and movie
both have capacity left. Instead of a sequential scan, every user *requests* their best remaining offers up to their
limit, which resolves offers in parallel (after Manne and Halappanavar, IPDPS 2014). An oversubscribed movie sets
its *cutoff* at the last request within its capacity. Offers below a cutoff can never be accepted, so they are
pruned, and the rejected users request again.

The offers are materialized once. A pass shuffles only the requests for oversubscribed movies and the offers of
displaced users. Iteration stops when no request is rejected, so the number of passes is roughly the length of the
longest chain of users who displace one another.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelkin.functions.scores import round_to_decimals
from reelkin.operators.ratings import USER_MOVIE
from reelkin.operators.skew import SLICE_ROWS, with_row_number, top_k
from reelkin.scratch import (
    IterationState,
    materialize,
    new_scratch_path,
    scratch_scope,
    self_cleaning,
    write_table,
)
from reelkin.session import settings_applied
from reelkin.sources.lookup import KeyFilter

MOVIES_PER_USER = 3

_CANDIDATE_COLUMNS = [*USER_MOVIE, "strength"]

# Broadcast the cutoffs of this many highest-demand movies to prune offers without a shuffle. The first passes, in
# which a few movies cause most rejections, use only these. Later passes also join in any remaining cutoffs.
SHARED_BARS = 200_000
_APPROXIMATE_PASSES = 4

# Number of passes between checkpoints of the active requests.
_PASSES_PER_PLAN = 4

# Users are spread across all files, so evaluating many range predicates costs more than data skipping saves.
_MAX_RANGES = 8

# Offers compress so well that a task could not sort an input partition of the usual size in memory.
_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


@self_cleaning
def allocate(
    offers: DataFrame,
    capacities: DataFrame,
    per_user: int = MOVIES_PER_USER,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return the accepted offers, with a 1-based ``slot`` that ranks them per user.

    ``offers`` has one ``strength`` per user and movie. Strengths are compared at six decimals, with ties broken by
    lower user id, then lower movie id. A movie is allocated to at most ``capacity`` users, or none if that is missing.
    """
    with settings_applied(offers.sparkSession, _SCAN_SETTINGS):
        accepted = _resolve_requests(
            materialize(offers, *_CANDIDATE_COLUMNS).dropna(subset=USER_MOVIE),
            capacities,
            per_user,
            slice_rows,
        )
    return top_k(accepted, ["user_id"], _priority_order(), per_user).selectExpr(
        "user_id", "rank AS slot", "movie_id", "strength"
    )


def _resolve_requests(
    offers: DataFrame, capacities: DataFrame, per_user: int, slice_rows: int
) -> DataFrame:
    """Iterate until no movie is oversubscribed, and return the remaining requests."""

    def select_top_offers(candidates: DataFrame) -> DataFrame:
        return materialize(
            top_k(candidates, ["user_id"], _priority_order(), per_user),
            *_CANDIDATE_COLUMNS,
        )

    movie_limits = materialize(
        capacities.filter("capacity > 0").selectExpr(
            "movie_id", "ceil(capacity) AS room"
        )
    )
    requests = select_top_offers(offers)
    cutoffs = None
    requests_state = IterationState()
    cutoffs_state = IterationState()
    for pass_number in count(1):
        ranked = _rank_oversubscribed_requests(requests, movie_limits, slice_rows)
        if ranked is None:
            return requests
        cutoffs = cutoffs_state.advance(_raise_cutoffs(cutoffs, ranked))
        is_displaced = _build_key_filter(
            ranked.filter("position > room").select("user_id").distinct(), "user_id"
        )
        broadcast_cutoffs = F.broadcast(
            cutoffs.orderBy(F.desc("demand"), "movie_id").limit(SHARED_BARS)
        )
        eligible_offers = _filter_by_cutoffs(
            _filter_by_key(offers, "user_id", is_displaced), broadcast_cutoffs
        )
        if pass_number > _APPROXIMATE_PASSES and cutoffs.count() > SHARED_BARS:
            eligible_offers = _filter_by_cutoffs(eligible_offers, cutoffs)
        new_requests = select_top_offers(eligible_offers)
        requests = _filter_by_key(requests, "user_id", ~is_displaced).union(
            new_requests
        )
        if pass_number % _PASSES_PER_PLAN == 0:
            requests = requests_state.advance(requests)


def _priority_order() -> list[Column | str]:
    return [round_to_decimals("strength", 6).desc(), *USER_MOVIE]


def _rank_oversubscribed_requests(
    requests: DataFrame, movie_limits: DataFrame, slice_rows: int
) -> DataFrame | None:
    """Rank requests per oversubscribed movie, keeping ``position >= room``. Return None if no movie is oversubscribed."""
    path = new_scratch_path(requests.sparkSession, "table")
    with scratch_scope(requests.sparkSession):
        demand = requests.groupBy("movie_id").agg(F.expr("count(*) AS demand"))
        demand = demand.join(movie_limits, "movie_id", "left").fillna({"room": 0})
        oversubscribed = materialize(demand.filter("demand > room"))
        if oversubscribed.isEmpty():
            return None
        competing = materialize(
            _filter_by_key(
                requests, "movie_id", _build_key_filter(oversubscribed, "movie_id")
            ).join(oversubscribed, "movie_id")
        )
        ranked = with_row_number(
            competing, ["movie_id"], _priority_order(), slice_rows=slice_rows
        )
        return write_table(ranked.filter("position >= room"), path)


def _raise_cutoffs(cutoffs: DataFrame | None, ranked: DataFrame) -> DataFrame:
    """Merge in this pass's cutoffs, keeping each movie's highest cutoff and maximum ``demand`` so far."""
    new_cutoffs = ranked.filter("position = greatest(room, 1)").drop("position")
    if cutoffs is None:
        return new_cutoffs
    combined = cutoffs.unionByName(new_cutoffs).withColumn(
        "demand", F.expr("max(demand) OVER (PARTITION BY movie_id)")
    )
    return top_k(combined, ["movie_id"], _priority_order(), 1).drop("rank")


def _filter_by_cutoffs(offers: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Drop offers that rank below their movie's cutoff. A cutoff with zero capacity drops all offers for that movie."""
    rounded_strength = round_to_decimals("strength", 6)
    cutoffs = cutoffs.select(
        "movie_id",
        "room",
        rounded_strength.alias("bar_level"),
        F.col("user_id").alias("bar_user"),
    )
    # The user ids are swapped between the structs because the lower id wins a tie.
    offer_key = F.struct(
        rounded_strength.alias("level"), F.col("bar_user").alias("rival")
    )
    cutoff_key = F.struct(
        F.col("bar_level").alias("level"), F.col("user_id").alias("rival")
    )
    meets_cutoff = F.isnull("room") | (F.col("room") > 0) & (offer_key >= cutoff_key)
    return (
        offers.join(cutoffs, "movie_id", "left")
        .filter(meets_cutoff)
        .select(*_CANDIDATE_COLUMNS)
    )


def _build_key_filter(rows: DataFrame, column: str) -> Column:
    """Build a :func:`_filter_by_key` predicate matching the keys in ``rows``. Its few false positives are harmless."""
    return KeyFilter.of(rows.select(_key_column(rows, column)), _MAX_RANGES).condition


def _filter_by_key(offers: DataFrame, column: str, condition: Column) -> DataFrame:
    return (
        offers.select("*", _key_column(offers, column))
        .filter(condition)
        .select(*_CANDIDATE_COLUMNS)
    )


def _key_column(rows: DataFrame, column: str) -> Column:
    is_integral = isinstance(rows.schema[column].dataType, IntegralType)
    return (F.col(column) if is_integral else F.xxhash64(column)).alias("key")
