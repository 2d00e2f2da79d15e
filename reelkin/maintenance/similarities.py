"""Incremental updates that keep stored similarities equal to a full recompute as ratings are added and removed.

The sums behind cosine similarity are additive. Each update therefore pairs only the changed ratings with the
rest of their users' histories, appends the deltas to a log of pair sums, and rescores the affected
pairs. All updates to a store must use the same thresholds.

Most pairs are low-support (``thin``), with at most half the support threshold. Their sums stay in a compacted
table that updates do not scan: such a pair cannot pass the threshold until the log alone supplies the other half.
Only then is its compacted row copied into the log, which from then on holds its complete sums (flagged ``whole``),
as it does for all higher-support pairs. From the first bulk load on, the compacted sums are stored in compressed
blocks, at a few bytes per pair.

Non-finite ratings are counted rather than summed, since infinity cannot be subtracted back out. A pair is
excluded while any of its co-ratings is non-finite. The running sums are exact for whole- and half-star
ratings; other values are subject to ordinary floating-point error.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from reelkin.functions.scores import is_finite
from reelkin.maintenance.packed_sums import PairSumsCodec, prune_blocks
from reelkin.maintenance.upserts import (
    CURRENT_RATINGS,
    RATINGS,
    append_ratings,
    erase_ratings,
    merge_current_ratings,
)
from reelkin.operators.pairing import PAIR, direct_sums
from reelkin.operators.ratings import (
    RATING_FIELDS,
    USER_MOVIE,
    finite_ratings,
    valid_ratings,
)
from reelkin.operators.similarity import (
    rating_counts,
    self_pair_stats,
    similarities_from_sums,
)
from reelkin.operators.skew import aggregate_clustered
from reelkin.operators.tiling import ACTIVE, PASSIVE
from reelkin.scratch import materialize
from reelkin.session import prepare_workers
from reelkin.sources.lookup import KeyFilter
from reelkin.sources.store import Commit
from reelkin.thresholds import DEFAULT_THRESHOLDS, Thresholds

PAIR_SUMS = "pair_sums"
COMPACTED_SUMS = "settled_pair_sums"
PACKED_SUMS = "packed_pair_sums"
SIMILARITIES = "similarities"

# Every SETTLING_INTERVAL commits, compact the log if its deltas exceed SETTLING_SHARE of the compacted table.
SETTLING_INTERVAL = 31
SETTLING_SHARE = 0.25

# A delivery larger than both this and SETTLING_SHARE of the stored ratings is compacted immediately, with no lookups.
BULK_BYTES = 1 << 20

# Each pair sum is the sum over users of the product of these aggregates for movie_a and movie_b.
_SUM_FACTORS = {
    "co_ratings": ("copies", "copies"),
    "finite_co_ratings": ("finite", "finite"),
    "sum_xx": ("squares", "finite"),
    "sum_yy": ("finite", "squares"),
    "sum_xy": ("total", "total"),
}
_DELTA_TERMS = {
    name: lambda a, b, x=x, y=y: a[f"new_{x}"] * b[f"new_{y}"]
    - a[f"old_{x}"] * b[f"old_{y}"]
    for name, (x, y) in _SUM_FACTORS.items()
}
# Rating aggregates per user and movie. Non-finite ratings must already be set to null.
_RATING_AGGREGATES = {
    "copies": "count(*)",
    "finite": "count(rating)",
    "total": "sum(rating)",
    "squares": "sum(rating * rating)",
}
# Rating change types. _REMOVED and _ADDED also serve as the signs of the old and new sums.
_REMOVED, _KEPT, _ADDED = -1, 0, 1


class _PairDeltas(NamedTuple):
    """An update's deltas: old and new aggregates to pair (``tallies``) and any self-pair rows (``with_itself``)."""

    tallies: DataFrame
    with_itself: DataFrame | None = None

    @property
    def id_type(self) -> DataType:
        return self.tallies.schema["movie_id"].dataType

    def rows(self) -> DataFrame:
        rows = direct_sums(self.tallies, _DELTA_TERMS)
        return rows if self.with_itself is None else rows.unionByName(self.with_itself)

    def blocks(self, codec: PairSumsCodec) -> DataFrame:
        prepare_workers(self.tallies.sparkSession)
        blocks = direct_sums(self.tallies, _DELTA_TERMS, finish=codec.finish)
        return (
            blocks
            if self.with_itself is None
            else blocks.union(codec.packed(self.with_itself))
        )


def add_ratings(
    commit: Commit, delivered: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Append a delivery and update the similarities, counting every valid rating, including duplicates."""
    added = valid_ratings(delivered)
    existing = valid_ratings(
        commit.read(RATINGS, matching=_build_user_filter(added), like=delivered)
    )
    append_ratings(commit, delivered)
    _apply_deltas(
        commit,
        _compute_deltas({_KEPT: existing, _ADDED: added}),
        thresholds,
        _is_bulk_load(commit, RATINGS),
    )


def withdraw_ratings(
    commit: Commit, removals: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Delete ratings stored by :func:`add_ratings` that match ``removals``, and update the similarities."""
    removed = materialize(valid_ratings(erase_ratings(commit, removals)))
    remaining = valid_ratings(
        commit.read(RATINGS, matching=_build_user_filter(removed))
    )
    _apply_deltas(
        commit, _compute_deltas({_REMOVED: removed, _KEPT: remaining}), thresholds
    )


def replace_ratings(
    commit: Commit, delivered: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Upsert a delivery and update the similarities, counting only the latest rating per user and movie."""
    incoming = finite_ratings(delivered)
    before = commit.read(
        CURRENT_RATINGS, matching=_build_user_filter(incoming), like=incoming
    )
    after = merge_current_ratings(commit, delivered)
    joined = (
        before.selectExpr(*USER_MOVIE, "rating AS old")
        .join(after.selectExpr(*USER_MOVIE, "rating AS new"), USER_MOVIE, "full")
        .selectExpr(*USER_MOVIE, "old", "coalesce(new, old) AS new")
    )
    tier = F.expr(f"if(old <=> new, {PASSIVE}, {ACTIVE}) AS tier")
    aggregates = materialize(
        joined.select(
            *USER_MOVIE,
            tier,
            *_single_rating_aggregates("old"),
            *_single_rating_aggregates("new"),
        )
    )
    _apply_deltas(
        commit,
        _PairDeltas(aggregates),
        thresholds,
        _is_bulk_load(commit, CURRENT_RATINGS),
    )


def compact_sums(commit: Commit, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> None:
    """Move low-support pairs out of the log so that later updates read less data. Similarities are unchanged.

    This rewrites all sums. Updates run it automatically once the log is large enough to justify the cost.
    """
    _compact(commit, None, thresholds)


def _single_rating_aggregates(rating_col: str) -> list[Column]:
    """Build the ``_RATING_AGGREGATES`` columns for a single, possibly null, rating in ``rating_col``."""
    finite = F.when(is_finite(f"{rating_col} * {rating_col}"), F.col(rating_col))
    total = F.coalesce(finite, F.lit(0.0))
    counts = [
        rating.isNotNull().cast("bigint") for rating in (F.col(rating_col), finite)
    ]
    return [
        expr.alias(f"{rating_col}_{name}")
        for name, expr in zip(_RATING_AGGREGATES, [*counts, total, total * total])
    ]


def _build_user_filter(ratings: DataFrame) -> KeyFilter:
    """Build a filter for the users in ``ratings``. False positives have no changes, so they produce no pairs."""
    return KeyFilter.of(ratings.select("user_id"))


def _is_bulk_load(commit: Commit, table: str) -> bool:
    sizes = commit.folder_sizes(table)
    return (
        added_bytes := next(sizes)
    ) > BULK_BYTES and added_bytes > SETTLING_SHARE * sum(sizes)


def _apply_deltas(
    commit: Commit, deltas: _PairDeltas, thresholds: Thresholds, bulk: bool = False
) -> None:
    """Record the deltas and rescore the affected pairs."""
    if bulk or not commit.has(PAIR_SUMS):
        log = _compact(
            commit,
            deltas,
            thresholds,
            bulk and isinstance(deltas.id_type, IntegralType),
        )
        supported = log.filter(
            f"co_ratings > {thresholds.support_above} OR movie_a = movie_b"
        )
        commit.refresh(
            SIMILARITIES,
            PAIR,
            None,
            _similarities_from_totals(_aggregate_log(supported), thresholds),
        )
        return
    # The filter's few false positives are recomputed to their stored values, so no join is needed to remove them.
    pair_filter = KeyFilter.of(
        _append_to_log(commit, deltas.rows(), whole=False).select(*PAIR)
    )
    commit.refresh(
        SIMILARITIES,
        PAIR,
        pair_filter,
        _similarities_from_totals(
            _load_candidate_totals(commit, pair_filter, thresholds), thresholds
        ),
    )
    if commit.number % SETTLING_INTERVAL == 0:
        pending_deltas = commit.read(PAIR_SUMS).filter("whole IS NOT TRUE")
        compacted_count = commit.read(COMPACTED_SUMS, like=pending_deltas).count()
        if commit.has(PACKED_SUMS):
            compacted_count += (
                commit.read(PACKED_SUMS).agg(F.sum("pairs")).first()[0] or 0
            )
        if pending_deltas.count() > SETTLING_SHARE * compacted_count:
            compact_sums(commit, thresholds)


def _low_support_threshold(thresholds: Thresholds) -> int:
    return max(thresholds.support_above // 2, 0)


def _read_all_sums(commit: Commit, *deltas: DataFrame) -> DataFrame:
    """Return one row per pair, including low-support pairs, with any ``deltas`` applied."""
    log = commit.read(PAIR_SUMS)
    low_support = commit.read(COMPACTED_SUMS, like=log).join(
        log.filter("whole"), PAIR, "left_anti"
    )
    parts = (
        part.withColumn("whole", F.lit(False)) for part in (log, low_support, *deltas)
    )
    return _aggregate_log(reduce(DataFrame.unionByName, parts)).drop("whole")


def _compact(
    commit: Commit,
    deltas: _PairDeltas | None,
    thresholds: Thresholds,
    pack: bool = False,
) -> DataFrame:
    """Compact all sums with any ``deltas`` and return the new log, in which only self-pairs may have multiple rows."""
    if pack or commit.has(PACKED_SUMS):
        tracked_pairs = _compact_packed(commit, deltas, thresholds)
    else:
        delta_dfs = [deltas.rows()] if deltas else []
        sums = (
            _read_all_sums(commit, *delta_dfs)
            if commit.has(PAIR_SUMS)
            else delta_dfs[0]
        )
        compacted = commit.replace(COMPACTED_SUMS, sums, order=PAIR[:1])
        tracked_pairs = compacted.filter(
            f"co_ratings > {_low_support_threshold(thresholds)} OR movie_a = movie_b"
        )
    return commit.replace(
        PAIR_SUMS, tracked_pairs.withColumn("whole", F.lit(True)), order=PAIR[:1]
    )


def _compact_packed(
    commit: Commit, deltas: _PairDeltas | None, thresholds: Thresholds
) -> DataFrame:
    """Store all sums as compressed blocks and return the rows of the blocks not flagged ``thin``."""
    if commit.has(PAIR_SUMS):
        log = commit.read(PAIR_SUMS)
        codec = _build_codec(log.schema["movie_a"].dataType, thresholds)
        if commit.has(PACKED_SUMS):
            compacted = commit.read(PACKED_SUMS)
        else:
            compacted = materialize(codec.packed(commit.read(COMPACTED_SUMS, like=log)))
        delta_blocks = codec.packed(log.filter("whole IS NOT TRUE"))
        delta_blocks = (
            delta_blocks.union(deltas.blocks(codec)) if deltas else delta_blocks
        )
        blocks = codec.merged(
            compacted, codec.packed(log.filter("whole")), delta_blocks
        )
    else:
        codec = _build_codec(deltas.id_type, thresholds)
        blocks = deltas.blocks(codec)
    tracked_pairs = codec.unpacked(
        commit.replace(PACKED_SUMS, blocks).filter("NOT thin")
    )
    if commit.has(COMPACTED_SUMS):
        commit.replace(COMPACTED_SUMS, tracked_pairs.limit(0))
    return tracked_pairs


def _build_codec(id_type: DataType, thresholds: Thresholds) -> PairSumsCodec:
    schema = StructType()
    for name in (*PAIR, *_SUM_FACTORS):
        schema.add(
            name,
            (
                id_type
                if name in PAIR
                else "long" if name.endswith("co_ratings") else "double"
            ),
        )
    return PairSumsCodec(schema, _low_support_threshold(thresholds))


def _append_to_log(commit: Commit, sums: DataFrame, whole: bool) -> DataFrame:
    return commit.append(
        PAIR_SUMS,
        sums.withColumn("whole", F.lit(whole)),
        order=PAIR[:1],
        consolidate=_aggregate_log,
    )


def _load_candidate_totals(
    commit: Commit, pair_filter: KeyFilter, thresholds: Thresholds
) -> DataFrame:
    """Return totals for affected pairs that may have enough support, promoting compacted rows to the log as needed."""
    is_candidate = f"co_ratings + if(whole, 0, {_low_support_threshold(thresholds)}) > {thresholds.support_above}"
    totals = materialize(
        _aggregate_log(commit.read(PAIR_SUMS, matching=pair_filter)).filter(
            is_candidate
        )
    )
    promoted = totals.filter("NOT whole").select(*PAIR)
    if promoted.isEmpty():
        return totals
    promoted_filter = KeyFilter.of(promoted)
    if commit.has(PACKED_SUMS):
        blocks = prune_blocks(commit.read(PACKED_SUMS), promoted)
        compacted = (
            _build_codec(promoted.schema["movie_a"].dataType, thresholds)
            .unpacked(blocks)
            .filter(promoted_filter.condition)
        )
    else:
        compacted = commit.read(
            COMPACTED_SUMS, matching=promoted_filter, like=totals.drop("whole")
        )
    return _aggregate_log(
        totals.unionByName(
            _append_to_log(
                commit, promoted.join(compacted, PAIR, "left").fillna(0), whole=True
            )
        )
    )


def _similarities_from_totals(totals: DataFrame, thresholds: Thresholds) -> DataFrame:
    return similarities_from_sums(
        totals.filter("finite_co_ratings = co_ratings"), thresholds
    )


def _aggregate_log(log: DataFrame) -> DataFrame:
    """Sum any subset of the log by pair. All-zero totals are kept only if they override a compacted row."""
    sums = [
        *(f"sum({name}) AS {name}" for name in _SUM_FACTORS),
        "any(whole IS TRUE) AS whole",
    ]
    totals = log.groupBy(*PAIR).agg(*map(F.expr, sums))
    return totals.filter(
        " OR ".join(["whole", *(f"{name} <> 0" for name in _SUM_FACTORS)])
    )


def _compute_deltas(ratings_by_change: dict[int, DataFrame]) -> _PairDeltas:
    """Compute the pair-sum deltas from the affected users' ratings, keyed by change type."""
    rows = reduce(
        DataFrame.unionByName,
        (
            part.selectExpr(*RATING_FIELDS, f"{change} AS change")
            for change, part in ratings_by_change.items()
        ),
    )
    rows = rows.withColumn(
        "rating", F.when(is_finite("rating * rating"), F.col("rating"))
    )
    tier = F.expr(f"if(bool_and(change = {_KEPT}), {PASSIVE}, {ACTIVE}) AS tier")
    agg_exprs = (
        F.expr(
            f"coalesce({agg_sql} FILTER (WHERE change <> {excluded_change}), 0) AS {state}_{name}"
        )
        for state, excluded_change in (("old", _ADDED), ("new", _REMOVED))
        for name, agg_sql in _RATING_AGGREGATES.items()
    )
    aggregates = materialize(aggregate_clustered(rows, *USER_MOVIE, [tier, *agg_exprs]))
    duplicates = aggregates.filter(
        f"tier = {ACTIVE} AND greatest(old_copies, new_copies) > 1"
    )
    return _PairDeltas(
        aggregates,
        None if duplicates.isEmpty() else _compute_self_pair_deltas(rows, duplicates),
    )


def _compute_self_pair_deltas(rows: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the new self-pair sums and the negated old ones for movies that a user rated more than once."""
    count_deltas = duplicates.groupBy(
        F.expr("movie_id AS movie_a"), F.expr("movie_id AS movie_b")
    ).agg(
        F.expr(
            "sum(new_copies * (new_copies - 1) - old_copies * (old_copies - 1)) DIV 2 AS co_ratings"
        )
    )
    sign = f"explode(if(change = {_KEPT}, array({_REMOVED}, {_ADDED}), array(change))) AS sign"
    key = F.xxhash64(*USER_MOVIE).alias("key")
    candidates = rows.select("*", key).filter(
        KeyFilter.of(duplicates.select(key)).condition
    )
    signed_counts = rating_counts(
        candidates.filter("rating IS NOT NULL").selectExpr("*", sign), within=["sign"]
    )
    sum_deltas = self_pair_stats(
        signed_counts.join(duplicates, USER_MOVIE, "left_semi"), within=["sign"]
    ).selectExpr(
        *PAIR,
        "sign * co_ratings AS finite_co_ratings",
        *(f"sign * {name} AS {name}" for name in ("sum_xx", "sum_yy", "sum_xy")),
    )
    return count_deltas.unionByName(sum_deltas, allowMissingColumns=True).fillna(
        0, list(_SUM_FACTORS)
    )
