"""Aggregate co-ratings per movie pair, the step shared by all similarity measures.

A history of n movies has n(n-1)/2 co-ratings, so a few very long histories cause most of the work,
nearly all of it for pairs that never reach the support threshold. Given a threshold, that work is
avoided without changing the result (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006):

1. Rank each movie's long-history raters in the same global order, longest first, and store the top few
   in a small map. A prefix of them, shorter than the threshold, is *deferred*.
2. Generate and sum co-ratings, skipping those that have a deferred side and can be recovered from
   the two maps. Because the order is global, a pair misses no more co-ratings than one movie
   defers, so every pair that can pass the threshold is still generated.
3. For candidate pairs that can still pass the threshold, add the skipped co-ratings from the two maps.

A user who has rated the whole catalog ranks first for every movie and so is never expanded. A user whose
ratings were all delivered twice counts as four raters, since they add four co-ratings to a pair.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.terms import Condition, Term, as_column, least, once, product
from reelkin.operators.ratings import USER_MOVIE, rater_counts
from reelkin.operators.skew import prepare_for_skew_join, top_k
from reelkin.operators.stripes import Finalizer, aggregate_pairs
from reelkin.operators.tiling import (
    ACTIVE,
    BLOCK,
    GUARDED,
    PASSIVE,
    TIER_JOIN_CONDITION,
    GroupedEntries,
)
from reelkin.scratch import materialize

PAIR = ["movie_a", "movie_b"]

# Maximum size of a movie's rater map. Any further raters are paired without prefix filtering.
MAPPED_RATERS = 32


def pair_sums(
    entries: DataFrame,
    terms: Mapping[str, Term],
    support_above: int = 0,
    within: Sequence[str] = (),
    block: int | None = None,
) -> DataFrame:
    """Return ``co_ratings`` and the sums of ``terms`` for movie pairs with more than ``support_above`` co-ratings.

    ``entries`` has one row per ``user_id`` and ``movie_id``; an optional ``copies`` column gives the
    number of ratings a row represents. It is read several times, so pass a stored or materialized DataFrame.
    ``terms`` maps each output column to a function of one user's entries ``a`` and ``b``, for
    ``movie_a`` (the lower id) and ``movie_b``. Each ``within`` group is processed independently.
    Histories of more than ``block`` movies count as long; by default, those too expensive to expand do.
    """
    within = list(within)
    terms = {
        "co_ratings": (
            product("copies", "copies") if "copies" in entries.columns else once
        ),
        **terms,
    }
    # Deferring less than the threshold allows keeps the many pairs that co-occur by chance out of step 3.
    max_deferred = min(support_above * 4 // 5, MAPPED_RATERS)

    avg_copies_aggs = (
        [F.expr("round(avg(copies)) AS usual")] if "copies" in entries.columns else []
    )
    histories = GroupedEntries.by_size(
        entries, [*within, "user_id"], block, avg_copies_aggs
    )
    if max_deferred == 0 or histories.large is None:
        support_filter = (
            (lambda sums: sums["co_ratings"] > support_above) if support_above else None
        )
        return _aggregate_pairs(histories, terms, within, support_filter)

    tiered = materialize(_assign_tiers(histories.large, within, max_deferred))
    rater_maps = materialize(_build_rater_maps(tiered, within))
    # Attach each movie's bound on deferred co-ratings, so the task that sums a pair can also prune it.
    deferred_bounds = rater_maps.selectExpr(
        *within, "movie_id", f"int(least(hidden, {max_deferred})) AS hides"
    )
    histories_with_bounds = histories.with_large(tiered).each(
        lambda df: df.join(deferred_bounds, [*within, "movie_id"], "left").fillna(
            {"hides": 0}
        )
    )
    candidates = _aggregate_pairs(
        histories_with_bounds.each(materialize),
        {**terms, "met": once, "missing": lambda a, b: least(a["hides"], b["hides"])},
        within,
        lambda sums: sums["co_ratings"] + sums["missing"] / sums["met"] > support_above,
    )
    return _add_deferred_sums(candidates, rater_maps, terms, within).filter(
        f"co_ratings > {support_above}"
    )


def pairs_above_dot_product(
    entries: DataFrame, threshold: float, block: int = BLOCK
) -> DataFrame:
    """Return pairs whose ``product``, the dot product of ``weight`` over common raters, is at least ``threshold``.

    Each movie's long-history raters are deferred while the sum of their squared weights stays within a budget
    below the threshold. By Cauchy-Schwarz, raters deferred for both movies contribute at most that budget.
    """
    terms = {"product": product("weight", "weight")}
    budget = 0.6 * threshold
    histories = GroupedEntries.by_size(entries, ["user_id"], block)
    if histories.large is None or budget <= 0:
        return _aggregate_pairs(histories, terms, []).filter(
            F.col("product") >= threshold
        )
    cumulative_cost = (
        "sum(weight * weight) OVER (PARTITION BY movie_id ORDER BY rank) AS hidden"
    )
    ranked = histories.large.join(
        top_raters_by_history_length(histories.large).selectExpr(
            *USER_MOVIE, cumulative_cost
        ),
        USER_MOVIE,
        "left",
    )
    tiered = materialize(
        ranked.withColumn(
            "tier", F.expr(f"if(hidden <= {budget}D, {PASSIVE}, {ACTIVE})")
        )
    )
    candidates = _aggregate_pairs(histories.with_large(tiered), terms, []).filter(
        F.col("product") >= threshold - 1.001 * budget
    )
    return _add_deferred_sums(
        candidates, prepare_for_skew_join(_build_rater_maps(tiered, [])), terms, []
    ).filter(F.col("product") >= threshold)


def direct_sums(
    entries: DataFrame,
    terms: Mapping[str, Term],
    block: int | None = None,
    within: Sequence[str] = (),
    wanted: Condition | None = None,
    finish: Finalizer | None = None,
) -> DataFrame:
    """Sum ``terms`` per movie pair over each user's tier-compatible entry pairs, and filter the sums by ``wanted``."""
    return _aggregate_pairs(
        GroupedEntries.by_size(entries, [*within, "user_id"], block),
        terms,
        list(within),
        wanted,
        finish,
    )


def sums_for_pairs(
    entries: DataFrame, terms: Mapping[str, Term], pairs: DataFrame
) -> DataFrame:
    """Compute :func:`direct_sums` for stored, distinct ``pairs``. Other pairs are dropped without being shuffled."""
    histories = GroupedEntries.by_size(
        materialize(filter_to_paired_movies(entries, pairs)), ["user_id"], None
    )
    return _aggregate_pairs(
        histories,
        terms,
        [],
        among=pairs.selectExpr("movie_a AS member_a", "movie_b AS member_b"),
    )


def filter_to_paired_movies(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep the entries whose movie appears in ``pairs``, which should be a stored DataFrame."""
    movies = materialize(
        pairs.selectExpr("explode(array(movie_a, movie_b)) AS movie_id").distinct()
    )
    return entries.join(movies, "movie_id", "left_semi")


def entries_for_pairs(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per pair, user and combination of that user's entries ``a`` and ``b`` for the two movies.

    Each pair is joined to the raters of its less rated movie first, then to the other movie, so no history is
    expanded and a popular movie's raters are not replicated for each of its pairs. Pass stored ``entries``.
    """
    oriented = join_both_sides(
        pairs, prepare_for_skew_join(rater_counts(entries))
    ).selectExpr(
        *pairs.columns,
        "if(raters_a <= raters_b, movie_a, movie_b) AS walked_id",
        "if(raters_a <= raters_b, movie_b, movie_a) AS other_id",
    )
    # Structs duplicate the ids, so they are built only after the shuffles.
    renames = {
        side: {name: f"{side}_{name}" for name in entries.columns}
        | {"user_id": "user_id", "movie_id": f"{side}_id"}
        for side in ("walked", "other")
    }
    structs = {
        side: F.struct(*(F.col(new).alias(old) for old, new in renames[side].items()))
        for side in renames
    }
    return (
        materialize(oriented)
        .join(entries.withColumnsRenamed(renames["walked"]), "walked_id")
        .join(entries.withColumnsRenamed(renames["other"]), ["user_id", "other_id"])
        .withColumns(structs)
        .selectExpr(
            *pairs.columns,
            "if(walked_id = movie_a, walked, other) AS a",
            "if(walked_id = movie_a, other, walked) AS b",
        )
    )


def join_both_sides(
    pairs: DataFrame, per_movie: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Left join ``per_movie`` to both movies of each pair, suffixing its columns with ``_a`` and ``_b``."""
    value_cols = [
        name for name in per_movie.columns if name not in (*within, "movie_id")
    ]
    for side in "ab":
        renames = {
            "movie_id": f"movie_{side}",
            **{name: f"{name}_{side}" for name in value_cols},
        }
        pairs = pairs.join(
            per_movie.withColumnsRenamed(renames), [*within, f"movie_{side}"], "left"
        )
    return pairs


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as ``movie_id`` and ``neighbour_id``, in one pass over ``pairs``."""
    both_directions = (
        "stack(2, movie_a, movie_b, movie_b, movie_a) AS (movie_id, neighbour_id)"
    )
    return pairs.selectExpr(
        both_directions, *(name for name in pairs.columns if name not in PAIR)
    )


def top_raters_by_history_length(
    long_entries: DataFrame, n: int = MAPPED_RATERS, within: Sequence[str] = ()
) -> DataFrame:
    """Return each movie's top ``n`` entries by history length (``key_rows``), ranked in the same global order."""
    return top_k(
        long_entries, [*within, "movie_id"], [F.desc("key_rows"), "user_id"], n
    )


def _aggregate_pairs(
    histories: GroupedEntries,
    terms: Mapping[str, Term],
    within: list[str],
    wanted: Condition | None = None,
    finish: Finalizer | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    pairs = aggregate_pairs(histories, "movie_id", terms, within, wanted, finish, among)
    return pairs.withColumnsRenamed({"member_a": "movie_a", "member_b": "movie_b"})


def _assign_tiers(
    long_entries: DataFrame, within: list[str], max_deferred: int
) -> DataFrame:
    """Step 1: mark deferred entries ``PASSIVE`` and the other entries in a movie's rater map ``GUARDED``.

    ``hidden`` is an upper bound on the co-ratings that a mapped entry and those before it can add to one pair.
    """
    join_keys = [*within, "user_id", "movie_id"]
    eligible, cost = long_entries, "1"
    if "copies" in long_entries.columns:
        # Deferring an entry skips its copies times another mapped entry's, so only map entries up to the user's usual count.
        eligible = long_entries.filter("copies <= usual")
        cost = "copies * usual"
    cumulative_cost = f"sum({cost}) OVER (PARTITION BY {', '.join([*within, 'movie_id'])} ORDER BY key_rows DESC, user_id)"
    ranked = top_raters_by_history_length(eligible, within=within).selectExpr(
        *join_keys, f"{cumulative_cost} AS hidden"
    )
    tier = f"CASE WHEN hidden IS NULL THEN {ACTIVE} WHEN hidden <= {max_deferred} THEN {PASSIVE} ELSE {GUARDED} END"
    return long_entries.join(ranked, join_keys, "left").selectExpr(
        "* EXCEPT (tier, key_rows)", f"{tier} AS tier"
    )


def _build_rater_maps(tiered: DataFrame, within: list[str]) -> DataFrame:
    """Build each movie's ``raters`` map from user to passive or guarded entry, with its maximum ``hidden`` bound."""
    group_cols = [*within, "movie_id"]
    fields = ", ".join(
        name
        for name in tiered.columns
        if name not in (*group_cols, "user_id", "hidden")
    )
    rater_map = F.expr(
        f"map_from_entries(collect_list(struct(user_id, struct({fields})))) AS raters"
    )
    return (
        tiered.filter(f"tier <> {ACTIVE}")
        .groupBy(*group_cols)
        .agg(rater_map, F.expr("max(hidden) AS hidden"))
    )


def _add_deferred_sums(
    partial_sums: DataFrame,
    rater_maps: DataFrame,
    terms: Mapping[str, Term],
    within: list[str],
) -> DataFrame:
    """Step 3: add the co-ratings that the tier join condition excluded."""
    totals = (
        (
            F.first(name)
            + F.coalesce(
                F.sum(F.when(~F.expr(TIER_JOIN_CONDITION), as_column(term))), F.lit(0)
            )
        ).alias(name)
        for name, term in terms.items()
    )
    return (
        join_both_sides(partial_sums, rater_maps.drop("hidden"), within)
        .selectExpr(
            "*",
            "explode_outer(array_intersect(map_keys(raters_a), map_keys(raters_b))) AS user_id",
        )
        .selectExpr("*", "raters_a[user_id] AS a", "raters_b[user_id] AS b")
        .groupBy(*within, *PAIR)
        .agg(*totals)
    )
