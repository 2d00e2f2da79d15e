"""Mix sources to target weights by sampling whole documents, using only built-in Spark functions.

Every document in a source has the same expected number of copies, which is rarely an integer. Pivotal sampling
(Deville and Tillé, Biometrika 1998) rounds documents in pairs: fractional mass, measured in words, moves from one to
the other with probabilities that preserve both expectations, until one reaches zero or a full copy. The other
carries over to the next pair. This runs as a tree aggregation, so any source can be spread over many tasks, and its
sampled word count differs from its target by at most half of one document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.corpus import WORD_PATTERN, deduplicate_by_key, hint_shuffle_join
from reelkin.operators.skew import with_global_row_number
from reelkin.scratch import materialize, self_cleaning

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weigher = Callable[[DataFrame], DataFrame]

FAN_IN = 128


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weigher:
    """Assign weights by source name. The key ``None`` matches documents with a null source."""
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default_weight)))
    )


def cycled_weights(weights: Sequence[float]) -> Weigher:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("position") - 1) % len(weights)
        ]
        return with_global_row_number(sources, [F.asc_nulls_last("source")]).withColumn(
            "weight", weight
        )

    return assign_weights


@self_cleaning
def plan_mix(
    docs: DataFrame,
    weigh: Weigher,
    volume: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return ``size`` in words, the source's ``source_size`` and ``target``, and ``copies`` to sample per ``doc_id``.

    A budget of ``volume`` times the total word count is split across sources by weight. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed to the other sources. All randomness
    comes from id hashes, so the result is deterministic.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never sampled; long
    texts are not truncated. Ties on size are ordered by id. Null and duplicate ids are handled by
    :func:`deduplicate_by_key`. Other columns are ignored, and empty input produces an empty result.
    """
    if fan_in < 2:
        raise ValueError("a node of the tree needs at least two children")
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    doc_sizes = materialize(
        deduplicate_by_key(docs).select(
            F.col("doc_id").cast("bigint"), "source", word_count.alias("size")
        )
    )
    source_totals = doc_sizes.groupBy("source").agg(
        F.expr("sum(size) AS source_size"), F.expr("count(*) AS documents")
    )
    sources = materialize(
        _with_targets(
            materialize(weigh(materialize(source_totals))), volume, max_copies
        )
    )
    doc_rates = (
        doc_sizes.join(
            sources.withColumnRenamed("source", "named"), F.expr("source <=> named")
        )
        .withColumn(
            "rate",
            F.expr(f"if(size > 0, least(target / source_size, {max_copies}), 0)"),
        )
        .withColumn("mass", F.expr("(rate - floor(rate)) * size"))
    )
    max_source_docs = sources.agg(F.max("documents")).first()[0] or 0
    rounded_up = _select_docs_to_round_up(
        doc_rates.filter("mass > 0"), max_source_docs, seed, fan_in
    ).withColumn("extra", F.lit(1))
    plan = doc_rates.join(hint_shuffle_join(rounded_up), "doc_id", "left")
    copies_expr = "int(floor(rate) + coalesce(extra, 0)) AS copies"
    return plan.selectExpr("doc_id", "size", "source_size", "target", copies_expr)


def mix_sources(docs: DataFrame, weigh: Weigher, **options) -> DataFrame:
    """Return each document unchanged, repeated as many times as :func:`plan_mix` specifies."""
    sampled_ids = plan_mix(docs, weigh, **options).select(
        F.explode(F.array_repeat("doc_id", "copies")).alias("doc_id")
    )
    return deduplicate_by_key(docs).join(hint_shuffle_join(sampled_ids), "doc_id")


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Compute each source's ``target`` by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the budget left by the capped ones.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_count, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * volume
            - F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)) * max_copies,
            F.sum(F.when(~is_capped, weight.cast("decimal(30, 15)"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            target = F.least(weight * words_per_weight, cap).alias("target")
            return sources.select("source", "source_size", "documents", target)
        words_per_weight = max(
            words_per_weight, remaining_words / float(uncapped_weight)
        )
        prev_capped_count = capped_count


def _select_docs_to_round_up(
    doc_rates: DataFrame, max_source_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the ``doc_id`` of each document whose fractional ``mass`` is rounded up to a full copy.

    In each source's aggregation tree, a leaf processes about ``fan_in`` documents, and an internal node processes
    the remaining candidates of that many children.
    """
    candidate = F.struct(
        (-F.col("size")).alias("order"), "doc_id", "size", "mass"
    ).alias("fighter")
    leaf_id = F.pmod(
        F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("documents") / fan_in)
    ).alias("node")
    candidates = doc_rates.select("source", leaf_id, candidate)
    selected_dfs = []
    while not selected_dfs or fan_in ** len(selected_dfs) < max_source_docs:
        outcome = _pivotal_sample(
            F.sort_array(F.collect_list("fighter")), seed, level=len(selected_dfs)
        ).alias("outcome")
        nodes = materialize(candidates.groupBy("source", "node").agg(outcome))
        selected_dfs.append(nodes.select(F.explode("outcome.full").alias("doc_id")))
        candidates = nodes.selectExpr(
            "source", f"node DIV {fan_in} AS node", "outcome.fighter"
        )
    selected_dfs.append(
        candidates.filter("2 * fighter.mass >= fighter.size").select("fighter.doc_id")
    )
    return reduce(DataFrame.union, selected_dfs)


def _pivotal_sample(candidates: Column, seed: int, level: int) -> Column:
    """Run sequential pivotal sampling over an array of candidates.

    Returns a struct of the ids that were rounded up (``full``) and the remaining candidate (``fighter``).
    """

    def pivot_step(acc: Column, incoming: Column) -> Column:
        current = acc["fighter"]
        total_mass = current["mass"] + incoming["mass"]
        # The current candidate gets its maximum or minimum feasible mass, with probabilities that preserve its mean.
        max_mass = F.least(total_mass, current["size"])
        min_mass = F.greatest(total_mass - incoming["size"], F.lit(0.0))
        uniform_draw = (
            F.xxhash64(current["doc_id"], incoming["doc_id"], F.lit(seed), F.lit(level))
            / 2.0**64
            + 0.5
        )

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            recipient_rounded_up = F.struct(
                F.array_append(acc["full"], recipient["doc_id"]).alias("full"),
                donor.withField("mass", total_mass - recipient["size"]).alias(
                    "fighter"
                ),
            )
            donor_rounded_down = F.struct(
                acc["full"].alias("full"),
                recipient.withField("mass", total_mass).alias("fighter"),
            )
            return F.when(
                total_mass >= recipient["size"], recipient_rounded_up
            ).otherwise(donor_rounded_down)

        current_is_recipient = (
            uniform_draw * (max_mass - min_mass) < current["mass"] - min_mass
        )
        return F.when(current_is_recipient, transfer_mass(current, incoming)).otherwise(
            transfer_mass(incoming, current)
        )

    initial_state = F.struct(
        F.array().cast("array<bigint>").alias("full"), candidates[0].alias("fighter")
    )
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, pivot_step
    )
