"""Find near duplicates in hot LSH buckets: many texts that are similar but below the threshold, e.g. templated text.

All their shingles are common, so only their signatures distinguish them. Longer bands shrink the buckets, and tasks
compare the sketches within each bucket. A candidate pair is emitted only if its sketches match within tolerance.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.corpus import blockwise_udf, hint_shuffle_join
from reelkin.llm.minhash import MinHash, count_differing_coordinates
from reelkin.llm.near_links import (
    GROWTH_FACTOR,
    Matcher,
    meets_jaccard_threshold,
    with_components,
)
from reelkin.llm.occurrences import group_by_partition, partition_count
from reelkin.llm.text_arrays import BLOCK_BYTES, is_group_start, iter_pair_batches
from reelkin.operators.skew import prepare_for_skew_join
from reelkin.scratch import IterationState, materialize

# Approximate cost of adding a document to one more bucket, measured in pairwise sketch comparisons.
ENTRY_COST = 40

_MAX_BAND_LENGTH = 28
_BLOCK_MEMBERS = 512
_MEMBERS_PER_PARTITION = 100_000
_TILE_FIELDS = ["tile", "sought", "seeks", "doc_id", "component_id", "size"]


def link_hot_buckets(
    members: DataFrame, components: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return ``components`` updated with all matches within the buckets of ``members`` (``bucket``, ``doc_id``).

    Documents outside a bucket's largest component probe it for matches. Each pass uses only a sample of them as long
    as sampling is effective, so a large duplicate group merges into one component before most of its members probe.
    """
    state = IterationState()
    checked = members.sparkSession.createDataFrame([], "ends array<bigint>")
    members = state.advance(_unresolved_buckets(members, components))
    if banding := _cheapest_banding(members, matcher):
        buckets = blockwise_udf(
            banding.banded, "array<bigint>", BLOCK_BYTES // banding.bands + 1
        )("text")
        rebucketed = matcher.docs.join(members, "doc_id", "left_semi").select(
            "doc_id", F.explode(buckets).alias("bucket")
        )
        members = state.advance(_unresolved_buckets(rebucketed, components))
    num_probes, prev_unresolved = GROWTH_FACTOR, None
    while True:
        max_unresolved, num_unresolved = members.selectExpr(
            "max(outsiders)", "count_if(outside)"
        ).first()
        if not num_unresolved:
            return components
        if prev_unresolved and 2 * num_unresolved > prev_unresolved:
            num_probes = max_unresolved
        pairs = _plausible_in_buckets(members, matcher, num_probes).withColumn(
            "ends", F.expr("sort_array(array(a, b))")
        )
        pairs = materialize(pairs.join(checked, "ends", "left_anti"))
        components = matcher.merged(components, pairs.drop("ends"))
        if max_unresolved <= num_probes:
            return components
        members = state.advance(_unresolved_buckets(members, components))
        checked = checked.union(pairs.select("ends"))
        num_probes = num_probes * GROWTH_FACTOR
        prev_unresolved = num_unresolved


def _unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Keep buckets spanning multiple components, adding ``members`` and ``outsiders`` counts and an ``outside`` flag."""
    members = materialize(
        with_components(members.select("bucket", "doc_id"), components)
    )
    counts = members.groupBy("bucket", "component_id").count()
    bucket_stats = counts.groupBy("bucket").agg(
        F.expr("max_by(component_id, struct(count, component_id)) AS largest"),
        F.expr("sum(count) AS members"),
        F.expr("sum(count) - max(count) AS outsiders"),
    )
    unresolved_df = members.join(
        prepare_for_skew_join(bucket_stats.filter("outsiders > 0")), "bucket"
    )
    return unresolved_df.selectExpr(
        "* EXCEPT (largest)", "component_id <> largest AS outside"
    )


def _cheapest_banding(members: DataFrame, matcher: Matcher) -> MinHash | None:
    """Return the lowest-cost banding for the hot buckets, or None if rebanding would cost more than it saves.

    A band k times as long raises the pair collision rate to about the k-th power, and extra bands restore recall.
    At the optimal length, work on n texts of similarity s grows as n^(1 + log(threshold) / log(s)) instead of n^2.
    """
    minhash = matcher.minhash
    num_docs, num_pairs = members.selectExpr(
        "count(DISTINCT doc_id)", "sum(outsiders / 2)"
    ).first()
    if not num_docs:
        return None
    total_pairs = num_docs**2 / 2
    collision_rate = min(num_pairs / minhash.bands / total_pairs, 1)

    def estimate_cost(banding: MinHash) -> float:
        return banding.bands * (
            ENTRY_COST * num_docs
            + total_pairs * collision_rate ** (banding.rows / minhash.rows)
        )

    best = min(
        (
            minhash.sharpened(rows, float(matcher.similarity))
            for rows in range(1, _MAX_BAND_LENGTH + 1)
        ),
        key=estimate_cost,
    )
    return best if estimate_cost(best) < num_pairs else None


def _plausible_in_buckets(
    members: DataFrame, matcher: Matcher, num_probes: int
) -> DataFrame:
    """Return cross-component candidate pairs for about ``num_probes`` unresolved documents per bucket.

    Probe documents and bucket members are hashed into blocks of bounded size, and each pair of blocks forms a tile.
    """
    threshold = matcher.similarity
    tolerance = matcher.tolerance
    members = members.selectExpr(
        "*",
        f"outside AND pmod(xxhash64(doc_id), outsiders) < {num_probes} AS seeks",
        f"ceil(least(outsiders, {num_probes}) / {_BLOCK_MEMBERS}) AS seeker_blocks",
        f"ceil(members / {_BLOCK_MEMBERS}) AS member_blocks",
    )
    num_rows = members.selectExpr(
        "sum(seeker_blocks + if(seeks, member_blocks, 0))"
    ).first()[0]
    num_partitions = partition_count(
        members.sparkSession, num_rows, _MEMBERS_PER_PARTITION
    )
    block_expr = "pmod(hash(doc_id), if(sought, member_blocks, seeker_blocks))"
    tiled_df = (
        members.join(hint_shuffle_join(matcher.docs.drop("text")), "doc_id")
        .selectExpr(
            "*", "explode(if(seeks, array(false, true), array(true))) AS sought"
        )
        .selectExpr(
            "*",
            "explode(sequence(0L, if(sought, seeker_blocks, member_blocks) - 1)) AS other",
        )
        .withColumn(
            "tile",
            F.expr(
                f"xxhash64(bucket, if(sought, other, {block_expr}), if(sought, {block_expr}, other))"
            ),
        )
        .selectExpr(
            f"int(pmod(tile, {num_partitions})) AS part", "sketch", *_TILE_FIELDS
        )
    )

    def filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _filter_candidate_pairs(
            pa.Table.from_batches(batches), threshold, tolerance
        )

    return (
        group_by_partition(tiled_df, num_partitions)
        .applyInArrow(filter_pairs, "a bigint, b bigint")
        .distinct()
    )


def _filter_candidate_pairs(
    part: pa.Table, threshold: Fraction, tolerance: int
) -> Iterator[pa.RecordBatch]:
    part = part.sort_by([("tile", "ascending"), ("sought", "ascending")])
    tiles, is_target, is_probe, ids, components, sizes = (
        part[name].to_numpy() for name in _TILE_FIELDS
    )
    side_keys = 2 * np.cumsum(is_group_start(tiles)) + is_target
    sketches = part["sketch"].combine_chunks()
    starts, ends = (
        np.searchsorted(side_keys, side_keys | 1, side) for side in ("left", "right")
    )
    for probe, target in iter_pair_batches(
        starts, np.where(is_target, 0, ends - starts)
    ):
        is_candidate = (components[probe] != components[target]) & ~(
            is_probe[target] & (ids[target] < ids[probe])
        )
        is_candidate &= meets_jaccard_threshold(
            threshold,
            np.minimum(sizes[probe], sizes[target]),
            sizes[probe] + sizes[target],
        )
        probe = probe[is_candidate]
        target = target[is_candidate]
        is_match = (
            count_differing_coordinates(sketches.take(probe), sketches.take(target))
            <= tolerance
        )
        yield pa.record_batch({"a": ids[target[is_match]], "b": ids[probe[is_match]]})
