"""SimHash fingerprints (Charikar, STOC 2002) and near-duplicate search by Hamming distance.

For each of 64 bits, every term adds or subtracts its weight according to that bit of its hash, so similar texts
get fingerprints with a small Hamming distance. To find such pairs, the bits are split into blocks, most of which
match exactly between near duplicates. Each combination of matching blocks is the key of one hash table (Manku,
Jain and Das Sarma, WWW 2007). Oversized buckets are split recursively in the same way, on the bits that vary
within the bucket, so that only small buckets are searched.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.components import connected_components, label_components
from reelkin.llm.corpus import blockwise_udf, deduplicate_by_key, hint_shuffle_join
from reelkin.llm.occurrences import group_by_partition, partition_count
from reelkin.llm.shingles import shingle_counts
from reelkin.llm.text_arrays import iter_pair_batches
from reelkin.operators.skew import prepare_for_skew_join
from reelkin.scratch import materialize, self_cleaning

BITS = 64

# Word bigrams separate unrelated texts in the same language much better than unigrams do.
TERM_WORDS = 2

BUCKET_FINGERPRINTS = 256

_ENTRIES_PER_PARTITION = 20_000
_SUMMARY_SCHEMA = "a bigint, b bigint, others bigint"
_VOTES_OF_BYTE = (
    2.0
    * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    - 1
)


def fingerprint(text: Column | str, term_words: int = TERM_WORDS) -> Column:
    """Return the SimHash of the full, untruncated text as a ``bigint``. The result is independent of other rows.

    Terms are ASCII-lowercased n-grams of ``term_words`` words, and a shorter text is a single term. A term that occurs
    n times has weight 1 + floor(log2(n)). A bit whose weights sum to zero is 0, so null and blank texts hash to 0.
    """
    return blockwise_udf(partial(fingerprints, term_words=term_words), "bigint")(text)


def hamming_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    left, right = (
        F.col(column) if isinstance(column, str) else column for column in (left, right)
    )
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def with_fingerprints(docs: DataFrame, term_words: int = TERM_WORDS) -> DataFrame:
    """Add or overwrite the :func:`fingerprint` column computed from ``text``, preserving all rows and other columns."""
    return docs.withColumn("fingerprint", fingerprint("text", term_words))


def fingerprints(column: pa.Array, term_words: int = TERM_WORDS) -> pa.Array:
    """Compute fingerprints for a batch of texts. Weights are summed per byte value, then applied to its eight bits."""
    hashes, counts, bounds = shingle_counts(column, term_words)
    weights = np.frexp(counts)[1].astype(float)
    bin_offsets = 256 * np.repeat(np.arange(len(column)), np.diff(bounds))
    bit_sums = [
        np.bincount(bin_offsets + byte_values, weights, 256 * len(column)).reshape(
            -1, 256
        )
        @ _VOTES_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(np.hstack(bit_sums) > 0, bitorder="little").view(np.int64)
    )


@self_cleaning
def hamming_groups(
    docs: DataFrame,
    radius: int = 3,
    key_blocks: int = 3,
    bucket_fingerprints: int = BUCKET_FINGERPRINTS,
) -> DataFrame:
    """Cluster documents by ``fingerprint`` and return ``n_near`` and ``group_id`` for each ``doc_id``.

    ``n_near`` counts the other documents within Hamming distance ``radius``. ``group_id`` is the smallest id in the
    connected component, which also breaks ties. The search is exact. Each hash table is keyed by ``key_blocks`` of
    ``radius + key_blocks`` blocks: the defaults give 20 tables with 32-bit keys, enough for a few billion documents.
    Identical fingerprints are deduplicated before the search.

    Rows with a null fingerprint are dropped, and null and duplicate ids are handled by :func:`deduplicate_by_key`.
    Other columns are ignored regardless of their names, and empty input gives empty output.
    """
    docs = materialize(docs.selectExpr("bigint(doc_id)", "bigint(fingerprint)"))
    docs = deduplicate_by_key(docs.filter("fingerprint IS NOT NULL"))
    nodes = materialize(
        docs.groupBy("fingerprint").agg(
            F.expr("min(doc_id) AS id"), F.expr("count(*) AS copies")
        )
    )
    entries = _bucket_entries(
        nodes, masks := table_masks(radius, key_blocks), radius, bucket_fingerprints
    )
    n_partitions = partition_count(
        docs.sparkSession, entries.count(), _ENTRIES_PER_PARTITION
    )
    partitioned = group_by_partition(
        entries.withColumn("part", F.expr(f"int(pmod(bucket, {n_partitions}))")),
        n_partitions,
    )
    summary = materialize(
        partitioned.applyInArrow(
            lambda partition: _search_buckets(partition, masks, radius), _SUMMARY_SCHEMA
        )
    )
    neighbour_counts = summary.groupBy(F.col("a").alias("id")).agg(
        F.sum("others").alias("others")
    )
    groups = connected_components(summary.filter("a <> b").select("a", "b")).toDF(
        "id", "group_id"
    )
    nodes = materialize(
        nodes.join(hint_shuffle_join(neighbour_counts), "id", "left").join(
            hint_shuffle_join(groups), "id", "left"
        )
    )
    return docs.join(hint_shuffle_join(nodes), "fingerprint").selectExpr(
        "doc_id",
        "copies - 1 + coalesce(others, 0) AS n_near",
        "coalesce(group_id, id) AS group_id",
    )


def table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return each table's signed key bitmask. Grouping by the masked bits is equivalent to sorting on those blocks first."""
    if radius < 0 or key_blocks < 1 or radius + key_blocks > BITS:
        raise ValueError(
            f"{BITS} bits cannot be cut into {radius} blocks that may differ and {key_blocks} that agree"
        )
    block_bounds = [
        BITS * block // (radius + key_blocks)
        for block in range(radius + key_blocks + 1)
    ]
    masks = map(
        sum,
        combinations(
            [(1 << end) - (1 << start) for start, end in pairwise(block_bounds)],
            key_blocks,
        ),
    )
    return np.array(list(masks), np.uint64).view(np.int64).tolist()


def _bucket_entries(
    nodes: DataFrame, masks: list[int], radius: int, bucket_fingerprints: int
) -> DataFrame:
    """Assign each distinct fingerprint to a bucket in every ``table``, recursively splitting oversized buckets.

    A bucket's varying bits are assigned round-robin to ``radius + 1`` blocks, so any pair within the radius matches
    on at least one block. A pair is counted only in its first matching table and block, so each entry records the
    masks of the preceding blocks in ``passed``.
    """
    explode_masks_expr = (
        f"posexplode(array({', '.join(f'{mask}L' for mask in masks)})) AS (table, mask)"
    )
    entries = nodes.selectExpr(
        "*",
        explode_masks_expr,
        "CAST(array() AS array<bigint>) AS passed",
        "0L AS bucket",
    )
    varying_bits_expr = f"filter(transform(sequence(0, {BITS - 1}), at -> shiftleft(1L, at)), bit -> bit & varying <> 0)"
    block_mask_expr = f"aggregate(filter({varying_bits_expr}, (bit, nth) -> nth % {radius + 1} = block), 0L, (bits, bit) -> bits | bit)"
    should_split_expr = (
        f"size > {bucket_fingerprints} AND bit_count(varying) > {radius}"
    )
    blocks_expr = f"if({should_split_expr}, transform(sequence(0, {radius}), block -> {block_mask_expr}), NULL) AS blocks"
    bucket_aggs = F.expr("count(*) AS size"), F.expr(
        "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"
    )
    leaf_entries = []
    while not leaf_entries or not entries.isEmpty():
        entries = entries.withColumn(
            "bucket", F.expr("xxhash64(bucket, mask, fingerprint & mask)")
        ).drop("mask")
        candidate_buckets = (
            entries.groupBy("bucket")
            .agg(*bucket_aggs)
            .filter("size > 1")
            .selectExpr("bucket", blocks_expr)
        )
        entries = materialize(
            entries.join(
                hint_shuffle_join(prepare_for_skew_join(candidate_buckets)), "bucket"
            )
        )
        leaf_entries.append(entries.filter("blocks IS NULL").drop("blocks"))
        entries = entries.selectExpr("*", "posexplode(blocks) AS (block, mask)")
        entries = entries.withColumn(
            "passed", F.expr("passed || slice(blocks, 1, block)")
        ).drop("block", "blocks")
    return reduce(DataFrame.unionByName, leaf_entries)


def _search_buckets(partition: pa.Table, masks: list[int], radius: int) -> pa.Table:
    """Return the smallest connected id and neighbour count per matched ``id`` in a partition, without emitting pairs."""
    partition = partition.sort_by("bucket")
    buckets, hashes, tables = (
        partition[name].to_numpy() for name in ("bucket", "fingerprint", "table")
    )
    mask_counts = pc.list_value_length(partition["passed"]).to_numpy()
    prior_masks = np.full((len(hashes), mask_counts.max()), -1)
    prior_masks[np.arange(mask_counts.max()) < mask_counts[:, None]] = pc.list_flatten(
        partition["passed"]
    )
    prior_masks = np.hstack(
        [prior_masks, np.where(np.arange(len(masks)) < tables[:, None], masks, -1)]
    )
    next_rows = np.arange(1, len(hashes) + 1)
    edges = []
    for left, right in iter_pair_batches(
        next_rows, np.searchsorted(buckets, buckets, "right") - next_rows
    ):
        diff_bits = hashes[left] ^ hashes[right]
        matches = np.flatnonzero(np.bitwise_count(diff_bits.view(np.uint64)) <= radius)
        first_matches = matches[
            (prior_masks[left[matches]] & diff_bits[matches, None]).all(axis=1)
        ]
        edges.append([left[first_matches], right[first_matches]])
    (ids, node_indices), edges = np.unique(
        partition["id"], return_inverse=True
    ), np.hstack(edges)
    neighbour_counts = np.zeros(len(ids), np.int64)
    np.add.at(
        neighbour_counts,
        node_indices[edges],
        partition["copies"].to_numpy()[edges[::-1]],
    )
    return pa.table(
        {
            "a": ids,
            "b": ids[label_components(len(ids), *node_indices[edges])],
            "others": neighbour_counts,
        }
    ).filter(neighbour_counts > 0)
