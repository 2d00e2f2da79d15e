"""Cluster near-duplicate documents: generate candidates with MinHash LSH and verify them on full shingle sets.

A single bucket may hold a third of the corpus, so its pairs are never enumerated:

1. Exact duplicates are reduced to one representative.
2. Each member of a bucket is compared with the bucket's most central member. This connects most duplicate clusters.
3. Where a bucket still spans several components, exact bounds from the members' rarest shingles prune most
   cross-component pairs, and the remaining pairs are compared.
4. Texts whose rarest shingles are still common, such as templated texts, are searched with longer bands instead.

No caps are applied. Texts are fetched only for pairs whose signatures agree in enough coordinates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm.components import connected_components
from reelkin.llm.corpus import blockwise_udf, deduplicate_by_key, hint_shuffle_join
from reelkin.llm.crowds import link_hot_buckets
from reelkin.llm.minhash import SIGNATURE_SCHEMA, MinHash
from reelkin.llm.near_links import (
    GROWTH_FACTOR,
    Matcher,
    meets_jaccard_threshold,
    with_components,
)
from reelkin.operators.skew import prepare_for_skew_join, find_hot_keys
from reelkin.scratch import materialize, self_cleaning

# A shingle that is among the rarest in more than this many components would generate too many candidate pairs.
_HOT_BUCKET_COMPONENTS = 32


@self_cleaning
def near_duplicate_groups(
    docs: DataFrame, similarity: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` (true for one document per component) per ``doc_id``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``similarity``. Each
    connected component is identified by its smallest id, which is also the document kept. Null texts and texts
    without words have an empty shingle set and are never linked. Texts are not truncated, and links are verified
    on the actual words. Null and duplicate ids are handled by :func:`deduplicate_by_key`. Other columns are
    ignored regardless of name, and empty input produces an empty result.
    """
    texts = deduplicate_by_key(docs).select(F.col("doc_id").cast("bigint"), "text")
    signature = blockwise_udf(minhash.signed, SIGNATURE_SCHEMA)("text").alias(
        "signature"
    )
    signatures = materialize(
        texts.select("doc_id", signature).select("doc_id", "signature.*")
    )
    representative_id = F.min("doc_id").alias("first_copy")
    digest_groups = materialize(
        signatures.filter("n_shingles > 0").groupBy("digest").agg(representative_id)
    )
    representatives = signatures.join(
        hint_shuffle_join(digest_groups.selectExpr("first_copy AS doc_id")),
        "doc_id",
        "left_semi",
    )
    components = _find_components(
        texts, representatives, Fraction(str(similarity)), minhash
    )
    return (
        signatures.join(digest_groups, "digest", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(first_copy, doc_id) AS first_copy"
        )
        .join(components.toDF("first_copy", "component_id"), "first_copy", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, first_copy) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id = component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the documents that :func:`near_duplicate_groups` keeps, with all their columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity, minhash)
        .filter("NOT kept")
        .select("doc_id")
    )
    return deduplicate_by_key(docs).join(
        hint_shuffle_join(duplicate_ids), "doc_id", "left_anti"
    )


def _find_components(
    texts: DataFrame, signed: DataFrame, similarity: Fraction, minhash: MinHash
) -> DataFrame:
    """Return the ``component_id`` of each ``doc_id`` in ``signed`` that has a near duplicate."""
    members = _shared_buckets(signed)
    sketches = signed.selectExpr("doc_id", "n_shingles AS size", "sketch")
    candidate_docs = sketches.join(
        hint_shuffle_join(members.select("doc_id").distinct()), "doc_id"
    )
    matcher = Matcher(
        materialize(texts.join(hint_shuffle_join(candidate_docs), "doc_id")),
        similarity,
        minhash,
    )

    centers = members.groupBy("bucket").agg(
        F.expr("max_by(doc_id, struct(company, doc_id)) AS b")
    )
    center_pairs = (
        members.join(prepare_for_skew_join(centers), "bucket")
        .selectExpr("doc_id AS a", "b")
        .filter("a <> b")
        .distinct()
    )
    components = connected_components(
        matcher.confirmed(matcher.plausible(center_pairs))
    )

    # Skip buckets of size two, whose only pair has already been compared.
    large_bucket_members = with_components(members.filter("members > 2"), components)
    mixed_buckets = (
        large_bucket_members.groupBy("bucket")
        .agg(F.expr("min(component_id) < max(component_id) AS mixed"))
        .filter("mixed")
    )
    unresolved = (
        large_bucket_members.join(prepare_for_skew_join(mixed_buckets), "bucket")
        .select("doc_id", "component_id")
        .distinct()
    )
    unresolved = materialize(matcher.docs.drop("sketch").join(unresolved, "doc_id"))
    if unresolved.isEmpty():
        return components

    rare_shingles = _rare_shingles(unresolved, matcher)
    prefix_index = (
        rare_shingles.filter("can_be_smaller")
        .select("shingle", "component_id")
        .distinct()
    )
    hot_components = prefix_index.join(
        find_hot_keys(prefix_index, ["shingle"], _HOT_BUCKET_COMPONENTS), "shingle"
    )
    hot_components = materialize(
        hot_components.selectExpr("component_id", "true AS in_crowd").distinct()
    )
    if not hot_components.isEmpty():
        components = link_hot_buckets(
            large_bucket_members.join(hot_components, "component_id"),
            components,
            matcher,
        )
    return _link_remaining_components(
        components,
        rare_shingles.join(hot_components, "component_id", "left").fillna(
            {"in_crowd": False}
        ),
        matcher,
    )


@self_cleaning
def _shared_buckets(signed: DataFrame) -> DataFrame:
    """Return one row per document and bucket, for buckets with more than one document.

    ``members`` is the bucket size, and ``company`` is the sum of those sizes over the document's shared buckets.
    """
    doc_buckets = signed.selectExpr("doc_id", "explode(buckets) AS bucket")
    bucket_sizes = materialize(
        doc_buckets.groupBy("bucket")
        .agg(F.expr("count(*) AS members"))
        .filter("members > 1")
    )
    return doc_buckets.join(bucket_sizes, "bucket").withColumn(
        "company", F.sum("members").over(Window.partitionBy("doc_id"))
    )


@self_cleaning
def _rare_shingles(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the shingles that could be the rarest one a document shares with a near duplicate in another component.

    ``rest`` counts the document's shingles that are at least as frequent and also occur in other components. It
    bounds the overlap with any such match (prefix and positional filtering; Xiao et al., WWW 2008). ``turn`` is
    a pseudorandom sort key for a shingle's documents, scaled to about one document per unit interval.
    """
    shingles = blockwise_udf(matcher.minhash.shingle_lists, "array<bigint>")("text")
    postings = materialize(
        docs.select(
            "doc_id", "component_id", "size", F.explode(shingles).alias("shingle")
        )
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("count(*) AS holders"),
        F.expr("min(component_id) < max(component_id) AS crosses"),
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "shingle"
    )
    return (
        postings.join(materialize(shingle_stats.filter("crosses")), "shingle")
        .withColumn("rest", F.row_number().over(frequency_window).cast("bigint"))
        .filter(
            meets_jaccard_threshold(
                matcher.similarity, F.col("rest"), F.col("size") + F.col("rest")
            )
        )
        .withColumn(
            "can_be_smaller",
            meets_jaccard_threshold(
                matcher.similarity, F.col("rest"), 2 * F.col("size")
            ),
        )
        .selectExpr(
            "* EXCEPT (holders, crosses)",
            "pmod(xxhash64(doc_id), 1e9) / 1e9 * holders AS turn",
        )
    )


def _link_remaining_components(
    components: DataFrame, rare_shingles: DataFrame, matcher: Matcher
) -> DataFrame:
    """Add all cross-component links, except between hot components (``in_crowd``), which share one ``side``.

    Documents are tried as the smaller member of a pair in exponentially growing batches. A large duplicate cluster
    therefore merges into one component long before most of its members are tried, and its internal pairs are skipped.
    """
    max_sort_key = rare_shingles.filter("can_be_smaller").agg(F.max("turn")).first()[0]
    side = F.expr("struct(in_crowd, if(in_crowd, 0, component_id) AS component_id)")
    batch_start, batch_end = 0, GROWTH_FACTOR
    while max_sort_key is not None and batch_start <= max_sort_key:
        larger = materialize(
            with_components(rare_shingles, components).withColumn("side", side)
        )
        smaller = larger.filter(
            f"can_be_smaller AND turn >= {batch_start} AND turn < {batch_end}"
        )
        if not (
            pairs := materialize(
                _candidates_within_bounds(larger, smaller, matcher.similarity)
            )
        ).isEmpty():
            components = matcher.merged(components, matcher.plausible(pairs))
        batch_start = batch_end
        batch_end = batch_end * GROWTH_FACTOR
    return components


def _candidates_within_bounds(
    larger: DataFrame, smaller: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return pairs ``a``, ``b`` that differ in ``side``, share a rare shingle and pass the overlap bound.

    The bound is evaluated once for all rows of ``smaller`` with the same shingle, ``side``, ``size`` and ``rest``.
    """
    join_keys = ["shingle", "other_side", "other_size", "other_rest"]
    smaller = smaller.select("shingle", "side", "size", "rest", "doc_id").toDF(
        *join_keys, "b"
    )
    return (
        larger.join(
            prepare_for_skew_join(smaller.select(*join_keys).distinct()), "shingle"
        )
        .filter("side <> other_side AND size >= other_size")
        .filter(
            meets_jaccard_threshold(
                similarity,
                F.least("rest", "other_rest"),
                F.col("size") + F.col("other_size"),
            )
        )
        .join(smaller, join_keys)
        .selectExpr("doc_id AS a", "b")
        .distinct()
    )
