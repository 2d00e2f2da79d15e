"""Verify candidate near-duplicate pairs with a cheap sketch filter followed by an exact check on the texts."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.components import connected_components
from reelkin.llm.corpus import blockwise_udf, join_by_doc_id, hint_shuffle_join
from reelkin.llm.minhash import MinHash, count_differing_coordinates
from reelkin.llm.shingles import intersection_and_union_sizes
from reelkin.llm.text_arrays import BLOCK_BYTES
from reelkin.scratch import materialize

# Factor by which the number of candidates grows from one search pass to the next.
GROWTH_FACTOR = 16


def meets_jaccard_threshold(
    threshold: Fraction, overlap: Column | np.ndarray, total_size: Column | np.ndarray
) -> Column | np.ndarray:
    """Return whether two sets meet the Jaccard ``threshold``, using exact integer arithmetic.

    ``overlap`` is the size of their intersection, and ``total_size`` is the sum of their sizes.
    """
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each document's ``component_id``, defaulting to its own id if it has no links."""
    return join_by_doc_id(df, components).withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


@dataclass(frozen=True)
class Matcher:
    """Verifies pairs ``a``, ``b`` of materialized ``docs``, which have ``text``, shingle set ``size`` and ``sketch``."""

    docs: DataFrame
    similarity: Fraction
    minhash: MinHash

    @property
    def tolerance(self) -> int:
        """The maximum Hamming distance allowed between the signatures of a candidate pair."""
        return self.minhash.tolerance(float(self.similarity))

    def plausible(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass both the size filter and the sketch filter."""
        tolerance = self.tolerance
        sketches = self.docs.select("doc_id", "size", "sketch")
        for id_col in "ab":
            pairs = pairs.join(
                hint_shuffle_join(
                    sketches.toDF(id_col, f"size_{id_col}", f"sketch_{id_col}")
                ),
                id_col,
            )
        within_tolerance = F.arrow_udf(
            lambda a, b: pa.array(count_differing_coordinates(a, b) <= tolerance),
            "boolean",
        )
        size_filtered = pairs.filter(
            meets_jaccard_threshold(
                self.similarity, F.least("size_a", "size_b"), F.expr("size_a + size_b")
            )
        )
        return size_filtered.filter(within_tolerance("sketch_a", "sketch_b")).select(
            "a", "b"
        )

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose full shingle sets meet the similarity threshold.

        ``b`` may be a hot key, so it is joined last, when the shuffled row sizes reveal the skew.
        """
        threshold = self.similarity
        shingle_words = self.minhash.shingle_words

        def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
            overlap, union_size = intersection_and_union_sizes(
                left, right, shingle_words
            )
            return pa.array(
                meets_jaccard_threshold(threshold, overlap, overlap + union_size)
            )

        texts = self.docs.select("doc_id", "text").hint("merge")
        text_pairs = pairs.join(texts.toDF("a", "of_a"), "a").join(
            texts.toDF("b", "of_b"), "b"
        )
        return text_pairs.filter(
            blockwise_udf(is_similar, "boolean", BLOCK_BYTES // 8)("of_a", "of_b")
        ).select("a", "b")

    def merged(self, components: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify ``pairs`` and merge the components connected by the confirmed ones."""
        edges = materialize(self.confirmed(pairs))
        return (
            components
            if edges.isEmpty()
            else connected_components(edges.union(components))
        )
