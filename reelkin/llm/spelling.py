"""Group spelling variants by linking each word to a much more frequent word at edit distance 1, if one exists.

Two words are one edit apart if their common prefix and suffix lengths sum to the longer length minus one. This is
checked on dense tiles of padded code points. Words are only compared within a *bucket*, whose members match
everywhere outside a range of positions. Each word starts in one bucket per half, and oversized buckets are split
by halving their range again, so the cost scales with the vocabulary size rather than its square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.occurrences import group_by_partition, partition_count
from reelkin.llm.tallies import count_by_key
from reelkin.llm.text_arrays import Texts, Words, is_group_start, offsets, concat_ranges
from reelkin.operators.skew import prepare_for_skew_join
from reelkin.scratch import IterationState, materialize, self_cleaning

BUCKET_WORDS = 512

_CODE_POINTS_PER_PARTITION = 2_000_000
_BLOCK_WORDS = 16
_TILES_PER_BATCH = 1024

# The UTF-8 lead byte used only by the characters U+00C0 to U+00FF.
_ACCENTED_LEAD_BYTE = 0xC3


def spelling_variants(
    docs: DataFrame, min_length: int = 5, min_count: int = 3, dominance: int = 2
) -> DataFrame:
    """Run :func:`variant_groups` on words with at least ``min_length`` code points and ``min_count`` occurrences.

    ``text`` is tokenized by :func:`letter_runs` without truncation. Null and empty texts yield no words, and duplicate
    rows are all counted. Other columns are ignored regardless of name. Empty input returns an empty DataFrame.
    """
    counts = count_by_key(docs.select("text"), _word_counts, "word string")
    return variant_groups(
        counts.filter(f"length(word) >= {min_length} AND n >= {min_count}"), dominance
    )


def letter_runs(column: pa.Array) -> tuple[Texts, Words]:
    """Return the ASCII-lowercased texts and their words, defined as maximal runs of a-z and U+00C0 to U+00FF."""
    texts = Texts.of(pc.ascii_lower(column))
    is_accented = texts.data == _ACCENTED_LEAD_BYTE
    return texts, texts.runs(
        (texts.data - np.uint8(ord("a")) < 26) | is_accented | np.roll(is_accented, 1)
    )


@self_cleaning
def variant_groups(
    words: DataFrame, dominance: int = 2, bucket_words: int = BUCKET_WORDS
) -> DataFrame:
    """Compute ``form``, ``root``, ``n_near`` and ``form_n`` for each ``word`` with count ``n``.

    ``n_near`` counts a word's neighbours: words that differ by one inserted, deleted or substituted code point.
    ``form`` is the most frequent neighbour (ties broken by code point order), provided its count ``form_n`` is at
    least ``dominance`` times ``n``; otherwise both are null. ``root`` is the last word in the chain of ``form`` links.
    Null words, empty words and counts below 1 are dropped, and the counts of duplicate words are summed.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    words = materialize(
        words.filter("word <> '' AND n > 0").groupBy("word").agg(F.sum("n").alias("n"))
    )
    best_form = F.expr("min(struct(-form_n AS rarity, form)) AS best")
    neighbours = (
        _summarize_neighbours(words, bucket_words)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best_form)
    )
    is_dominant = f"-best.rarity >= {dominance} * n"
    links = materialize(
        words.join(neighbours.hint("shuffle_hash"), "word", "left").selectExpr(
            "word",
            f"if({is_dominant}, best.form, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"if({is_dominant}, -best.rarity, NULL) AS form_n",
        )
    )
    with_roots = links.join(
        _resolve_roots(links.filter("form IS NOT NULL"), dominance).hint(
            "shuffle_hash"
        ),
        "word",
        "left",
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _word_counts(block: pa.RecordBatch) -> pa.Table:
    texts, words = letter_runs(block["text"])
    return pa.table(
        pc.value_counts(texts.strings(words.starts, words.ends)).flatten(),
        ["word", "n"],
    )


def _resolve_roots(links: DataFrame, dominance: int) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow geometrically along a chain of forms, which bounds its length."""
    max_ratio = links.agg(F.max("form_n") / F.min("n")).first()[0] or 1
    roots = links.selectExpr("word", "form AS root")
    hops = 1
    state = IterationState()
    while hops < math.log(max_ratio, dominance):
        parents = roots.toDF("root", "next").hint("shuffle_hash")
        roots = state.advance(
            roots.join(parents, "root", "left").selectExpr(
                "word", "coalesce(next, root) AS root"
            )
        )
        hops *= 2
    return roots


def _summarize_neighbours(words: DataFrame, bucket_words: int) -> DataFrame:
    """Return the neighbour count and best neighbour per word and bucket, without materializing the pairs."""
    entries = _bucket_entries(words, bucket_words)
    num_partitions = partition_count(
        words.sparkSession,
        entries.agg(F.sum("longer")).first()[0],
        _CODE_POINTS_PER_PARTITION,
    )
    partitioned = group_by_partition(
        entries.withColumn("part", F.expr(f"int(pmod(bucket, {num_partitions}))")),
        num_partitions,
    )
    return partitioned.applyInArrow(
        _compare_words, "word string, n_near bigint, form string, form_n bigint"
    )


def _bucket_entries(words: DataFrame, bucket_words: int) -> DataFrame:
    """Assign words to buckets, each covering pairs whose ``longer`` word has its edit in the range ``[low, high)``.

    Each pair of neighbours shares exactly one bucket whose range contains their first mismatch. A bucket covering
    a single position cannot be split, and its size is at most the alphabet size plus one.
    """
    mid_expr = "int((low + high) DIV 2)"
    bucket_expr = "xxhash64(longer, low, high, left(word, low), right(word, longer - high)) AS bucket"
    pending = words.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS longer"
    )
    pending = pending.selectExpr("*", "0 AS low", "longer AS high")
    finalized = []
    while not finalized or not pending.isEmpty():
        halves = pending.selectExpr(
            "word",
            "n",
            "longer",
            f"stack(2, low, {mid_expr}, {mid_expr}, high) AS (low, high)",
        )
        entries = halves.filter("low < high").selectExpr("*", bucket_expr)
        bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
        entries = materialize(
            entries.join(
                prepare_for_skew_join(bucket_sizes).hint("shuffle_hash"), "bucket"
            )
        )
        needs_split = F.expr(f"count > {bucket_words} AND high - low > 1")
        finalized.append(entries.filter(~needs_split).drop("count"))
        pending = entries.filter(needs_split)
    return reduce(DataFrame.union, finalized)


def _compare_words(part: pa.Table) -> pa.Table:
    keys = ["longer", "low", "high", "bucket"]
    part = part.sort_by([(key, "ascending") for key in keys])
    longer, low, high, hashes = (part[key].to_numpy() for key in keys)
    words = part["word"].combine_chunks()
    buckets = np.cumsum(is_group_start(longer, low, high, hashes))
    frequency_order = pc.sort_indices(
        part, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(frequency_order)
    counts = np.zeros(len(words), np.int64)
    best_ranks = np.full(len(words), len(words))
    for start, end in pairwise([*np.flatnonzero(is_group_start(longer)), len(words)]):
        for left, right, edit_pos in find_single_edit_pairs(
            words[start:end], int(longer[start]), buckets[start:end]
        ):
            in_range = (low[start + left] <= edit_pos) & (edit_pos < high[start + left])
            left = start + left[in_range]
            right = start + right[in_range]
            for word_rows, neighbour_rows in ((left, right), (right, left)):
                np.add.at(counts, word_rows, 1)
                np.minimum.at(best_ranks, word_rows, ranks[neighbour_rows])
    matched = np.flatnonzero(counts)
    forms = part.take(frequency_order[best_ranks[matched]])
    return pa.table(
        {
            "word": words.take(matched),
            "n_near": counts[matched],
            "form": forms["word"],
            "form_n": forms["n"],
        }
    )


def find_single_edit_pairs(
    words: pa.Array, max_length: int, buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices and first mismatch position of each neighbour pair in a bucket, in batches of tiles.

    ``words`` must be sorted by bucket and have ``max_length`` code points or one fewer. Pairs of shorter words are skipped.
    """
    lengths = pc.utf8_length(words).to_numpy()
    code_points = np.frombuffer(
        Texts.of(words).data.tobytes().decode().encode("utf-32-le"), np.int32
    )
    bounds = offsets(lengths)
    positions = np.arange(max_length)[:, None]
    forwards = np.where(
        positions < lengths, code_points.take(bounds[:-1] + positions, mode="clip"), -1
    )
    backwards = np.where(
        positions < lengths,
        code_points.take(bounds[1:] - 1 - positions, mode="clip"),
        -1,
    )
    is_max_length = lengths == max_length
    for left, right in _tiles(buckets):
        is_candidate = (left < right) & (right < len(words))
        left, right = np.minimum(left, len(words) - 1), np.minimum(
            right, len(words) - 1
        )
        is_candidate &= (buckets[left] == buckets[right]) & (
            is_max_length[left] | is_max_length[right]
        )
        prefix_len, suffix_len = (
            _common_prefix_length(matrix, left, right, is_candidate)
            for matrix in (forwards, backwards)
        )
        row, column, tile = np.nonzero(
            is_candidate & (prefix_len + suffix_len >= max_length - 1)
        )
        yield left[row, 0, tile], right[0, column, tile], prefix_len[row, column, tile]


def _tiles(buckets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices for each pair of blocks sharing a bucket, as arrays that broadcast to (row, column, tile)."""
    starts = np.arange(0, len(buckets), _BLOCK_WORDS)
    bucket_ends = np.searchsorted(
        buckets, buckets.take(starts + _BLOCK_WORDS - 1, mode="clip"), "right"
    )
    tile_counts = (bucket_ends - 1 - starts) // _BLOCK_WORDS + 1
    left = np.repeat(starts, tile_counts)
    right = _BLOCK_WORDS * concat_ranges(starts // _BLOCK_WORDS, tile_counts)
    row_offsets = np.arange(_BLOCK_WORDS)
    for batch_start in range(0, len(left), _TILES_PER_BATCH):
        batch = slice(batch_start, batch_start + _TILES_PER_BATCH)
        yield left[batch] + row_offsets[:, None, None], right[batch] + row_offsets[
            None, :, None
        ]


def _common_prefix_length(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair selected by ``mask``, given a (position, word) matrix."""
    matching = mask.copy()
    length = np.zeros(mask.shape, np.min_scalar_type(2 * len(matrix)))
    for code_points in matrix:
        matching &= code_points[left] == code_points[right]
        if not matching.any():
            break
        length += matching
    return length
