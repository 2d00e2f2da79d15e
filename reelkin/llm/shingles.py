"""Extract shingles (word n-grams) from ASCII-lowercased text.

A text shorter than the shingle size yields one shingle containing all its words, and a text with no words yields none.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.text_arrays import (
    Texts,
    Words,
    is_group_start,
    count_pairs,
    factorize,
    offsets,
    concat_ranges,
    span_hashes,
    window_hashes,
    window_numbers,
)


def shingle_counts(
    column: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, their counts, and the per-text offsets."""
    texts = Texts.of(pc.ascii_lower(column))
    words = texts.words()
    hashes, bounds = _shingle_ids(
        span_hashes(texts.data, words.starts, words.ends),
        words,
        shingle_size,
        window_hashes,
    )
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    group_starts = np.append(is_group_start(hashes), True)
    group_starts[bounds] = True
    group_starts = np.flatnonzero(group_starts)
    return (
        hashes[group_starts[:-1]],
        np.diff(group_starts),
        np.searchsorted(group_starts, bounds),
    )


def intersection_and_union_sizes(
    left: pa.Array, right: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact intersection and union sizes of each text pair's shingle sets, without hashing the shingles."""
    texts = Texts.of(pc.ascii_lower(pa.concat_arrays([left, right])))
    words = texts.words()
    word_ids, _ = factorize(texts.strings(words.starts, words.ends))
    shingles, bounds = _shingle_ids(word_ids + 1, words, shingle_size, window_numbers)
    text_indices, shingles, _ = count_pairs(
        np.repeat(np.arange(2 * len(left)), np.diff(bounds)), shingles
    )
    rows, _, text_counts = count_pairs(text_indices % len(left), shingles)
    return np.bincount(rows[text_counts == 2], minlength=len(left)), np.bincount(
        rows, minlength=len(left)
    )


def _shingle_ids(
    word_ids: np.ndarray, words: Words, shingle_size: int, window_fn: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Compute shingle ids and per-text offsets from ``word_ids``. Short texts are padded with word id 0."""
    padding = np.where(words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0)
    padded_ids = (
        np.insert(word_ids, np.repeat(words.bounds[1:], padding), 0)
        if padding.any()
        else word_ids
    )
    counts = np.maximum(words.counts + padding - shingle_size + 1, 0)
    return window_fn(padded_ids, shingle_size)[
        concat_ranges(offsets(words.counts + padding)[:-1], counts)
    ], offsets(counts)
