"""Utilities for merging half-open document spans and removing them from text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.text_arrays import Texts, is_group_start, offsets

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
REMOVALS_SCHEMA = f"doc_id bigint, removed {SPANS_SCHEMA}"

# Positions within a document fit in 32 bits, so this stride keeps spans from different documents from merging.
_DOCUMENT_STRIDE = 1 << 32


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > max_ends[:-1]
    return starts[is_first], max_ends[np.roll(is_first, -1)]


def build_removals(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Build one ``REMOVALS_SCHEMA`` row per document, with its spans merged and sorted."""
    order = np.lexsort((starts, doc_ids))
    is_doc_start = is_group_start(doc_ids[order])
    doc_offsets = (np.cumsum(is_doc_start) - 1) * _DOCUMENT_STRIDE
    starts, ends = merge_spans(doc_offsets + starts[order], doc_offsets + ends[order])
    merged = pa.StructArray.from_arrays(
        [starts % _DOCUMENT_STRIDE, ends % _DOCUMENT_STRIDE], ["start", "end"]
    )
    bounds = offsets(np.bincount(starts // _DOCUMENT_STRIDE))
    return pa.table(
        {
            "doc_id": doc_ids[order][is_doc_start],
            "removed": pa.ListArray.from_arrays(bounds, merged),
        }
    )


def flatten_spans(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in a ``SPANS_SCHEMA`` column."""
    rows = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = span_lists.flatten().flatten()
    return rows, starts.to_numpy(), ends.to_numpy()


def remove_spans(
    column: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint :class:`Texts` byte spans from a text column. Returns binary and preserves nulls."""
    texts = Texts.of(column)
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_lengths = np.bincount(rows, ends - starts, len(column)).astype(np.int64)
    result = Texts(
        texts.data[keep_mask], texts.bounds - offsets(removed_lengths)
    ).to_arrow()
    return pc.if_else(column.is_valid(), result, None) if column.null_count else result
