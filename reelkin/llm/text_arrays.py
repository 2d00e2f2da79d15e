"""Flat numpy views of Arrow text columns, for vectorized byte and word operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed per block, sized so that derived arrays stay in the CPU cache.
BLOCK_BYTES = 1 << 20

_SPANS_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def row_ranges(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split rows into slices of about ``block_bytes`` of text. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    block_ids = offsets(sizes)[:-1] // block_bytes
    bounds = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(bounds))


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at each ``starts[i]``."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def iter_pair_batches(
    starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs, pairing each row i with the ``counts[i]`` rows beginning at ``starts[i]``."""
    for start, end in pairwise(
        [
            *np.flatnonzero(is_group_start(offsets(counts)[:-1] // _PAIRS_PER_BATCH)),
            len(counts),
        ]
    ):
        yield np.repeat(np.arange(start, end), counts[start:end]), concat_ranges(
            starts[start:end], counts[start:end]
        )


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always true."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def in_duplicate_group(is_first: np.ndarray) -> np.ndarray:
    """Return a mask of rows whose group has more than one row, given a mask of group starts."""
    is_duplicate = ~is_first
    is_duplicate[:-1] |= ~is_first[1:]
    return is_duplicate


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively using the SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix64(left * _HASH_MULTIPLIER + right)


def window_hashes(
    hashes: np.ndarray, length: int, paired: Callable = pair_hashes
) -> np.ndarray:
    """Hash every full sliding window of ``length`` consecutive hashes."""
    covered = 1
    while covered < length:
        shift = min(covered, length - covered)
        hashes = paired(hashes[:-shift], hashes[shift:])
        covered += shift
    return hashes


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, up to and including the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Different seeds give independent hashes.

    Two spans collide by chance with probability 2^-64. The hash is not directly invertible, but is not cryptographic.
    """
    windows = uint64_windows(data)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPANS_PER_BATCH):
        batch = slice(batch_start, batch_start + _SPANS_PER_BATCH)
        hashes[batch] = _hash_uint64_chunks(
            windows, starts[batch], ends[batch] - starts[batch], seed
        )
    return hashes


def leading_bytes(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the :func:`uint64_windows` value at the start of each span, with bytes past its end zeroed."""
    return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def _hash_uint64_chunks(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Sum each span's 8-byte chunk hashes, salting the first with the span length and the rest with their offsets."""

    def hash_chunks(chunks: np.ndarray, salts: np.ndarray) -> np.ndarray:
        mixed = mix64(chunks + np.uint64(int(_HASH_MULTIPLIER) * (seed + 1) % 2**64))
        return pair_hashes(salts.astype(np.uint64), mixed) + mixed

    hashes = hash_chunks(leading_bytes(windows, starts, lengths), lengths)
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, counts)
    chunk_offsets = 8 * concat_ranges(1, counts)
    tail_chunks = leading_bytes(
        windows, starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        hash_chunks(tail_chunks, ~chunk_offsets), offsets(counts)[:-1]
    )
    return hashes


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning integer codes and distinct values. Unlike hashes, codes never collide."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def window_numbers(numbers: np.ndarray, length: int) -> np.ndarray:
    """Encode windows of :func:`factorize` codes. Like :func:`window_hashes`, but only equal windows share a code."""

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        # For a very long text, a hash table would use several times as much memory as sorting.
        return (
            factorize(pairs)[0]
            if len(pairs) < BLOCK_BYTES // 2
            else np.searchsorted(np.sort(pairs), pairs)
        )

    return window_hashes(numbers, length, encode_pairs)


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of two integer columns, with their counts. Values must be below 2^31."""
    pairs = np.sort(left << 32 | right)
    group_starts = np.flatnonzero(is_group_start(pairs))
    return (
        pairs[group_starts] >> 32,
        pairs[group_starts] & 0xFFFFFFFF,
        np.diff(group_starts, append=len(pairs)),
    )


@dataclass(frozen=True)
class Words:
    """Start and end byte offsets of the words in :class:`Texts`. Text i has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``length``-word window within a text, and the window count per text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts


@dataclass(frozen=True)
class Texts:
    """The concatenated UTF-8 bytes of a batch of texts. Text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, bounds, data = column.buffers()
        bounds = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())

    def words(self) -> Words:
        """Tokenize the texts on ASCII whitespace."""
        return self.runs(
            (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        )

    def runs(self, mask: np.ndarray) -> Words:
        """Find the maximal runs of bytes selected by ``mask``, without crossing text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return Words(
            starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
            np.searchsorted(starts, self.bounds),
        )

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract spans as a string column. Spans must be sorted, disjoint and aligned to character boundaries."""
        with_gaps = Texts(self.data, np.append(0, np.column_stack([starts, ends])))
        return (
            with_gaps.to_arrow()
            .take(np.arange(1, 2 * len(starts), 2))
            .view(pa.string())
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1
