"""Suffix arrays, longest common prefix (LCP) arrays and minimizers for a single shard of bytes."""

from __future__ import annotations

import numpy as np

from reelkin.llm.text_arrays import is_group_start, uint64_windows, in_duplicate_group

# A sort key packs at least two ranks and a position into 64 bits.
MAX_SHARD_BYTES = (1 << 21) - 1

# With this many pending pairs or fewer, comparing them one by one is faster than vectorizing across pairs.
_SMALL_PAIR_COUNT = 16


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are first grouped by as many leading symbols as fit in a key. Each pass sorts only the groups that
    still have ties, by the rank of the suffix ``depth`` positions ahead, which doubles the sorted depth. Below
    64 KB a key has room for one more rank, which triples the depth instead.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard may have {MAX_SHARD_BYTES} bytes, not {size}")
    bits = max(size.bit_length(), 16)
    ranks_per_key = 64 // bits - 1
    keys, depth = _leading_symbols(data, 64 - bits)
    # A group's rank is its first slot in sorted order. Slot 0 is reserved for the empty suffix.
    slots = np.arange(1, size + 1, dtype=np.min_scalar_type(size))
    ranks = np.zeros(size + 1, slots.dtype)
    positions = pending = np.arange(size)
    while len(pending):
        keys <<= bits
        keys |= pending.view(np.uint64)
        keys.sort()
        pending = keys.view(np.int64) & ((1 << bits) - 1)
        keys >>= bits
        is_first = is_group_start(keys)
        tied = np.flatnonzero(in_duplicate_group(is_first))
        new_ranks, slots = slots, slots.take(tied)
        new_ranks[tied] = tied_ranks = np.maximum.accumulate(
            slots * is_first.take(tied)
        )
        ranks[pending] = new_ranks
        pending = pending.take(tied)
        keys = tied_ranks.astype(np.uint64)
        for step in range(1, ranks_per_key):
            keys <<= bits
            keys |= ranks[min(step * depth, size) :].take(pending, mode="clip")
        depth *= ranks_per_key
    order = np.empty(size + 1, np.int64)
    order[ranks[:-1].astype(np.int64)] = positions
    return order[1:]


def _leading_symbols(data: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into a key, using a compacted alphabet. Return the keys and symbols per key."""
    data = data.astype(np.int64)
    in_use = np.zeros(256, bool)
    in_use[data] = True
    codes = np.cumsum(in_use, dtype=np.uint32)
    base, depth = max(int(codes[-1]) + 1, 2), 1
    while base ** (depth + 1) <= 1 << key_bits:
        depth += 1
    symbols = np.concatenate([codes.take(data), np.zeros(depth, np.uint32)])
    pairs = symbols[:-1] * base + symbols[1:]
    initial_depth = 2 - depth % 2
    keys = (symbols if initial_depth == 1 else pairs)[: len(data)].astype(np.uint64)
    for offset in range(initial_depth, depth, 2):
        keys *= base * base
        keys += pairs[offset : offset + len(data)]
    return keys, depth


def lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` and its predecessor, following Kasai et al. (CPM 2001).

    In text order, the end position of the common prefix never decreases. It is unchanged when a suffix and its
    predecessor are preceded by the same byte, so only the remaining suffixes need byte comparisons.
    """
    preceding_bytes = np.concatenate([[-1], data], dtype=np.int16).take(order)
    irreducible = np.flatnonzero(preceding_bytes[1:] != preceding_bytes[:-1])
    starts = order[1:].take(irreducible)
    positions = np.arange(len(data), dtype=np.int32)
    ends = positions.copy()
    ends[starts] = (
        starts + _match_lengths(data, starts, order.take(irreducible))
    ).astype(np.int32)
    return (np.maximum.accumulate(ends) - positions).take(order)


def _match_lengths(
    data: np.ndarray, starts: np.ndarray, prev_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in sort order, comparing eight bytes at a time."""
    windows = uint64_windows(data).copy()

    def count_matching_bytes(
        left: np.ndarray, right: np.ndarray, offset: int
    ) -> np.ndarray:
        diff = windows[offset:].take(left, mode="clip")
        diff ^= windows[offset:].take(right, mode="clip")
        return np.bitwise_count(~diff & (diff - np.uint64(1))) >> 3

    limits = len(data) - np.maximum(starts, prev_starts)
    lengths = np.minimum(count_matching_bytes(starts, prev_starts, 0), limits)
    depth = 8
    pending = np.flatnonzero(lengths == depth)
    while len(pending) > _SMALL_PAIR_COUNT:
        matched = np.minimum(
            count_matching_bytes(
                starts.take(pending), prev_starts.take(pending), depth
            ),
            limits.take(pending) - depth,
        )
        lengths[pending] = depth + matched
        pending = pending.take(np.flatnonzero(matched == 8))
        depth += 8
    for pair in pending:
        mismatches = (
            data[starts[pair] :][: limits[pair]]
            != data[prev_starts[pair] :][: limits[pair]]
        )
        first_mismatch = mismatches.argmax()
        lengths[pair] = first_mismatch if mismatches[first_mismatch] else limits[pair]
    return lengths


def minimizers(data: np.ndarray, window: int, anchor_size: int) -> np.ndarray:
    """For each ``window``-byte window, return the start of its lowest-hash ``anchor_size`` bytes (leftmost on ties).

    The minimizer depends only on the window's bytes, and adjacent windows usually share it (Schleimer, Wilkerson
    and Aiken, SIGMOD 2003). Hashes are 16 bits wide so that, below 64 KB, a hash and its position fit in 32 bits.
    """
    hashes, width = data.astype(np.uint32), 1
    while width < anchor_size:
        shift = min(width, anchor_size - width)
        hashes = hashes[:-shift] * np.uint32(0x9E3779B1) + hashes[shift:]
        hashes ^= hashes >> np.uint32(15)
        width += shift
    bits = max(len(hashes).bit_length(), 16)
    dtype = np.uint32 if bits == 16 else np.int64
    min_keys = (hashes >> 16).astype(dtype, copy=False) << bits | np.arange(
        len(hashes), dtype=dtype
    )
    num_candidates = window - anchor_size + 1
    width = 1
    while width < num_candidates:
        shift = min(width, num_candidates - width)
        min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
        width += shift
    return min_keys & ((1 << bits) - 1)
