"""NumPy helpers for the tasks that work on a block of rows at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def compress_arrays(arrays: list[np.ndarray]) -> bytes:
    """Bytes of equal significance are put together, since the higher ones are mostly alike."""
    planes = np.concatenate(arrays, dtype=np.int64).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.ravel(), "zstd", asbytes=True)


def decompress_arrays(sizes: list[int], packed: bytes) -> list[np.ndarray]:
    planes = np.frombuffer(
        pa.decompress(packed, 8 * sum(sizes), "zstd"), np.uint8
    ).reshape(8, -1)
    return np.split(
        np.stack(planes, axis=1).view(np.int64).ravel(), np.cumsum(sizes)[:-1]
    )


def extend_in_place(numbers: np.ndarray | None, more: np.ndarray) -> np.ndarray:
    """An earlier result, which is used up, followed by ``more``. It grows in place, in 32 bits as long as all fit."""
    numbers = np.empty(0, np.int32) if numbers is None else numbers
    if not np.array_equal(more.astype(numbers.dtype, copy=False), more):
        numbers = numbers.astype(np.int64)
    numbers.resize((start := len(numbers)) + len(more), refcheck=False)
    numbers[start:] = more
    return numbers


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of non-negative ``keys``, and the keys in it. Sorting is fastest with the place inside the key."""
    bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + bits > 63:
        return (order := np.argsort(keys, kind="stable")), keys[order]
    placed = np.sort(keys << bits | np.arange(len(keys)))
    return placed & (1 << bits) - 1, placed >> bits


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Where each stretch of equal, non-negative ``keys`` starts."""
    return np.flatnonzero(np.diff(keys, prepend=-1) != 0)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Ranges of consecutive numbers, one after another."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )


def unique_with_inverse(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``values`` in order, and the place of each value among them."""
    encoded = pa.array(values).dictionary_encode()
    distinct, places = np.unique(
        encoded.dictionary.to_numpy(zero_copy_only=False), return_inverse=True
    )
    return distinct, places[encoded.indices.to_numpy()]
