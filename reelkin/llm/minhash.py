"""Circulant MinHash signatures, LSH bands and sketches for shingle sets (C-MinHash; Li and Li, ICML 2022)."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from reelkin.llm.shingles import shingle_counts
from reelkin.llm.text_arrays import pair_hashes

SIGNATURE_SCHEMA = (
    "n_shingles bigint, digest binary, buckets array<bigint>, sketch array<bigint>"
)

# Allowed probability that the sketch filter, or a stricter banding, misses a pair exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-6

# The permutations act on this many leading bits of a shingle's hash.
_UNIVERSE_BITS = 20
_VALUES_PER_BATCH = 1 << 18

# A sketch stores the low four bits of each coordinate, packed into 64-bit words.
_COORDINATES_PER_WORD = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configuration. Sets of similarity s share no bucket with probability (1 - s^rows)^bands.

    With the defaults, this is three in a million at s = 0.8 and lower for more similar sets.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    seed: int = 0

    def sharpened(self, rows: int, similarity: float) -> MinHash:
        """Return an independently seeded configuration with longer bands, and enough of them for ``similarity``."""
        bands = math.log(FALSE_NEGATIVE_RATE) / math.log1p(
            -min(similarity**rows, 1 - FALSE_NEGATIVE_RATE)
        )
        return replace(self, bands=math.ceil(bands), rows=rows, seed=self.seed + 1)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        hashes, _, offsets = shingle_counts(texts, self.shingle_words)
        return np.split(hashes, offsets[1:-1])

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return the same hashes as :meth:`shingle_sets` as an ``array<bigint>`` column."""
        hashes, _, offsets = shingle_counts(texts, self.shingle_words)
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set.

        Coordinate k is the minimum after applying the first permutation and then the second, shifted by k.
        """
        initial_permutation, shifts = _permutations(self.seed, self.bands * self.rows)
        indices = initial_permutation[
            (shingles >> np.uint64(64 - _UNIVERSE_BITS)).view(np.int64)
        ]
        min_hashes = np.full(self.bands * self.rows, 1 << _UNIVERSE_BITS, np.uint32)
        batch_size = max(_VALUES_PER_BATCH // len(min_hashes), 1)
        for start in range(0, len(indices), batch_size):
            np.minimum(
                min_hashes,
                shifts[indices[start : start + batch_size]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def signed(self, texts: pa.Array) -> pa.Array:
        """Return a ``SIGNATURE_SCHEMA`` struct per text: shingle count, lowercased text digest, buckets and sketch."""
        shingle_sets = self.shingle_sets(texts)
        signatures = np.stack([self.signature(shingles) for shingles in shingle_sets])
        low_nibbles = np.pad(
            signatures.astype(np.uint8) & 15,
            ((0, 0), (0, -signatures.shape[1] % _COORDINATES_PER_WORD)),
        )
        lowercased = pc.ascii_lower(texts).fill_null("").cast(pa.binary()).to_pylist()
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [hashlib.sha256(text).digest()[:16] for text in lowercased]
            ),
            "buckets": self._buckets(signatures),
            "sketch": _to_list_array(low_nibbles[:, ::2] | low_nibbles[:, 1::2] << 4),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def banded(self, texts: pa.Array) -> pa.Array:
        """Return only the LSH buckets of each text, one per band."""
        return self._buckets(
            np.stack(
                [self.signature(shingles) for shingles in self.shingle_sets(texts)]
            )
        )

    def tolerance(self, similarity: float) -> int:
        """Return the maximum signature Hamming distance at ``similarity``, allowing for ``FALSE_NEGATIVE_RATE``."""
        probabilities = np.ones(1)
        for _ in range(self.bands * self.rows):
            probabilities = np.convolve(probabilities, [similarity, 1 - similarity])
        return int(np.searchsorted(probabilities.cumsum(), 1 - FALSE_NEGATIVE_RATE))

    def _buckets(self, signatures: np.ndarray) -> pa.Array:
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            buckets = pair_hashes(buckets, signatures[:, row :: self.rows])
        return _to_list_array(buckets)


def count_differing_coordinates(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Count the coordinates that differ between two sketch columns, row by row."""
    bits = (left.flatten().to_numpy() ^ right.flatten().to_numpy()).view(np.uint64)
    bits |= bits >> np.uint64(2)
    bits |= bits >> np.uint64(1)
    counts = np.bitwise_count(bits & np.uint64(0x1111111111111111))
    return counts.reshape(len(left), len(counts) // max(len(left), 1)).sum(axis=1)


def _to_list_array(rows: np.ndarray) -> pa.Array:
    words = np.ascontiguousarray(rows).view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(len(words) + 1) * words.shape[1], words.ravel()
    )


@lru_cache(maxsize=2)
def _permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view whose row i holds element i of each circular shift of the second."""
    rng = np.random.default_rng(seed)
    first, second = (
        rng.permutation(1 << _UNIVERSE_BITS).astype(np.uint32) for _ in range(2)
    )
    return first, sliding_window_view(
        np.concatenate([second, second[: coordinates - 1]]), coordinates
    )
