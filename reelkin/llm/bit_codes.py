"""Binary quantization of unit vectors with a random rotation and IVF cells (RaBitQ; Gao and Long, SIGMOD 2024).

Each vector is stored as the sign bits of its rotated residual from the cell centroid, plus three scalars. These give
an unbiased estimate of its cosine similarity to any query, and an error bound that shrinks as the query approaches
the centroid.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_KMEANS_ITERATIONS = 6
_SCORES_PER_BATCH = 1 << 21


class Codes(NamedTuple):
    """Quantized vectors.

    ``bits`` holds the packed sign bits, ``scale`` the bias correction factor, ``slack`` the error bound factor,
    and ``shift`` the dot product of each residual with its centroid.
    """

    bits: np.ndarray
    scale: np.ndarray
    slack: np.ndarray
    shift: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """RaBitQ quantizer with cell centroids ordered by proximity and a ``rotation`` into one dimension per bit."""

    centres: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_cells: int, min_bits: int, seed: int
    ) -> Quantizer:
        """Fit up to ``max_cells`` centroids with spherical k-means on a non-empty sample of unit vectors."""
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        centroids = sample[rng.permutation(len(sample))[:max_cells]]
        for _ in range(_KMEANS_ITERATIONS):
            _, labels, sizes = np.unique(
                _nearest_centroids(sample, centroids),
                return_inverse=True,
                return_counts=True,
            )
            centroids = (
                np.column_stack([np.bincount(labels, feature) for feature in sample.T])
                / sizes[:, None]
            )
        basis, _ = np.linalg.qr(
            rng.standard_normal(
                (64 * math.ceil(max(dimensions, min_bits) / 64), dimensions)
            )
        )
        return cls(_bisection_order(centroids), basis.T)

    def closeness(
        self, vectors: np.ndarray, cell_ids: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the cosine similarity between each unit vector and the centroid of each selected cell."""
        return vectors @ l2_normalize(self.centres[cell_ids]).T

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, Codes]:
        """Return the nearest cell id and the quantized code of each unit vector."""
        centroids = self.centres[cell_ids := _nearest_centroids(vectors, self.centres)]
        rotated = (vectors - centroids) @ self.rotation
        num_bits = rotated.shape[1]
        squared_norms = (rotated**2).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norms,
            l1_norms,
            out=np.zeros_like(squared_norms),
            where=l1_norms > 0,
        )
        error_factor = np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
        )
        return cell_ids, Codes(
            np.packbits(rotated > 0, axis=1),
            scale,
            error_factor,
            ((vectors - centroids) * centroids).sum(axis=1),
        )

    def estimates(
        self, queries: np.ndarray, cell_id: int, codes: Codes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the cosine similarity between each unit query and each code in one cell.

        Returns the estimates and upper bounds on their standard errors.
        """
        centroid = self.centres[cell_id]
        residuals = (
            (2.0 * np.unpackbits(codes.bits, axis=1) - 1)
            @ self.rotation.T
            * codes.scale[:, None]
        )
        estimates = (
            (queries - centroid) @ residuals.T
            + codes.shift
            + (queries @ centroid)[:, None]
        )
        return estimates, np.outer(
            np.linalg.norm(queries - centroid, axis=1), codes.slack
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    unit_centroids = l2_normalize(centroids).T
    batch_size = max(_SCORES_PER_BATCH // len(centroids), 1)
    return np.hstack(
        [
            (vectors[start : start + batch_size] @ unit_centroids).argmax(axis=1)
            for start in range(0, len(vectors), batch_size)
        ]
    )


def _bisection_order(points: np.ndarray) -> np.ndarray:
    """Order points by recursive bisection along the axis between two distant pivots."""
    if len(points) <= 2:
        return points
    pivot_a = points[((points - points.mean(axis=0)) ** 2).sum(axis=1).argmax()]
    pivot_b = points[((points - pivot_a) ** 2).sum(axis=1).argmax()]
    halves = np.array_split(points[np.argsort(points @ (pivot_a - pivot_b))], 2)
    return np.concatenate([_bisection_order(half) for half in halves])
