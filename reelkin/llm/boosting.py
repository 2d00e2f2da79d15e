"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reelkin.llm.learning import sigmoid


@dataclass(frozen=True)
class Forest:
    """Node arrays for all trees. Rows above a node's ``threshold`` go to ``left + 1``; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all rows one level at a time."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.left[nodes] + goes_right
        return sigmoid(self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class GradientBoosting:
    """Newton boosting with logistic loss on binned features (based on Chen and Guestrin, KDD 2016)."""

    trees: int = 60
    depth: int = 4
    rate: float = 0.3
    bins: int = 128
    penalty: float = 1.0

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> Forest:
        """Fit a forest with per-feature monotonic ``constraints``: 1 non-decreasing, -1 non-increasing, 0 none."""
        builder = _TreeBuilder(self, features, np.asarray(constraints))
        roots = [builder.add_tree(labels) for _ in range(self.trees)]
        return Forest(np.array(roots), *map(np.array, zip(*builder.nodes)), self.depth)


class _TreeBuilder:
    """Appends trees to a list of (feature, threshold, left, value) nodes, and tracks each row's logit."""

    def __init__(
        self, settings: GradientBoosting, features: np.ndarray, constraints: np.ndarray
    ) -> None:
        self.settings = settings
        self.features = features
        self.directions = constraints
        self.nodes: list[tuple | None] = []
        self.logits = np.zeros(len(features))
        self.slopes = self.curvatures = np.zeros(len(features))
        ranks = [np.searchsorted(np.sort(column), column) for column in features.T]
        self.binned = np.column_stack(ranks) * settings.bins // max(len(features), 1)

    def add_tree(self, labels: np.ndarray) -> int:
        predicted = sigmoid(self.logits)
        self.slopes, self.curvatures = predicted - labels, predicted * (1 - predicted)
        self.nodes.append(None)
        self._grow(
            root := len(self.nodes) - 1,
            np.arange(len(labels)),
            self.settings.depth,
            -np.inf,
            np.inf,
        )
        return root

    def _grow(
        self, node: int, rows: np.ndarray, depth: int, low: float, high: float
    ) -> None:
        """Build a subtree, clipping leaf weights to ``[low, high]`` to enforce the monotonic constraints."""
        split = self._best_split(rows, low, high) if depth else None
        if split is None:
            step, _ = self._step(
                self.slopes[rows].sum(), self.curvatures[rows].sum(), low, high
            )
            self.logits[rows] += self.settings.rate * step
            self.nodes[node] = (0, np.inf, node, self.settings.rate * step)
            return
        feature, split_bin, midpoint = split
        values = self.features[rows, feature]
        goes_left = self.binned[rows, feature] <= split_bin
        left = len(self.nodes)
        self.nodes[node] = (
            feature,
            (values[goes_left].max() + values[~goes_left].min()) / 2,
            left,
            0.0,
        )
        self.nodes += [None, None]
        intervals = [(low, midpoint), (midpoint, high)]
        child_bounds = {1: intervals, -1: intervals[::-1], 0: [(low, high)] * 2}[
            self.directions[feature]
        ]
        self._grow(left, rows[goes_left], depth - 1, *child_bounds[0])
        self._grow(left + 1, rows[~goes_left], depth - 1, *child_bounds[1])

    def _step(
        self, gradient: np.ndarray, hessian: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the clipped Newton step and its loss reduction for the given gradient and Hessian sums."""
        hessian = hessian + self.settings.penalty
        step = np.clip(-gradient / hessian, low, high)
        return step, -step * (gradient + 0.5 * hessian * step)

    def _best_split(
        self, rows: np.ndarray, low: float, high: float
    ) -> tuple[int, int, float] | None:
        """Return the best valid split as (feature, last left bin, midpoint of child weights), or None if no gain."""
        num_features = len(self.directions)
        num_bins = self.settings.bins
        bin_idx = (self.binned[rows] + np.arange(num_features) * num_bins).ravel()
        left_count, gradient, hessian = (
            np.bincount(bin_idx, weights, num_features * num_bins)
            .reshape(num_features, num_bins)
            .cumsum(axis=1)
            for weights in (
                None,
                np.repeat(self.slopes[rows], num_features),
                np.repeat(self.curvatures[rows], num_features),
            )
        )
        left, left_gain = self._step(gradient, hessian, low, high)
        right, right_gain = self._step(
            gradient[:, -1:] - gradient, hessian[:, -1:] - hessian, low, high
        )
        is_valid = (
            (left_count > 0)
            & (left_count < len(rows))
            & (self.directions[:, None] * (right - left) >= 0)
        )
        gains = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (*best, (left[best] + right[best]) / 2) if gains[best] > 1e-6 else None
