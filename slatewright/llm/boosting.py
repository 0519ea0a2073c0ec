"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of equal depth, one per row. Node ``i`` has children ``2i + 1`` (<= threshold) and ``2i + 2``."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1. Traversal is vectorized over samples and trees, one level at a time."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``shrinkage`` is the L2 penalty on leaves; ``min_gain`` is the loss reduction a split needs."""

    n_trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    n_bins: int = 128
    shrinkage: float = 2.0
    min_gain: float = 1.5

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Minimize the logistic loss with Newton steps. With no training samples, the model always predicts 0.5."""
        edges = np.array([self._edges(column) for column in samples.T])
        bins = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, samples.T)
            ]
        )
        base = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        margins, trees = np.full(len(labels), base), []
        for _ in range(self.n_trees):
            probs = sigmoid(margins)
            features, split_bins, leaves, leaf_indices = self._grow(
                bins, labels - probs, probs * (1 - probs)
            )
            trees.append((features, edges[features, split_bins], leaves))
            margins += leaves[leaf_indices]
        return BoostedTrees(float(base), *map(np.array, zip(*trees)))

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Return the upper edges of quantile bins, placed midway between values and padded with infinity."""
        sorted_values = np.sort(column)
        lower = np.unique(
            sorted_values[np.arange(1, self.n_bins) * len(sorted_values) // self.n_bins]
            if len(sorted_values)
            else []
        )
        upper = np.append(sorted_values, np.inf)[
            np.searchsorted(sorted_values, lower, "right")
        ]
        return np.pad(
            (lower + upper) / 2, (0, self.n_bins - len(lower)), constant_values=np.inf
        )

    def _grow(
        self, bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree. Return its split features, split bins (last on the left), leaf values and each sample's leaf."""
        nodes, features, split_bins = np.zeros(len(residuals), np.int64), [], []
        for level in range(self.depth):
            hist_indices, shape = nodes * self.n_bins + bins, (
                len(bins),
                1 << level,
                self.n_bins,
            )
            left_residual, left_hessian = (
                np.reshape(
                    [
                        np.bincount(indices, values, self.n_bins << level)
                        for indices in hist_indices
                    ],
                    shape,
                ).cumsum(axis=2)
                for values in (residuals, hessians)
            )
            right_residual = left_residual[..., -1:] - left_residual
            right_hessian = left_hessian[..., -1:] - left_hessian
            split_scores = (
                left_residual**2 / (left_hessian + self.shrinkage)
                + right_residual**2 / (right_hessian + self.shrinkage)
            ) / 2
            # Splitting after the last bin sends every sample left, which leaves the node unsplit.
            split_scores[..., -1] += self.min_gain
            feature, split_bin = np.divmod(
                split_scores.swapaxes(0, 1).reshape(1 << level, -1).argmax(axis=1),
                self.n_bins,
            )
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
            )
            features.append(feature)
            split_bins.append(split_bin)
        residual_sum, hessian_sum = (
            np.bincount(nodes, values, 1 << self.depth)
            for values in (residuals, hessians)
        )
        leaves = self.learning_rate * residual_sum / (hessian_sum + self.shrinkage)
        return np.concatenate(features), np.concatenate(split_bins), leaves, nodes
