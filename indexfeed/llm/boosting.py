"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes with no split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a level-wise traversal vectorized over samples and trees."""
        trees, num_internal_nodes = self.features.shape
        tree_indices = np.arange(trees)
        node = np.zeros((len(samples), trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, node], axis=1
            )
            node = 2 * node + 1 + (values > self.thresholds[tree_indices, node])
        return _sigmoid(
            self.base + self.leaves[tree_indices, node - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    bins: int = 64,
    learning_rate: float = 0.15,
    ridge: float = 1.0,
    min_child_weight: float = 0.5,
) -> Forest:
    """Fit an ensemble by Newton boosting on the logistic loss. With no training samples, the model predicts 0.5.

    Each feature is bucketed once into ``bins`` quantile bins, and splits are chosen level by level from gradient
    histograms. A split requires a Hessian sum of at least ``min_child_weight`` in each child.
    """
    num_internal_nodes = 2**depth - 1
    base_margin = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    forest = Forest(
        base_margin,
        np.zeros((trees, num_internal_nodes), np.int64),
        np.full((trees, num_internal_nodes), np.inf),
        np.zeros((trees, num_internal_nodes + 1)),
    )
    if not len(samples):
        return forest
    bin_edges = np.quantile(samples, np.arange(1, bins) / bins, axis=0).T
    binned = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T, strict=True)
        ]
    )
    margin = np.full(len(samples), base_margin)
    for tree in range(trees):
        probability = _sigmoid(margin)
        gradient, hessian = probability - labels, probability * (1 - probability)
        node = np.zeros(len(samples), np.int64)
        for level in range(depth):
            width = 2**level
            left_g, left_h = (
                _build_histograms(binned, node, v, width, bins).cumsum(axis=2)
                for v in (gradient, hessian)
            )
            total_g = left_g[..., -1:]
            total_h = left_h[..., -1:]
            gain = left_g**2 / (left_h + ridge) + (total_g - left_g) ** 2 / (
                total_h - left_h + ridge
            )
            gain -= total_g**2 / (total_h + ridge)
            gain[np.minimum(left_h, total_h - left_h) < min_child_weight] = 0
            gain = gain[..., :-1].reshape(width, -1)
            feature, split_bin = np.divmod(gain.argmax(axis=1), bins - 1)
            has_split = gain.max(axis=1) > 1e-9
            forest.features[tree, width - 1 : 2 * width - 1] = feature
            forest.thresholds[tree, width - 1 : 2 * width - 1] = np.where(
                has_split, bin_edges[feature, split_bin], np.inf
            )
            node = 2 * node + (
                has_split[node]
                & (binned[feature[node], np.arange(len(samples))] > split_bin[node])
            )
        leaf_g, leaf_h = (
            np.bincount(node, values, num_internal_nodes + 1)
            for values in (gradient, hessian)
        )
        forest.leaves[tree] = -learning_rate * leaf_g / (leaf_h + ridge)
        margin += forest.leaves[tree, node]
    return forest


def _build_histograms(
    binned: np.ndarray, node: np.ndarray, values: np.ndarray, num_nodes: int, bins: int
) -> np.ndarray:
    """Sum ``values`` by node, feature and bin."""
    offsets = node * bins
    return np.stack(
        [
            np.bincount(offsets + column, values, num_nodes * bins).reshape(
                num_nodes, bins
            )
            for column in binned
        ],
        1,
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
