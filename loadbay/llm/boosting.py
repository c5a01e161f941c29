"""Histogram gradient boosting for binary classification, with the trees flattened into arrays."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 64


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per array row. Node n has the children 2n + 1 and 2n + 2.

    A sample goes right if its feature value exceeds the threshold. The threshold is infinite at
    nodes where no split had sufficient gain.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, X: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of label 1, traversing all trees at once by level."""
        n_trees, n_splits = self.features.shape
        tree_ids = np.arange(n_trees)
        nodes = np.zeros((len(X), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(X, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return sigmoid(self.bias + self.leaves[tree_ids, nodes - n_splits].sum(axis=1))


@dataclass(frozen=True)
class GradientBooster:
    """Gradient boosting trainer that takes Newton steps on logistic loss over binned features."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 0.5
    feature_share: float = 0.5

    def fit(self, X: np.ndarray, y: np.ndarray) -> TreeEnsemble:
        """Fit a tree ensemble. With no training samples, the model predicts 0.5."""
        bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        n_splits = 2**self.depth - 1
        features = np.zeros((self.trees, n_splits), np.intp)
        thresholds = np.full((self.trees, n_splits), np.inf)
        leaves = np.zeros((self.trees, n_splits + 1))

        bin_edges = np.array([_compute_bin_edges(column) for column in X.T])
        bins = np.array(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, X.T)]
        )
        margins = np.full(len(X), bias)
        rng = np.random.default_rng(0)
        for tree in range(self.trees):
            probs = sigmoid(margins)
            gradient, hessian = y - probs, probs * (1 - probs)
            sampled_features = rng.permutation(len(bins))[
                : max(1, round(self.feature_share * len(bins)))
            ]
            nodes = np.zeros(len(X), np.intp)
            for n_nodes in 2 ** np.arange(self.depth):
                best_idx, split_bin = self._best_splits(
                    bins[sampled_features], nodes, n_nodes, gradient, hessian
                )
                split_feature = sampled_features[best_idx]
                level = slice(n_nodes - 1, 2 * n_nodes - 1)
                features[tree, level], thresholds[tree, level] = (
                    split_feature,
                    bin_edges[split_feature, split_bin],
                )
                nodes = 2 * nodes + (
                    bins[split_feature[nodes], np.arange(len(X))] > split_bin[nodes]
                )
            grad_sum, hess_sum = (
                np.bincount(nodes, weights, n_splits + 1)
                for weights in (gradient, hessian)
            )
            leaves[tree] = self.learning_rate * grad_sum / (hess_sum + self.l2)
            margins += leaves[tree, nodes]
        return TreeEnsemble(bias, features, thresholds, leaves)

    def _best_splits(
        self, bins, nodes, n_nodes, gradient, hessian
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the left child's last bin for each node in a level."""
        hist_indices = nodes * NUM_BINS + bins
        histograms = [
            [
                np.bincount(indices, weights, n_nodes * NUM_BINS)
                for indices in hist_indices
            ]
            for weights in (gradient, hessian, None)
        ]
        left = (
            np.reshape(histograms, (3, len(bins), n_nodes, NUM_BINS))
            .swapaxes(1, 2)
            .cumsum(axis=3)
        )
        total = left[..., -1:]
        right = total - left

        def score(stats):
            return stats[0] ** 2 / (stats[1] + self.l2)

        is_valid = np.minimum(left[2], right[2]) >= self.min_leaf_rows
        gains = (is_valid * (score(left) + score(right) - score(total))).reshape(
            n_nodes, -1
        )
        feature, split_bin = np.divmod(gains.argmax(axis=1), NUM_BINS)
        return feature, np.where(
            gains.max(axis=1) > self.min_gain, split_bin, NUM_BINS - 1
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute upper quantile bin edges at midpoints between values. The last edge is infinite."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_idx = np.unique(
        np.searchsorted(
            counts.cumsum(), np.arange(1, NUM_BINS) * len(values) / NUM_BINS
        )
    )
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    edges = (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
    return np.concatenate([edges, np.full(NUM_BINS - len(edges), np.inf)])
