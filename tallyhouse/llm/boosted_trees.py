"""Histogram gradient boosting for binary classification, with all trees stored in three arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``penalty`` is the L2 penalty on leaf values."""

    trees: int = 50
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    penalty: float = 1.0
    min_leaf_hessian: float = 0.25
    min_gain: float = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row of each array.

    Node ``n`` has left child ``2n + 1`` and right child ``2n + 2``. A sample goes right if its
    feature value exceeds the threshold. A node that does not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, vectorised over all samples and trees at each level."""
        num_trees, num_internal_nodes = self.features.shape
        tree_indices = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return _sigmoid(
            self.bias
            + self.leaves[tree_indices, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> Forest:
    """Fit a forest by minimising log loss on labels in [0, 1]. With no samples, it predicts 0.5."""
    shape = params.trees, 2**params.depth - 1
    forest = Forest(
        features=np.zeros(shape, np.int64),
        thresholds=np.full(shape, np.inf),
        leaves=np.zeros((params.trees, 2**params.depth)),
        bias=float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
    )
    if not len(samples):
        return forest

    edges = np.stack([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.stack(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )
    margins = np.full(len(samples), forest.bias)
    sample_indices = np.arange(len(samples))
    for tree in range(params.trees):
        predicted = _sigmoid(margins)
        gradients, hessians = labels - predicted, predicted * (1 - predicted)
        nodes = np.zeros(len(samples), np.int64)
        for width in 2 ** np.arange(params.depth):
            features, bins = _best_splits(
                binned, nodes, width, gradients, hessians, params
            )
            level = tree, slice(width - 1, 2 * width - 1)
            forest.features[level], forest.thresholds[level] = (
                features,
                edges[features, bins],
            )
            nodes = 2 * nodes + (binned[features[nodes], sample_indices] > bins[nodes])
        gradient_sums, hessian_sums = (
            np.bincount(nodes, values, shape[1] + 1) for values in (gradients, hessians)
        )
        forest.leaves[tree] = (
            params.learning_rate * gradient_sums / (hessian_sums + params.penalty)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two adjacent distinct values."""
    sorted_values = np.append(np.sort(values), np.inf)
    lower = sorted_values[np.arange(1, num_bins) * len(values) // num_bins]
    upper = sorted_values[np.searchsorted(sorted_values, lower, "right")]
    return np.append((lower + upper) / 2, np.inf)


def _best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left bin per node in a level. With no split, all bins go left."""
    histograms = np.empty((2, width, len(binned), params.bins))
    node_offsets = nodes * params.bins
    for feature, bins in enumerate(binned):
        flat_indices = node_offsets + bins
        for histogram, values in zip(histograms, (gradients, hessians), strict=True):
            sums = np.bincount(flat_indices, values, width * params.bins)
            histogram[:, feature] = sums.reshape(width, -1)

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.penalty)

    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    is_valid_split = np.minimum(left[1], right[1]) >= params.min_leaf_hessian
    gains = np.where(
        is_valid_split, score_leaf(left) + score_leaf(right) - score_leaf(parent), 0
    ).reshape(width, -1)
    features, bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(
        gains.max(axis=1) > params.min_gain, bins, params.bins - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
