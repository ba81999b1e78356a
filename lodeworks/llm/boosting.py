"""Gradient-boosted decision trees for binary classification, with histogram-based splits and Newton steps."""

from dataclasses import dataclass

import numpy as np

_BINS = 64


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: number of ``trees``, tree ``depth``, learning ``rate`` and L2 ``penalty`` on leaf values."""

    trees: int = 40
    depth: int = 4
    rate: float = 0.3
    penalty: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    An example goes to the right child if its value for ``features[tree, n]`` exceeds ``thresholds[tree, n]``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> "BoostedTrees":
        """Minimise logistic loss on an (example, feature) matrix. With no examples, the model always predicts 0.5."""
        binning_data = examples if len(examples) else np.zeros((1, examples.shape[1]))
        bin_edges = np.quantile(binning_data, np.arange(1, _BINS) / _BINS, axis=0).T
        bin_edges = np.pad(bin_edges, ((0, 0), (0, 1)), constant_values=np.inf)
        bins = np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges, examples.T)
            ]
        )
        margins, trees = np.zeros(len(labels)), []
        for _ in range(config.trees):
            probs = _sigmoid(margins)
            features, split_bins, leaves, leaf_indices = _grow_tree(
                bins, labels - probs, probs * (1 - probs), config
            )
            margins += leaves[leaf_indices]
            trees.append((features, bin_edges[features, split_bins], leaves))
        return cls(*map(np.array, zip(*trees)))

    def probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each example."""
        margins = np.zeros(len(examples))
        rows = np.arange(len(examples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.zeros(len(examples), np.intp)
            for _ in range(len(features).bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (examples[rows, features[nodes]] > thresholds[nodes])
                )
            margins += leaves[nodes - len(features)]
        return _sigmoid(margins)


def _grow_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[list[int], list[int], np.ndarray, np.ndarray]:
    """Grow one tree level by level.

    Return each node's split feature and highest left-child bin, the leaf values, and each example's leaf index.
    """
    nodes, rows = np.zeros(bins.shape[1], np.intp), np.arange(bins.shape[1])
    features, split_bins = [], []
    for level in range(config.depth):
        left_sum, left_hess = (
            _cumulative_histograms(bins, nodes, 1 << level, values)
            for values in (residuals, hessians)
        )
        right_sum = left_sum[..., -1:] - left_sum
        right_hess = left_hess[..., -1:] - left_hess
        gains = left_sum**2 / (left_hess + config.penalty) + right_sum**2 / (
            right_hess + config.penalty
        )
        best_feature, best_bin = np.divmod(
            gains.reshape(1 << level, -1).argmax(axis=1), _BINS
        )
        nodes = 2 * nodes + (bins[best_feature[nodes], rows] > best_bin[nodes])
        features += best_feature.tolist()
        split_bins += best_bin.tolist()
    leaf_sum, leaf_hess = (
        np.bincount(nodes, values, 1 << config.depth)
        for values in (residuals, hessians)
    )
    return (
        features,
        split_bins,
        config.rate * leaf_sum / (leaf_hess + config.penalty),
        nodes,
    )


def _cumulative_histograms(
    bins: np.ndarray, nodes: np.ndarray, num_nodes: int, values: np.ndarray
) -> np.ndarray:
    """Return each node's cumulative sums of ``values`` over bins, with shape (node, feature, bin)."""
    histograms = [
        np.bincount(nodes * _BINS + feature_bins, values, num_nodes * _BINS)
        for feature_bins in bins
    ]
    return (
        np.reshape(histograms, (len(bins), num_nodes, _BINS))
        .swapaxes(0, 1)
        .cumsum(axis=2)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
