"""Gradient-boosted decision trees for binary classification (Friedman, 2001), with probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from portalyard.llm.logistic import sigmoid

_BINS = 48
_L2_PENALTY = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each feature row."""
        tree_indices = np.arange(len(self.features))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.limits[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - n_internal_nodes].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 50,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees sequentially to minimize logistic loss, using Newton steps and histogram-based splits."""
    n_samples, n_features = samples.shape
    edges = np.stack([_bin_edges(column) for column in samples.T])
    binned = np.column_stack(
        [
            column_edges.searchsorted(column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    flat_bins = binned + _BINS * np.arange(n_features)
    margins, trees = np.zeros(n_samples), []
    for _ in range(n_trees):
        predicted = sigmoid(margins)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        nodes = np.zeros(n_samples, np.int64)
        split_features = []
        split_thresholds = []
        for level in range(depth):
            shape = (1 << level, n_features, _BINS)
            histogram_indices = (
                nodes[:, None] * (n_features * _BINS) + flat_bins
            ).ravel()
            cum_residual, cum_hessian = (
                np.bincount(
                    histogram_indices, np.repeat(values, n_features), np.prod(shape)
                )
                .reshape(shape)
                .cumsum(axis=2)
                for values in (residuals, hessians)
            )
            gain = cum_residual**2 / (cum_hessian + _L2_PENALTY) + (
                cum_residual[..., -1:] - cum_residual
            ) ** 2 / (cum_hessian[..., -1:] - cum_hessian + _L2_PENALTY)
            best_feature, best_bin = np.divmod(
                gain.reshape(shape[0], -1).argmax(axis=1), _BINS
            )
            split_features.append(best_feature)
            split_thresholds.append(edges[best_feature, best_bin])
            nodes = 2 * nodes + (
                binned[np.arange(n_samples), best_feature[nodes]] > best_bin[nodes]
            )
        leaf_values = (
            learning_rate
            * np.bincount(nodes, residuals, 1 << depth)
            / (np.bincount(nodes, hessians, 1 << depth) + _L2_PENALTY)
        )
        margins += leaf_values[nodes]
        trees.append(
            (
                np.concatenate(split_features),
                np.concatenate(split_thresholds),
                leaf_values,
            )
        )
    return BoostedTrees(*map(np.stack, zip(*trees)))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the inclusive upper edges of quantile bins over a column's distinct values."""
    return np.append(
        np.quantile(np.unique(column), np.linspace(0, 1, _BINS - 1), method="nearest"),
        np.inf,
    )


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt scaling; Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * predicted * (1 - predicted)
        ) @ design_matrix + np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (targets - predicted)
        )
    return coefficients


def threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that reaches ``precision`` on held-out rows, or infinity if none."""
    for threshold in (0.5, *np.unique(probabilities[probabilities > 0.5])):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return float(threshold)
    return np.inf
