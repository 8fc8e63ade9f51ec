"""Gradient-boosted trees and isotonic calibration, fitted on a size-limited dense feature matrix."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loanloom.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.25
    bins: int = 32
    l2: float = 2.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order; a value above a node's threshold goes right."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample."""
        nodes = np.zeros(len(samples), int)
        row_indices = np.arange(len(samples))
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (samples[row_indices, self.features[nodes]] > self.thresholds[nodes])
            )
        return self.leaves[nodes - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble that predicts the log-odds of the positive class."""

    prior: float
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, params=BoostingParams()
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss, with histogram-based split finding."""
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        if not len(samples):
            return cls(prior, ())
        bin_edges = np.array(
            [_compute_bin_edges(column, params.bins) for column in samples.T]
        )
        binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        margins, trees = np.full(len(samples), prior), []
        for _ in range(params.trees):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(
                    binned, bin_edges, labels - probs, probs * (1 - probs), params
                )
            )
            margins += trees[-1].predict(samples)
        return cls(prior, tuple(trees))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample."""
        return sum(
            (tree.predict(samples) for tree in self.trees),
            np.full(len(samples), self.prior),
        )


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute upper bin edges at midpoints between distinct values.

    Half come from quantiles of the rows above the minimum, half from those of the distinct values.
    """
    unique_values = np.unique(column)
    midpoints = np.append((unique_values[:-1] + unique_values[1:]) / 2, np.inf)
    quantile_levels = np.linspace(0, 1, num_bins // 2, endpoint=False)
    above_min = column[column > unique_values[0]] if len(unique_values) > 1 else column
    quantiles = np.append(
        np.quantile(unique_values, quantile_levels),
        np.quantile(above_min, quantile_levels[:-1]),
    )
    edges = np.unique(midpoints[np.searchsorted(unique_values, quantiles)])
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _grow_tree(binned, bin_edges, residuals, hessians, params: BoostingParams) -> Tree:
    nodes, row_indices = np.zeros(len(residuals), int), np.arange(len(residuals))
    features, thresholds = [], []
    for level in range(params.depth):
        hist_indices, hist_size = binned + nodes * params.bins, 2**level * params.bins
        residual_sums, hessian_sums = (
            np.array(
                [np.bincount(indices, values, hist_size) for indices in hist_indices]
            )
            .reshape(len(binned), 2**level, params.bins)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        gain = residual_sums**2 / (hessian_sums + params.l2)
        gain += (residual_sums[..., -1:] - residual_sums) ** 2 / (
            hessian_sums[..., -1:] - hessian_sums + params.l2
        )
        best_split = gain.transpose(1, 0, 2).reshape(2**level, -1).argmax(axis=1)
        feature, last_left_bin = np.divmod(best_split, params.bins)
        features.append(feature)
        thresholds.append(bin_edges[feature, last_left_bin])
        nodes = 2 * nodes + (binned[feature[nodes], row_indices] > last_left_bin[nodes])
    residual_sums, hessian_sums = (
        np.bincount(nodes, v, 2**params.depth) for v in (residuals, hessians)
    )
    leaves = params.learning_rate * residual_sums / (hessian_sums + params.l2)
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaves)


@dataclass(frozen=True)
class IsotonicCalibrator:
    """An increasing, piecewise linear mapping from model margins to observed positive rates."""

    margins: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit with the pool adjacent violators algorithm. With no samples, every rate is 0."""
        if not len(margins):
            return cls(np.zeros(1), np.zeros(1))
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float]] = []
        for count, positives, margin_sum in zip(
            counts, np.bincount(inverse, labels), unique_margins * counts
        ):
            while pools and pools[-1][1] * count >= positives * pools[-1][0]:
                prev_count, prev_positives, prev_margin_sum = pools.pop()
                count = count + prev_count
                positives = positives + prev_positives
                margin_sum += prev_margin_sum
            pools.append((count, positives, margin_sum))
        count, positives, margin_sum = np.array(pools).T
        return cls(margin_sum / count, positives / count)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.rates)
