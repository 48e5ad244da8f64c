"""Gradient-boosted trees with isotonic calibration, for bounded-size datasets with a few dense features."""

from dataclasses import dataclass

import numpy as np

TREES, DEPTH, BINS = 40, 3, 32
LEARNING_RATE, RIDGE, MIN_LEAF_ROWS = 0.3, 1.0, 3
# Minimum split gain, set above what the best of many candidate splits would gain by chance.
SPLIT_COST = 6.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree stored by level. A row goes right if its feature exceeds the node's threshold."""

    features: list[np.ndarray]
    cuts: list[np.ndarray]
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(rows), np.int64)
        row_idx = np.arange(len(rows))
        for features, thresholds in zip(self.features, self.cuts, strict=True):
            nodes = 2 * nodes + (rows[row_idx, features[nodes]] > thresholds[nodes])
        return self.leaves[nodes]


class BoostedTrees:
    """A histogram-based gradient boosting classifier trained with logistic loss."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self._prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        self._trees = []
        thresholds = np.stack([_compute_split_points(column) for column in rows.T])
        bins = np.stack(
            [
                np.searchsorted(bin_edges, column)
                for bin_edges, column in zip(thresholds, rows.T, strict=True)
            ]
        )
        margins = np.full(len(rows), self._prior)
        for _ in range(TREES):
            probs = 1 / (1 + np.exp(-margins))
            self._trees.append(
                _fit_tree(bins, thresholds, labels - probs, probs * (1 - probs))
            )
            margins += self._trees[-1].predict(rows)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class."""
        return self._prior + sum(tree.predict(rows) for tree in self._trees)


class CalibratedTrees:
    """Boosted trees with probabilities calibrated by isotonic regression on out-of-fold margins."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, folds: np.ndarray):
        self._trees = BoostedTrees(rows, labels)
        oof_margins = np.zeros(len(rows))
        for fold in np.unique(folds):
            in_fold = folds == fold
            oof_margins[in_fold] = BoostedTrees(
                rows[~in_fold], labels[~in_fold]
            ).margins(rows[in_fold])
        self._margins, self._chances = fit_isotonic(oof_margins, labels)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class, or 0 if the training set was empty."""
        if not len(self._margins):
            return np.zeros(len(rows))
        return np.interp(self._trees.margins(rows), self._margins, self._chances)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) and return each pool's mean score and mean label, both strictly increasing."""
    distinct_scores, score_idx, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for pool in np.column_stack(
        [counts, distinct_scores * counts, np.bincount(score_idx, labels)]
    ):
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.reshape(pools, (-1, 3)).T
    return score_sums / counts, label_sums / counts


def _compute_split_points(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values, sampled most densely at the low end and padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= BINS:
        midpoints = midpoints[
            np.unique(
                (np.linspace(0, 1, BINS - 1) ** 2 * (len(midpoints) - 1)).astype(int)
            )
        ]
    return np.concatenate([midpoints, np.full(BINS - len(midpoints), np.inf)])


def _fit_tree(
    bins: np.ndarray,
    thresholds: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Tree:
    nodes, row_idx = np.zeros(len(residuals), np.int64), np.arange(len(residuals))
    split_features, split_thresholds = [], []
    for num_nodes in 2 ** np.arange(DEPTH):
        histogram_idx = nodes * BINS + bins
        residual_sums, hessian_sums, counts = (
            _sum_split_weights(histogram_idx, weights, num_nodes)
            for weights in (residuals, hessians, None)
        )
        gains = (residual_sums**2 / (hessian_sums + RIDGE)).sum(axis=0)
        # The last threshold sends all rows left, so it represents not splitting the node.
        gains[..., :-1] -= np.where(
            counts.min(axis=0)[..., :-1] < MIN_LEAF_ROWS, np.inf, SPLIT_COST
        )
        features, split_bins = np.divmod(
            gains.reshape(num_nodes, -1).round(9).argmax(axis=1), BINS
        )
        split_features.append(features)
        split_thresholds.append(thresholds[features, split_bins])
        nodes = 2 * nodes + (bins[features[nodes], row_idx] > split_bins[nodes])
    residual_sums, hessian_sums = (
        np.bincount(nodes, weights, 2**DEPTH) for weights in (residuals, hessians)
    )
    return Tree(
        split_features,
        split_thresholds,
        LEARNING_RATE * residual_sums / (hessian_sums + RIDGE),
    )


def _sum_split_weights(
    histogram_idx: np.ndarray, weights: np.ndarray | None, num_nodes: int
) -> np.ndarray:
    """Sum the row weights left and right of each candidate split, indexed by (side, node, feature, threshold)."""
    histograms = [
        np.bincount(indices, weights, num_nodes * BINS).reshape(num_nodes, BINS)
        for indices in histogram_idx
    ]
    left = np.stack(histograms, axis=1).cumsum(axis=2)
    return np.stack([left, left[..., -1:] - left])
