"""Calibrated gradient-boosted trees, constrained to be non-decreasing in every feature, for in-memory samples.

Spark's built-in boosted trees support neither monotonic constraints nor leaf regularization. With few labels they
overfit, and can score an empty text as being as toxic as an insult.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_NUM_FOLDS = 4
_LEAF_PENALTY = 1.0
_LEAST_GAIN = 1.0
_LARGEST_STEP = 4.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per array row. At node ``n``, values above the threshold go to child ``2n + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of each sample, excluding the base-rate intercept."""
        tree_idx = np.arange(len(self.leaves))
        sample_idx = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), len(tree_idx)), int)
        for _ in range(self.features.shape[1].bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[sample_idx, self.features[tree_idx, nodes]]
                    > self.thresholds[tree_idx, nodes]
                )
            )
        return self.leaves[tree_idx, nodes - self.features.shape[1]].sum(axis=1)


@dataclass(frozen=True)
class CalibratedClassifier:
    """A tree ensemble with a calibration curve that maps ``margins`` to ``probabilities``."""

    trees: TreeEnsemble
    margins: np.ndarray
    probabilities: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.margins(samples), self.margins, self.probabilities)


def fit_classifier(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.3,
) -> CalibratedClassifier:
    """Fit an ensemble on all samples and calibrate it on out-of-fold margins."""
    folds = np.arange(len(samples)) % _NUM_FOLDS
    oof_margins = np.zeros(len(samples))
    for fold in range(_NUM_FOLDS):
        fold_model = fit_trees(
            samples[folds != fold], labels[folds != fold], trees, depth, learning_rate
        )
        oof_margins[folds == fold] = fold_model.margins(samples[folds == fold])
    return CalibratedClassifier(
        fit_trees(samples, labels, trees, depth, learning_rate),
        *fit_isotonic_regression(oof_margins, labels),
    )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
) -> TreeEnsemble:
    """Fit an ensemble by Newton boosting on the logistic loss, using histogram-based split finding."""
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)],
        np.uint8,
    )
    num_internal = 2**depth - 1
    ensemble = TreeEnsemble(
        np.zeros((trees, num_internal), int),
        np.full((trees, num_internal), np.inf),
        np.zeros((trees, num_internal + 1)),
    )
    margins = np.full(
        len(samples), np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    )
    for tree in range(trees):
        probabilities = 1 / (1 + np.exp(-margins))
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        # Each split also divides the allowed range of leaf values between its subtrees, which enforces monotonicity.
        stack = [(0, np.arange(len(samples)), -_LARGEST_STEP, _LARGEST_STEP)]
        while stack:
            node, sample_idx, low, high = stack.pop()
            if node >= num_internal:
                step = (
                    learning_rate
                    * _compute_leaf_value(
                        residuals[sample_idx].sum(),
                        hessians[sample_idx].sum(),
                        low,
                        high,
                    )[0]
                )
                ensemble.leaves[tree, node - num_internal] = step
                margins[sample_idx] += step
            elif split := _find_best_split(
                bins[:, sample_idx],
                residuals[sample_idx],
                hessians[sample_idx],
                low,
                high,
            ):
                feature, split_bin, midpoint = split
                ensemble.features[tree, node], ensemble.thresholds[tree, node] = (
                    feature,
                    bin_edges[feature, split_bin],
                )
                right_mask = bins[feature, sample_idx] > split_bin
                stack += [
                    (2 * node + 1, sample_idx[~right_mask], low, midpoint),
                    (2 * node + 2, sample_idx[right_mask], midpoint, high),
                ]
            else:
                stack.append((2 * node + 1, sample_idx, low, high))
    return ensemble


def fit_isotonic_regression(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators (PAVA) and return each pool's mean margin and mean label, or (0, 0) for empty input."""
    values, group_ids, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for pool in np.column_stack(
        [values * counts, np.bincount(group_ids, labels), counts]
    ):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    margin_sums, label_sums, sizes = np.array(pools or [(0, 0, 1)]).T
    return margin_sums / sizes, label_sums / sizes


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Space bin edges evenly over the distinct values, so that rare but informative ranges get enough bins."""
    values = np.unique(column)
    candidate_edges = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return candidate_edges[
        np.linspace(0, len(candidate_edges) - 1, _NUM_BINS).round().astype(int)
    ]


def _compute_leaf_value(
    residual_sum: np.ndarray, hessian_sum: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the clipped leaf value and its gain (twice the loss reduction)."""
    value = np.clip(residual_sum / (hessian_sum + _LEAF_PENALTY), low, high)
    return value, 2 * residual_sum * value - (hessian_sum + _LEAF_PENALTY) * value**2


def _find_best_split(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    low: float,
    high: float,
) -> tuple[int, int, float] | None:
    """Return the best split as (feature, last left bin, midpoint of child values), or None if its gain is too low."""
    histograms = np.array(
        [
            [np.bincount(column, values, _NUM_BINS) for column in bins]
            for values in (residuals, hessians)
        ]
    )
    left_sums = histograms.cumsum(axis=2)
    totals = histograms.sum(axis=2, keepdims=True)
    (left, left_gain), (right, right_gain) = _compute_leaf_value(
        *left_sums, low, high
    ), _compute_leaf_value(*(totals - left_sums), low, high)
    gains = np.where(
        left < right,
        left_gain + right_gain - _compute_leaf_value(*totals, low, high)[1],
        0,
    )
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*best, (left[best] + right[best]) / 2) if gains[best] > _LEAST_GAIN else None
    )
