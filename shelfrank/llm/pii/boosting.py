"""Gradient-boosted oblivious trees for binary classification, with Platt calibration.

An oblivious tree uses the same split for all nodes on a level, so the split outcomes form the bits
of the leaf index, and a whole forest is evaluated with one comparison and one lookup.
"""

from typing import NamedTuple

import numpy as np

_TREES = 60
_DEPTH = 4
_LEARNING_RATE = 0.3
_RIDGE = 1.0
_SPLITS_PER_FEATURE = 32


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class Forest(NamedTuple):
    """Each tree's split `features` and thresholds (`cuts`) per level, and the values of its `leaves`."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of each sample."""
        leaf_ids = (samples[:, self.features] > self.cuts) @ (1 << np.arange(_DEPTH))
        return self.leaves[np.arange(_TREES), leaf_ids].sum(axis=1)


class Classifier(NamedTuple):
    """A forest with its Platt scaling `slope` and `shift`, and a decision `threshold` on the probability."""

    forest: Forest
    slope: float
    shift: float
    threshold: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each sample is positive."""
        return _sigmoid(self.slope * self.forest.margins(samples) + self.shift)


def _find_best_split(
    bins: np.ndarray, leaf_ids: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple:
    """Return the feature and bin with the highest split gain, summed over the current leaves."""
    shape = (leaf_ids.max() + 1, bins.shape[1], _SPLITS_PER_FEATURE)
    histogram_indices = (
        (leaf_ids[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + bins
    ).ravel()
    cum_residuals, cum_hessians = (
        np.bincount(histogram_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    left_gain = cum_residuals**2 / (cum_hessians + _RIDGE)
    right_gain = (cum_residuals[..., -1:] - cum_residuals) ** 2 / (
        cum_hessians[..., -1:] - cum_hessians + _RIDGE
    )
    return np.unravel_index((left_gain + right_gain).sum(axis=0).argmax(), shape[1:])


def fit_forest(samples: np.ndarray, labels: np.ndarray) -> Forest:
    """Fit a forest using histogram-based Newton boosting with logistic loss."""
    bin_edges = np.array(
        [
            np.quantile(np.unique(column), np.linspace(0, 1, _SPLITS_PER_FEATURE))
            for column in samples.T
        ]
    )
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)],
        axis=1,
    )
    forest = Forest(
        np.zeros((_TREES, _DEPTH), int),
        np.zeros((_TREES, _DEPTH)),
        np.zeros((_TREES, 2**_DEPTH)),
    )
    margins = np.zeros(len(samples))
    for tree in range(_TREES):
        probabilities = _sigmoid(margins)
        residuals, hessians, leaf_ids = (
            labels - probabilities,
            probabilities * (1 - probabilities),
            np.zeros(len(samples), int),
        )
        for level in range(_DEPTH):
            feature, split_bin = _find_best_split(bins, leaf_ids, residuals, hessians)
            forest.features[tree, level], forest.cuts[tree, level] = (
                feature,
                bin_edges[feature, split_bin],
            )
            leaf_ids |= (bins[:, feature] > split_bin) << level
        residual_sums, hessian_sums = (
            np.bincount(leaf_ids, values, 2**_DEPTH) for values in (residuals, hessians)
        )
        forest.leaves[tree] = _LEARNING_RATE * residual_sums / (hessian_sums + _RIDGE)
        margins += forest.leaves[tree, leaf_ids]
    return forest


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic slope and intercept, regularized towards (1, 0) so that they stay finite for separable classes."""
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    prior = np.array([1.0, 0.0])
    coefficients = prior.copy()
    for _ in range(40):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.eye(2)
        coefficients += 0.5 * np.linalg.solve(
            hessian, inputs.T @ (labels - probabilities) - (coefficients - prior)
        )
    return coefficients


def fit_classifier(
    samples: np.ndarray,
    labels: np.ndarray,
    holdout_mask: np.ndarray,
    min_precision: float,
) -> Classifier:
    """Fit a forest on the samples outside `holdout_mask`, and calibrate it on the holdout set.

    The decision threshold is the lowest, starting from 0.5, at which holdout precision reaches `min_precision`.
    If none qualifies, the threshold is infinite and every sample is classified as negative.
    """
    forest = fit_forest(samples[~holdout_mask], labels[~holdout_mask])
    classifier = Classifier(
        forest,
        *_fit_platt_scaling(
            forest.margins(samples[holdout_mask]), labels[holdout_mask]
        ),
        np.inf
    )
    probabilities = classifier.probabilities(samples[holdout_mask])
    for threshold in np.arange(0.5, 1, 0.01):
        accepted_labels = labels[holdout_mask][probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return classifier._replace(threshold=threshold)
    return classifier
