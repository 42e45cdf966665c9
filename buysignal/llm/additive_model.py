"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of table lookups: one table per feature and one per selected feature pair. The tables are
fitted by cyclic gradient boosting of shallow trees, with a low learning rate so that no single term dominates.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``penalty`` is the L2 regularization term, which shrinks leaves with few rows."""

    bins: int = 32
    cycles: int = 80
    pairs: int = 8
    pair_cycles: int = 30
    rate: float = 0.08
    penalty: float = 5.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``edges`` holds the bin edges; ``terms`` maps one or two feature indices to per-bin log-odds."""

    intercept: float
    edges: list[np.ndarray]
    terms: dict[tuple[int, ...], np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.terms.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model on binary labels. With only one class it always predicts that class; with no rows it predicts 1."""
    if len(np.unique(labels)) < 2:
        return AdditiveModel(np.inf if labels.all() else -np.inf, [], {})
    edges = [_compute_bin_edges(values, config.bins) for values in features.T]
    bins = _bin_features(features, edges)
    intercept = float(np.log(labels.mean() / (1 - labels.mean())))
    log_odds = np.full(len(labels), intercept)
    terms = {}

    def flatten_bins(term: tuple[int, ...]) -> tuple[np.ndarray, tuple[int, ...]]:
        shape = tuple(len(edges[feature]) + 1 for feature in term)
        return np.ravel_multi_index([bins[feature] for feature in term], shape), shape

    def build_histograms(
        flat_bins: np.ndarray, shape: tuple[int, ...], probs: np.ndarray
    ) -> np.ndarray:
        weights = (labels - probs, probs * (1 - probs))
        return np.stack(
            [
                np.bincount(flat_bins, weight, np.prod(shape)).reshape(shape)
                for weight in weights
            ]
        )

    def boost(
        selected_terms: list[tuple[int, ...]], cycles: int, fit_tree: Callable
    ) -> None:
        layouts = {term: flatten_bins(term) for term in selected_terms}
        for _ in range(cycles):
            for term, (flat_bins, shape) in layouts.items():
                step = (
                    config.rate
                    * fit_tree(
                        build_histograms(flat_bins, shape, _sigmoid(log_odds)),
                        config.penalty,
                    )[1]
                )
                terms[term] = terms.get(term, 0) + step
                log_odds[:] += step.ravel()[flat_bins]

    nonconstant_features = [
        feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
    ]
    boost(
        [(feature,) for feature in nonconstant_features],
        config.cycles,
        _fit_interval_tree,
    )
    probs = _sigmoid(log_odds)
    pair_gains = {
        pair: _fit_quadrant_tree(
            build_histograms(*flatten_bins(pair), probs), config.penalty
        )[0]
        for pair in combinations(nonconstant_features, 2)
    }
    boost(
        sorted(pair_gains, key=pair_gains.get, reverse=True)[: config.pairs],
        config.pair_cycles,
        _fit_quadrant_tree,
    )
    return AdditiveModel(intercept, edges, terms)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return quantile bin edges, each shifted halfway to the next value so it falls in any gap between classes."""
    uniques = np.unique(values)
    lower_idx = np.unique(
        np.searchsorted(
            uniques, np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        )
    )
    lower_idx = (
        lower_idx[lower_idx < len(uniques) - 1]
        if len(uniques) > n_bins
        else np.arange(len(uniques) - 1)
    )
    return (uniques[lower_idx] + uniques[lower_idx + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T)
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -40, 40)))


def _select_best_tree(
    leaves: list[np.ndarray], penalty: float, valid_splits: np.ndarray | bool
) -> tuple[float, tuple, np.ndarray]:
    """Return the best candidate tree's gain, splits and leaf values, given per-leaf gradient and Hessian sums."""
    gradient, hessian = np.stack(np.broadcast_arrays(*leaves), axis=1)
    values = gradient / (hessian + penalty)
    gains = np.where(valid_splits, (gradient * values).sum(axis=0), -1)
    splits = np.unravel_index(gains.argmax(), gains.shape)
    return gains[splits], splits, values[(slice(None), *splits)]


def _fit_interval_tree(
    histogram: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit the best three-leaf tree on one feature and return its gain and per-bin values."""
    cumulative = histogram.cumsum(axis=1)
    bins = np.arange(histogram.shape[1])
    low_sum = cumulative[:, :, None]
    high_sum = cumulative[:, None, :]
    total = cumulative[:, -1:, None]
    gain, (low, high), values = _select_best_tree(
        [low_sum, high_sum - low_sum, total - high_sum], penalty, bins[:, None] <= bins
    )
    return gain, values[(bins > low).astype(int) + (bins > high)]


def _fit_quadrant_tree(
    histogram: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features and return its gain and values per bin pair."""
    cumulative = histogram.cumsum(axis=1).cumsum(axis=2)
    row_sums = cumulative[:, :, -1:]
    column_sums = cumulative[:, -1:, :]
    total = cumulative[:, -1:, -1:]
    leaves = [
        cumulative,
        row_sums - cumulative,
        column_sums - cumulative,
        total - row_sums - column_sums + cumulative,
    ]
    gain, (row_split, column_split), values = _select_best_tree(leaves, penalty, True)
    row, column = np.indices(histogram.shape[1:])
    return gain, values[2 * (row > row_split) + (column > column_split)]
