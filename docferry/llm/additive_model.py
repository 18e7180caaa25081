"""A generalised additive model with pairwise interactions, based on Lou, Caruana, Gehrke and Hooker (KDD 2013).

A row's log odds are a sum of table lookups: one table per feature and one per selected feature pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for cyclic gradient boosting.

    Attributes:
        cycles: Number of boosting rounds. Each round adds one shallow tree to each term in turn.
        learning_rate: Shrinkage applied to each tree. A small value makes the fit insensitive to term order.
        bins, pair_bins: Maximum quantile bins per feature for main effects and interactions, respectively.
        pairs: Number of pairwise interaction terms.
        ridge: L2 regularisation strength, which shrinks the values of leaves with few rows.
    """

    cycles: int = 120
    learning_rate: float = 0.05
    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    ridge: float = 3.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds, indexed by the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, col])
            for col, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return logistic(log_odds)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects by boosting, then the pairwise interactions that best explain the residuals.

    If either class is missing, return an intercept-only model of the positive rate with add-one smoothing.
    """
    num_positives = int(labels.sum())
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, ())
    booster = _Booster(rows, labels, intercept, config)
    features = range(rows.shape[1])

    main_edges = [
        _compute_bin_edges(rows[:, feature], config.bins) for feature in features
    ]
    main_effects = [Term.blank((feature,), main_edges) for feature in features]
    booster.boost(main_effects)

    pair_edges = [
        _compute_bin_edges(rows[:, feature], config.pair_bins) for feature in features
    ]
    candidates = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
    interactions = sorted(
        candidates, key=lambda term: -booster.best_tree(term, term.cells(rows))[0]
    )[: config.pairs]
    booster.boost(interactions)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges midway between each quantile and the next larger distinct value."""
    distinct = np.unique(values)
    lower_indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, max_bins) / max_bins, method="lower")
    )
    lower_indices = np.unique(np.minimum(lower_indices, len(distinct) - 2))
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


class _Booster:
    """Newton boosting on the logistic loss. Trees are fitted to per-bin histograms rather than individual rows."""

    def __init__(
        self,
        rows: np.ndarray,
        labels: np.ndarray,
        intercept: float,
        config: BoostingConfig,
    ):
        self._rows = rows
        self._labels = labels
        self._boosting = config
        self._log_odds = np.full(len(labels), intercept)

    def boost(self, terms: Sequence[Term]) -> None:
        term_cells = [(term, term.cells(self._rows)) for term in terms]
        for _ in range(self._boosting.cycles):
            for term, cells in term_cells:
                step = self._boosting.learning_rate * self.best_tree(term, cells)[1]
                term.table[...] += step
                self._log_odds += step.ravel()[cells]

    def best_tree(self, term: Term, cells: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the gain and per-bin values of the best two-split tree. A pair term splits once on each feature."""
        probs = (1 + np.tanh(self._log_odds / 2)) / 2
        grad_hess = (self._labels - probs, probs * (1 - probs))
        hist = np.stack(
            [
                np.bincount(cells, stat, term.table.size).reshape(term.table.shape)
                for stat in grad_hess
            ]
        )
        leaf_sums = (
            _three_way_split_sums(hist)
            if term.table.ndim == 1
            else _quadrant_sums(hist)
        )
        leaf_values = leaf_sums[:, 0] / (leaf_sums[:, 1] + self._boosting.ridge)
        gains = (leaf_sums[:, 0] * leaf_values).sum(axis=0)
        first_split, second_split = np.unravel_index(gains.argmax(), gains.shape)
        bin_indices = np.indices(term.table.shape)
        leaf_indices = (bin_indices[0] > first_split) * term.table.ndim + (
            bin_indices[-1] > second_split
        )
        return (
            gains[first_split, second_split],
            leaf_values[leaf_indices, first_split, second_split],
        )


def _three_way_split_sums(hist: np.ndarray) -> np.ndarray:
    """Return the histogram sums below, between and above every pair of splits. Each split falls after a bin."""
    prefix_sums = hist.cumsum(axis=1)
    splits = np.indices((hist.shape[1],) * 2)
    lower = prefix_sums[:, splits.min(axis=0)]
    upper = prefix_sums[:, splits.max(axis=0)]
    return np.stack([lower, upper - lower, prefix_sums[:, -1, None, None] - upper])


def _quadrant_sums(hist: np.ndarray) -> np.ndarray:
    """Return the four quadrant sums, in row-major order, for every split after a row and a column of bins."""
    top_left = hist.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left]
    )
