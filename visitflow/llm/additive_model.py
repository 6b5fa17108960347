"""A generalised additive model with pairwise interactions, stored as lookup tables.

See Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013). Cyclic boosting
fits shallow trees to one feature at a time and accumulates them in that feature's table. The
feature pairs that best explain the residuals are then fitted in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularization added to each leaf's Hessian sum, which limits updates for leaves with few rows.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """Models log-odds as ``intercept`` plus one entry per table, indexed by its feature bins."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _logistic(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    max_bins: int = 64,
    num_rounds: int = 100,
    pairs: int = 4,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit a model to 0/1 labels using logistic loss. With no training rows, it predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(
        [_bin_edges(values, max_bins) for values in features.T], intercept, {}
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def build_histogram(term: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's cell in the term's table, and residual and Hessian sums per cell."""
        shape = tuple(len(model.edges[feature]) + 1 for feature in term)
        cells = np.ravel_multi_index([bins[feature] for feature in term], shape)
        probs = _logistic(log_odds)
        row_stats = (labels - probs, probs * (1 - probs))
        sums = [
            np.bincount(cells, stat, np.prod(shape)).reshape(shape)
            for stat in row_stats
        ]
        return cells, np.stack(sums, axis=-1)

    def boost(terms: list[tuple[int, ...]], rounds: int) -> None:
        for term in terms * rounds:
            cells, sums = build_histogram(term)
            step = learning_rate * _fit_tree(sums, depth=2)
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step.ravel()[cells]

    splittable = [feature for feature, edges in enumerate(model.edges) if len(edges)]
    boost([(feature,) for feature in splittable], num_rounds)
    pair_gains = {
        pair: _quadrant_gains(build_histogram(pair)[1]).max()
        for pair in combinations(splittable, 2)
    }
    boost(sorted(pair_gains, key=pair_gains.get, reverse=True)[:pairs], num_rounds // 2)
    return model


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute quantile bin edges, placed at midpoints between adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    quantiles = np.arange(1, max_bins) * len(values) / max_bins
    lower_indices = np.unique(np.searchsorted(np.cumsum(counts), quantiles))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + _L2_PENALTY)


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    """Compute the total four-leaf gain for every pair of split points, one per feature."""
    cum_sums = sums.cumsum(axis=0).cumsum(axis=1)
    corner = cum_sums[:-1, :-1]
    rows = cum_sums[:-1, -1:]
    columns = cum_sums[-1:, :-1]
    total = cum_sums[-1, -1]
    leaves = (corner, rows - corner, columns - corner, total - rows - columns + corner)
    return sum(map(_gain, leaves))


def _fit_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a regression tree that alternates split features and return each cell's Newton step."""
    shape = sums.shape[:-1]
    axis = depth % len(shape)
    marginal_sums = np.moveaxis(sums, axis, 0).reshape(shape[axis], -1, 2).sum(axis=1)
    total = marginal_sums.sum(axis=0)
    if depth == 0 or shape[axis] == 1:
        return np.full(shape, total[0] / (total[1] + _L2_PENALTY))
    if len(shape) == 2 and axis == 0:
        # Interaction gain appears only after both splits, so choose the first with lookahead.
        gains = _quadrant_gains(sums).max(axis=1)
    else:
        left = marginal_sums.cumsum(axis=0)[:-1]
        gains = _gain(left) + _gain(total - left)
    children = np.split(sums, [gains.argmax() + 1], axis=axis)
    return np.concatenate(
        [_fit_tree(child, depth - 1) for child in children], axis=axis
    )
