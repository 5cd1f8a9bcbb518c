"""A generalised additive model with pairwise interactions for binary classification.

The log-odds of a row are a sum of table lookups: one table per feature and one per selected
feature pair (Lou et al., "Accurate intelligible models with pairwise interactions", 2013).
The tables are fitted by cyclic gradient boosting of shallow trees with a small learning rate, so
that the contribution is spread across correlated features.
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

Term = tuple[int, ...]

_RIDGE = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with per-feature bin ``edges`` and ``tables`` of log-odds by term and bin."""

    edges: tuple[np.ndarray, ...]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of ``features``."""
        bin_indices = _binned(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bin_indices[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    n_bins: int = 32,
    n_rounds: int = 60,
    pairs: int = 6,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Boost the main effects for ``n_rounds``, then the top ``pairs`` interactions by gain.

    With no training rows, the model always predicts 0.5.
    """
    edges = tuple(_bin_edges(column, n_bins) for column in features.T)
    intercept = float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))
    booster = _Booster(_binned(features, edges), n_bins, labels, weights, intercept)

    main_effects = [(feature,) for feature in range(len(edges))]
    tables = booster.boost(main_effects, n_rounds, learning_rate)
    ranked_pairs = sorted(
        combinations(range(len(edges)), 2), key=lambda pair: -booster.tree(pair)[1]
    )
    tables |= booster.boost(ranked_pairs[:pairs], n_rounds, learning_rate)
    return AdditiveModel(edges, intercept, tables)


class _Booster:
    """Gradient boosting state: the binned training data and its current log-odds."""

    def __init__(
        self,
        bin_indices: list[np.ndarray],
        n_bins: int,
        labels: np.ndarray,
        weights: np.ndarray,
        intercept: float,
    ) -> None:
        self._binned = bin_indices
        self._bins = n_bins
        self._labels = labels
        self._weights = weights
        self._log_odds = np.full(len(labels), intercept)

    def boost(
        self, terms: list[Term], n_rounds: int, learning_rate: float
    ) -> dict[Term, np.ndarray]:
        """Fit one tree per term in each round and return the sum of each term's trees."""
        tables = {term: np.zeros((self._bins,) * len(term)) for term in terms}
        for _, term in product(range(n_rounds), terms):
            update = learning_rate * self.tree(term)[0]
            tables[term] += update
            self._log_odds += update.ravel()[self._cells(term)]
        return tables

    def tree(self, term: Term) -> tuple[np.ndarray, float]:
        """Fit the best tree with one split per feature of ``term``; return its table and gain."""
        shape = (self._bins,) * len(term)
        cell_indices = self._cells(term)
        probs = _sigmoid(self._log_odds)
        residual_hist, hessian_hist = (
            np.bincount(cell_indices, self._weights * values, np.prod(shape)).reshape(
                shape
            )
            for values in (self._labels - probs, probs * (1 - probs))
        )
        leaf_stats = {
            sides: (
                _leaf_sums(residual_hist, sides),
                _leaf_sums(hessian_hist, sides) + _RIDGE,
            )
            for sides in product((False, True), repeat=len(term))
        }
        gains = sum(residual**2 / hessian for residual, hessian in leaf_stats.values())
        best_splits = np.unravel_index(gains.argmax(), shape)

        table = np.zeros(shape)
        for sides, (residual, hessian) in leaf_stats.items():
            leaf = tuple(
                slice(split + 1, None) if is_right else slice(split + 1)
                for split, is_right in zip(best_splits, sides, strict=True)
            )
            table[leaf] = residual[best_splits] / hessian[best_splits]
        return table, float(gains[best_splits])

    def _cells(self, term: Term) -> np.ndarray:
        first, *rest = (self._binned[feature] for feature in term)
        return first * self._bins + rest[0] if rest else first


def _leaf_sums(histogram: np.ndarray, sides: tuple[bool, ...]) -> np.ndarray:
    """Sum the histogram over the leaf selected by ``sides``, for all candidate splits at once."""
    for axis, is_right in enumerate(sides):
        left_sums = histogram.cumsum(axis)
        histogram = (
            histogram.sum(axis, keepdims=True) - left_sums if is_right else left_sums
        )
    return histogram


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place bin edges midway between quantiles, so a gap between classes splits at its midpoint."""
    quantiles = (
        np.unique(np.quantile(values, np.linspace(0, 1, n_bins)))
        if len(values)
        else values
    )
    return (quantiles[1:] + quantiles[:-1]) / 2


def _binned(features: np.ndarray, edges: tuple[np.ndarray, ...]) -> list[np.ndarray]:
    return [
        np.searchsorted(bounds, col)
        for bounds, col in zip(edges, features.T, strict=True)
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
