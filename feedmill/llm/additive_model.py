"""A generalized additive model with pairwise interactions, trained by cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions",
2013. The log-odds are a sum of table lookups, with one table per binned feature and one per
selected feature pair. Shallow trees are fitted to one term at a time and added to its table.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularization added to each leaf's Hessian, which shrinks updates for leaves with few rows.
_RIDGE = 2.0
_TREE_DEPTH = 2
_GAP_CUTS = 4


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature, binned by that feature's `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose intercept and terms sum to the log-odds of the positive class."""

    intercept: float
    terms: tuple[Term, ...]

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    num_bins: int = 64,
    pairs: int = 8,
    num_pair_bins: int = 16,
    num_rounds: int = 50,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit a model to a feature matrix and labels in [0, 1]. With no samples, it predicts 0.5.

    Main effects are fitted first. Pairwise interactions are then ranked by the gain from one more
    tree, and the top `pairs` are fitted to the residuals.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)

    def fit_next_tree(term: Term, cell_indices: np.ndarray) -> tuple[np.ndarray, float]:
        probs = _sigmoid(log_odds)
        gradient, hessian = (
            np.bincount(cell_indices, weights, term.table.size).reshape(
                term.table.shape
            )
            for weights in (labels - probs, probs * (1 - probs))
        )
        updates = _fit_tree(np.stack((gradient, hessian), axis=-1), _TREE_DEPTH)
        return updates, float((updates * gradient).sum())

    def boost(terms: list[Term]) -> list[Term]:
        indices_by_term = [term.cells(samples) for term in terms]
        for _ in range(num_rounds):
            for term, cell_indices in zip(terms, indices_by_term):
                updates = learning_rate * fit_next_tree(term, cell_indices)[0]
                term.table[...] += updates
                log_odds[...] += updates.take(cell_indices)
        return terms

    main_effects = boost(_init_terms(samples, num_bins, order=1))
    candidates = _init_terms(samples, num_pair_bins, order=2)
    candidates.sort(key=lambda term: -fit_next_tree(term, term.cells(samples))[1])
    return AdditiveModel(intercept, (*main_effects, *boost(candidates[:pairs])))


def _init_terms(samples: np.ndarray, num_bins: int, order: int) -> list[Term]:
    """Create a zero-initialized term for every combination of `order` features."""
    edges = [_bin_edges(column, num_bins) for column in samples.T]
    terms = []
    for features in combinations(range(len(edges)), order):
        axes = tuple(edges[i] for i in features)
        terms.append(Term(features, axes, np.zeros([len(axis) + 1 for axis in axes])))
    return terms


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between distinct values, at the quantiles and in the widest gaps."""
    distinct = np.unique(column)
    quantiles = np.quantile(column, np.arange(num_bins) / num_bins, method="lower")
    widest_gap_idx = np.argsort(-np.diff(distinct), kind="stable")[:_GAP_CUTS]
    lower_idx = np.union1d(np.searchsorted(distinct, quantiles), widest_gap_idx)
    lower_idx = lower_idx[lower_idx + 1 < len(distinct)]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree and return each cell's Newton step. The last axis holds gradient and Hessian."""
    shape = histogram.shape[:-1]
    axes = [axis for axis, size in enumerate(shape) if size > 1]
    if not depth or not axes:
        gradient, hessian = histogram.reshape(-1, 2).sum(axis=0)
        return np.full(shape, gradient / (hessian + _RIDGE))
    gains = {
        axis: _split_gains(np.moveaxis(histogram, axis, 0), depth > 1) for axis in axes
    }
    axis = max(axes, key=lambda candidate: gains[candidate].max())
    children = np.split(histogram, [gains[axis].argmax() + 1], axis)
    return np.concatenate([_fit_tree(child, depth - 1) for child in children], axis)


def _split_gains(histogram: np.ndarray, look_ahead: bool) -> np.ndarray:
    """Return the gain of each candidate split along the first axis.

    With `look_ahead`, each side is also split at the best point on the other axis, if there is one.
    This detects interactions between features that are uninformative on their own.
    """

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums[..., 0] ** 2 / (sums[..., 1] + _RIDGE)

    grid = histogram.reshape(len(histogram), -1, 2)
    prefix_sums = (
        (grid if look_ahead else grid.sum(axis=1, keepdims=True)).cumsum(0).cumsum(1)
    )
    sides = prefix_sums[:-1], prefix_sums[-1:] - prefix_sums[:-1]
    return sum(
        (score_leaf(side) + score_leaf(side[:, -1:] - side)).max(axis=1)
        for side in sides
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
