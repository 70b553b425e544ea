"""A generalised additive model with pairwise interactions, trained by cyclic boosting of shallow trees.

See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions", KDD 2013.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularization, added to each leaf's Hessian sum to shrink the updates of leaves with few samples.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Binning and boosting hyperparameters."""

    bins: int = 64
    rounds: int = 50
    pairs: int = 8
    pair_bins: int = 8
    pair_rounds: int = 25
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one feature or a feature pair."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.cuts, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus one entry from each term's table."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        logits = np.full(len(samples), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(samples)]
        return _sigmoid(logits)


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a main effect per feature, then the pairwise interactions that best explain the residuals.

    If either class is missing, return an intercept-only model that predicts the smoothed positive rate.
    """
    num_positives = labels.sum()
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept)
    logits = np.full(len(labels), intercept)
    features = range(samples.shape[1])

    fine_edges = [_compute_bin_edges(column, params.bins) for column in samples.T]
    main_effects = [_empty_term((feature,), fine_edges) for feature in features]
    _boost_terms(
        main_effects,
        _fit_interval_tree,
        samples,
        labels,
        logits,
        params.rounds,
        params.learning_rate,
    )

    coarse_edges = [
        _compute_bin_edges(column, params.pair_bins) for column in samples.T
    ]
    interactions = [
        _empty_term(pair, coarse_edges) for pair in combinations(features, 2)
    ]
    interactions.sort(
        key=lambda term: -_quadrant_gains(
            *_gradient_histograms(term, term.cells(samples), labels, logits)
        ).max()
    )
    interactions = interactions[: params.pairs]
    _boost_terms(
        interactions,
        _fit_quadrant_tree,
        samples,
        labels,
        logits,
        params.pair_rounds,
        params.learning_rate,
    )
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Combine quantile edges for a feature's dense regions with equal-width edges for its sparse tails."""
    fractions = np.linspace(0, 1, num_bins + 1)[1:-1]
    return np.unique(
        [*np.quantile(values, fractions), *(values.min() + fractions * np.ptp(values))]
    )


def _empty_term(features: tuple[int, ...], edges_by_feature: list[np.ndarray]) -> Term:
    bin_edges = tuple(edges_by_feature[feature] for feature in features)
    return Term(features, bin_edges, np.zeros([len(edges) + 1 for edges in bin_edges]))


def _boost_terms(
    terms: list[Term],
    fit_tree: Callable,
    samples: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    num_rounds: int,
    learning_rate: float,
) -> None:
    """Run cyclic boosting: add a shallow tree to each term's table per round, updating ``logits`` in place."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term, strict=True):
            update = learning_rate * fit_tree(
                *_gradient_histograms(term, cells, labels, logits)
            )
            term.table[...] += update
            logits += update.ravel()[cells]


def _gradient_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> list[np.ndarray]:
    """Sum the log-likelihood's gradient (``slope``) and negative Hessian (``curvature``) per cell."""
    predicted = _sigmoid(logits)
    derivatives = (labels - predicted, predicted * (1 - predicted))
    return [
        np.bincount(cells, values, term.table.size).reshape(term.table.shape)
        for values in derivatives
    ]


def _fit_leaf(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return np.full(slope.shape, slope.sum() / (curvature.sum() + _L2_PENALTY))


def _fit_interval_tree(
    slope: np.ndarray, curvature: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a tree with up to ``2 ** depth`` leaves over one feature's bins, and return the per-bin updates."""
    if not depth:
        return _fit_leaf(slope, curvature)
    cum_grad = np.cumsum(slope)
    cum_hess = np.cumsum(curvature)
    split = 1 + np.argmax(
        cum_grad**2 / (cum_hess + _L2_PENALTY)
        + (cum_grad[-1] - cum_grad) ** 2 / (cum_hess[-1] - cum_hess + _L2_PENALTY)
    )
    if split == len(slope):
        return _fit_leaf(slope, curvature)
    children = (slice(split), slice(split, None))
    return np.concatenate(
        [
            _fit_interval_tree(slope[child], curvature[child], depth - 1)
            for child in children
        ]
    )


def _quadrant_gains(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting both features after each cell."""

    def quadrant_sums(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:, :]
        return np.array(
            [
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ]
        )

    return (quadrant_sums(slope) ** 2 / (quadrant_sums(curvature) + _L2_PENALTY)).sum(
        axis=0
    )


def _fit_quadrant_tree(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits each of two features once, and return the per-cell updates."""
    best_splits = np.unravel_index(
        np.argmax(_quadrant_gains(slope, curvature)), slope.shape
    )
    row_slices, column_slices = (
        (slice(split + 1), slice(split + 1, None)) for split in best_splits
    )
    return np.block(
        [
            [
                _fit_leaf(slope[row, column], curvature[row, column])
                for column in column_slices
            ]
            for row in row_slices
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
