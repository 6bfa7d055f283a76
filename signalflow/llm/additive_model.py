"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke, Hooker, 2013).

The log odds are a sum of lookup tables, one per binned feature and one per selected feature pair.
Training uses cyclic gradient boosting: each step fits a shallow tree over one table's bins.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

from signalflow.llm.logistic import sigmoid

FEATURE_BINS = 64
PAIR_BINS = 32
TREE_DEPTH = 2
LEARNING_RATE = 0.1

# L2 regularisation added to each leaf's Hessian, to shrink updates for leaves with little data.
RIDGE = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def binned(cls, rows: np.ndarray, features: tuple[int, ...], num_bins: int) -> Self:
        edges = tuple(
            _compute_bin_edges(rows[:, feature], num_bins) for feature in features
        )
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        num_rounds: int = 60,
        pairs: int = 6,
    ) -> Self:
        """Fit the main effects, then the `pairs` interactions that best explain the residuals.

        With no training rows, the model always predicts a probability of 0.5.
        """
        intercept = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
        logits = np.full(len(rows), intercept)

        def build_histograms(term: Term, cell_indices: np.ndarray) -> list[np.ndarray]:
            probs = sigmoid(logits)
            return [
                np.bincount(cell_indices, weights * stat, term.table.size).reshape(
                    term.table.shape
                )
                for stat in (labels - probs, probs * (1 - probs))
            ]

        def boost(terms: list[Term]) -> list[Term]:
            for term, cell_indices in [
                (term, term.cells(rows)) for term in terms
            ] * num_rounds:
                update = LEARNING_RATE * _fit_shallow_tree(
                    *build_histograms(term, cell_indices)
                )
                term.table[...] += update
                logits[...] += update.ravel()[cell_indices]
            return terms

        def compute_gain(term: Term) -> float:
            gradient, hessian = build_histograms(term, term.cells(rows))
            return (gradient * _fit_shallow_tree(gradient, hessian)).sum()

        features = range(rows.shape[1])
        main_effects = boost(
            [Term.binned(rows, (feature,), FEATURE_BINS) for feature in features]
        )
        candidates = [
            Term.binned(rows, pair, PAIR_BINS) for pair in combinations(features, 2)
        ]
        return cls(
            intercept,
            main_effects
            + boost(sorted(candidates, key=compute_gain, reverse=True)[:pairs]),
        )

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each feature row."""
        contributions = (term.table.ravel()[term.cells(rows)] for term in self.terms)
        return sigmoid(self.intercept + sum(contributions))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    num_gaps = num_bins // 8
    quantiles = np.cumsum(counts)[:-1] * (num_bins - num_gaps) // max(len(values), 1)
    edge_indices = np.union1d(
        np.flatnonzero(np.diff(quantiles, prepend=0)),
        np.argsort(-np.diff(distinct), kind="stable")[:num_gaps],
    )
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


def _fit_shallow_tree(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Fit a shallow tree and return the Newton step for each cell's leaf.

    A single feature is split greedily to `TREE_DEPTH`. A pair is split once along each axis, with
    both splits chosen jointly because neither may reveal the interaction on its own.
    """
    histograms = np.stack([gradient, hessian])
    leaf_ids = (
        _split_intervals(histograms, TREE_DEPTH)
        if gradient.ndim == 1
        else _split_quadrants(histograms)
    )
    leaf_gradient, leaf_hessian = (
        np.bincount(leaf_ids.ravel(), hist.ravel()) for hist in histograms
    )
    return (leaf_gradient / (leaf_hessian + RIDGE))[leaf_ids]


def _split_gain(*leaf_stats: np.ndarray) -> np.ndarray:
    return sum(gradient**2 / (hessian + RIDGE) for gradient, hessian in leaf_stats)


def _split_intervals(histograms: np.ndarray, depth: int) -> np.ndarray:
    if not depth or histograms.shape[1] == 1:
        return np.zeros(histograms.shape[1], int)
    left_sums = histograms.cumsum(axis=1)
    split_index = (
        _split_gain(left_sums, left_sums[:, -1:] - left_sums)[:-1].argmax() + 1
    )
    children = enumerate(np.split(histograms, [split_index], axis=1))
    return np.concatenate(
        [2 * _split_intervals(child, depth - 1) + i for i, child in children]
    )


def _split_quadrants(histograms: np.ndarray) -> np.ndarray:
    top_left = histograms.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:]
    total = top_left[:, -1:, -1:]
    gains = _split_gain(
        top_left, top - top_left, left - top_left, total - top - left + top_left
    )
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    row_indices, col_indices = np.indices(gains.shape)
    return 2 * (row_indices > split_row) + (col_indices > split_col)
