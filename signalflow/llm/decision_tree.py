"""A binary decision tree classifier for small datasets, grown greedily by Gini impurity."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A tree node: either a leaf predicting `label` or a feature split with two subtrees."""

    label: bool
    feature: int = 0
    threshold: float = 0.0
    sides: tuple[Self, ...] = ()

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        first: Sequence[int] = (),
        max_depth: int = 10,
        min_samples_leaf: int = 3,
    ) -> Self:
        """Fit a tree, preferring the features in `first` whenever they offer a valid split.

        Ties between splits go to the lowest feature index. Ties between labels resolve to True.
        """
        n_rows, n_pos = len(labels), labels.sum()
        leaf = cls(bool(2 * n_pos >= n_rows))
        if not max_depth or n_pos in (0, n_rows):
            return leaf
        order = np.argsort(rows, axis=0, kind="stable")
        sorted_values = np.take_along_axis(rows, order, axis=0).T
        n_left = np.arange(1, n_rows)
        pos_left = labels[order].cumsum(axis=0).T[:, :-1]
        pos_right = n_pos - pos_left
        impurity = pos_left * (n_left - pos_left) / n_left + pos_right * (
            n_rows - n_left - pos_right
        ) / (n_rows - n_left)
        is_valid = (np.diff(sorted_values) > 0) & (
            np.minimum(n_left, n_rows - n_left) >= min_samples_leaf
        )
        if not is_valid.any():
            return leaf
        is_preferred = is_valid & np.isin(np.arange(len(sorted_values)), first)[:, None]
        is_valid = is_preferred if is_preferred.any() else is_valid
        feature, split_index = np.unravel_index(
            np.where(is_valid, impurity, np.inf).argmin(), pos_left.shape
        )
        threshold = sorted_values[feature, split_index : split_index + 2].mean()
        right_mask = rows[:, feature] > threshold
        children = tuple(
            cls.fit(rows[mask], labels[mask], first, max_depth - 1, min_samples_leaf)
            for mask in (~right_mask, right_mask)
        )
        return cls(leaf.label, int(feature), float(threshold), children)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        predictions = np.full(len(rows), self.label)
        right_mask = rows[:, self.feature] > self.threshold
        for mask, subtree in zip((~right_mask, right_mask), self.sides):
            predictions[mask] = subtree.predict(rows[mask])
        return predictions
