"""Train the decision trees of one bag locally, in the task that holds the bag.

Only about one feature in 200 is nonzero for a given text. Each node therefore reads only the nonzero entries of its
candidate features and derives the totals for zero-valued rows by subtraction. Cost scales with the number of nonzero
entries rather than the number of features.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reqsieve.operators.terms import SparseEntries

# Impurity decreases below this are floating-point noise.
MIN_GAIN = 1e-9
LEAF = -1


class Tree(NamedTuple):
    """A decision tree stored as parallel node arrays, with parents before children.

    A row goes ``left`` if its value in ``column`` is at most ``threshold``.
    ``totals`` holds the weight of each class in the node, followed by the row count.
    """

    column: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    totals: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def pruned(self) -> "Tree":
        """Return a pruned copy, collapsing subtrees whose leaves all predict the same class."""
        is_leaf = self.column == LEAF
        keep_mask = np.ones(len(self.column), bool)
        prediction = self.totals[:, :-1].argmax(axis=1)
        for node in np.flatnonzero(~is_leaf)[::-1]:
            left, right = self.left[node], self.right[node]
            if (
                is_leaf[left]
                and is_leaf[right]
                and prediction[left] == prediction[right]
            ):
                is_leaf[node], keep_mask[left], keep_mask[right] = True, False, False
        new_ids = np.cumsum(keep_mask) - 1
        split_fields = self.column, self.gain, new_ids[self.left], new_ids[self.right]
        column, gain, left, right = (
            np.where(is_leaf, LEAF, values)[keep_mask] for values in split_fields
        )
        return Tree(
            column, self.threshold[keep_mask], gain, self.totals[keep_mask], left, right
        )

    def to_arrow(self) -> pa.Table:
        """Convert the tree to an Arrow table with one row per ``node``."""
        totals = pa.ListArray.from_arrays(
            np.arange(len(self.totals) + 1) * self.totals.shape[1], self.totals.ravel()
        )
        return pa.table(
            {"node": np.arange(len(totals))} | self._asdict() | {"totals": totals}
        )


class Bag:
    """A weighted training sample with class indices, whose nonzero entries are stored in column-major order."""

    def __init__(
        self,
        entries: SparseEntries,
        width: int,
        class_idx: np.ndarray,
        weight: np.ndarray,
        n_classes: int,
    ):
        row, column, value = entries
        order = np.argsort(column.astype(np.min_scalar_type(width)), kind="stable")
        self._row = row[order]
        self._value = value[order]
        self._sizes = np.bincount(column, minlength=width)
        self._ends = np.cumsum(self._sizes)
        self._totals = np.column_stack(
            [np.eye(n_classes)[class_idx] * weight[:, None], np.ones(len(weight))]
        )

    def grow(
        self, max_depth: int, min_leaf_rows: int, rng: np.random.Generator
    ) -> Tree:
        """Grow a tree, choosing each node's best split by Gini impurity among ``sqrt(n_features)`` random features."""
        n_features, levels = len(self._sizes), []
        row_nodes, n_nodes = np.zeros(len(self._totals), np.int64), 1
        while n_nodes:
            totals = np.column_stack(
                [
                    np.bincount(row_nodes + 1, stat, n_nodes + 1)[1:]
                    for stat in self._totals.T
                ]
            )
            column = np.full(n_nodes, LEAF)
            threshold = np.zeros(n_nodes)
            gain = np.zeros(n_nodes)
            is_impure = np.count_nonzero(totals[:, :-1], axis=1) > 1
            splittable = np.flatnonzero(
                is_impure & (totals[:, -1] >= 2 * min_leaf_rows)
            )
            if len(splittable) and len(levels) < max_depth:
                sampled_columns = np.array(
                    [
                        rng.choice(n_features, math.ceil(math.sqrt(n_features)), False)
                        for _ in splittable
                    ]
                )
                pair_nodes = splittable.repeat(sampled_columns.shape[1])
                split_nodes, *best = self._best_splits(
                    row_nodes,
                    totals,
                    pair_nodes,
                    sampled_columns.ravel(),
                    min_leaf_rows,
                )
                column[split_nodes], threshold[split_nodes], gain[split_nodes] = best
            levels.append((column, threshold, gain, totals))
            row_nodes, n_nodes = self._children(
                row_nodes, column, threshold
            ), 2 * np.count_nonzero(column != LEAF)
        column, threshold, gain, totals = map(np.concatenate, zip(*levels))
        right = 2 * np.cumsum(column != LEAF)
        return Tree(column, threshold, gain, totals, right - 1, right).pruned()

    def _cells_in(
        self, row_nodes: np.ndarray, pair_nodes: np.ndarray, pair_columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pair index and entry index of every nonzero entry in the given (node, column) pairs."""
        sizes = self._sizes[pair_columns]
        pair_idx = np.repeat(np.arange(len(pair_columns)), sizes)
        entry_idx = (
            np.arange(len(pair_idx))
            + (self._ends[pair_columns] - np.cumsum(sizes))[pair_idx]
        )
        in_node = np.flatnonzero(
            row_nodes[self._row[entry_idx]] == pair_nodes[pair_idx]
        )
        return pair_idx[in_node], entry_idx[in_node]

    def _best_splits(
        self,
        row_nodes: np.ndarray,
        totals: np.ndarray,
        pair_nodes: np.ndarray,
        pair_columns: np.ndarray,
        min_leaf_rows: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the nodes that have a valid candidate split, with each one's best column, threshold and gain."""
        pair_idx, entry_idx = self._cells_in(row_nodes, pair_nodes, pair_columns)
        nonzero_stats = self._totals[self._row[entry_idx]]
        zero_stats = totals[pair_nodes] - np.column_stack(
            [np.bincount(pair_idx, stat, len(pair_columns)) for stat in nonzero_stats.T]
        )
        with_zeros = np.flatnonzero(
            (zero_stats[:, -1] > 0) & (zero_stats[:, -1] < totals[pair_nodes, -1])
        )
        pair_idx, value = np.append(pair_idx, with_zeros), np.append(
            self._value[entry_idx], np.zeros(len(with_zeros))
        )
        order = np.lexsort((value, pair_idx))
        pair_idx, value, stats = (
            pair_idx[order],
            value[order],
            np.vstack([nonzero_stats, zero_stats[with_zeros]])[order],
        )
        cumulative = np.cumsum(stats, axis=0)
        split_idx = np.flatnonzero(
            (pair_idx[:-1] == pair_idx[1:]) & (value[:-1] < value[1:])
        )
        parent = pair_nodes[pair_idx[split_idx]]
        left_totals = (
            cumulative[split_idx]
            - (cumulative - stats)[np.searchsorted(pair_idx, pair_idx[split_idx])]
        )
        parent_totals = totals[parent]
        gain = (
            _weighted_gini_purity(left_totals)
            + _weighted_gini_purity(parent_totals - left_totals)
            - _weighted_gini_purity(parent_totals)
        ) / parent_totals[:, :-1].sum(axis=1)
        valid = np.flatnonzero(
            (
                np.minimum(left_totals, parent_totals - left_totals)[:, -1]
                >= min_leaf_rows
            )
            & (gain > MIN_GAIN)
        )
        ranked = valid[np.argsort(-gain[valid], kind="stable")]
        split_nodes, best_idx = np.unique(parent[ranked], return_index=True)
        split_idx = split_idx[ranked[best_idx]]
        # The midpoint of two adjacent floats may round up to the larger one.
        threshold = np.minimum(
            (value[split_idx] + value[split_idx + 1]) / 2,
            np.nextafter(value[split_idx + 1], -np.inf),
        )
        return (
            split_nodes,
            pair_columns[pair_idx[split_idx]],
            threshold,
            gain[ranked[best_idx]],
        )

    def _children(
        self, row_nodes: np.ndarray, column: np.ndarray, threshold: np.ndarray
    ) -> np.ndarray:
        """Return each row's node on the next level, or ``LEAF`` if the row has already reached a leaf."""
        is_split = column != LEAF
        _, entry_idx = self._cells_in(
            row_nodes, np.flatnonzero(is_split), column[is_split]
        )
        value = np.bincount(
            self._row[entry_idx], self._value[entry_idx], len(row_nodes)
        )
        child = 2 * (np.cumsum(is_split) - 1)[row_nodes] + (
            value > threshold[row_nodes]
        )
        return np.where((row_nodes != LEAF) & is_split[row_nodes], child, LEAF)


def _weighted_gini_purity(totals: np.ndarray) -> np.ndarray:
    """Return each node's total weight multiplied by (1 - Gini impurity)."""
    weights = totals[:, :-1].T
    return sum(weights**2) / sum(weights)
