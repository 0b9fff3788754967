"""Run random forest inference on one sparse vector at a time to measure per-row latency.

From any node, an all-zero row follows a *default path* to a leaf. A real row leaves that path only at the first split
where one of its few nonzero values takes the other branch. Traversal therefore jumps between paths and skips all other
nodes. Votes are summed in tree order, so the results are bitwise identical to those of the Spark ML model.
"""

import time
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reqsieve.functions.decisions import PROBABILITY_COLUMNS
from reqsieve.model.features import VectorSource, sparse_vectors_to_cells
from reqsieve.model.trees import LEAF, Tree
from reqsieve.model.voting import normalize_rows


class SingleRowPredictor:
    """Forest predictor that stores splits as transitions between default paths, sorted by feature and threshold.

    Paths are numbered in depth-first leaf order, visiting the default (zero) branch first. The earliest transition
    off a path therefore leads to the highest path number.
    """

    def __init__(self, trees: Sequence[Tree]):
        tree_sizes = [len(tree.column) for tree in trees]
        column, threshold, _, totals, left, right = map(np.concatenate, zip(*trees))
        roots = np.cumsum(tree_sizes) - tree_sizes
        is_leaf = column == LEAF
        default_child, other_child = np.where(
            threshold < 0, [right, left], [left, right]
        ) + roots.repeat(tree_sizes)
        levels, nodes = [], roots
        while len(nodes := nodes[~is_leaf[nodes]]):
            levels.append(nodes)
            nodes = np.append(default_child[nodes], other_child[nodes])
        n_leaves, (path, n_transitions) = is_leaf.astype(np.int64), np.zeros(
            (2, len(column)), np.int64
        )
        for nodes in reversed(levels):
            n_leaves[nodes] = (
                n_leaves[default_child[nodes]] + n_leaves[other_child[nodes]]
            )
        path[roots] = np.cumsum(n_leaves[roots]) - n_leaves[roots]
        for nodes in levels:
            path[default_child[nodes]], path[other_child[nodes]] = (
                path[nodes],
                path[nodes] + n_leaves[default_child[nodes]],
            )
            n_transitions[default_child[nodes]], n_transitions[other_child[nodes]] = (
                n_transitions[nodes],
                n_transitions[nodes] + 1,
            )
        # NumPy sorts complex numbers by real part first, so they work as searchable (column, threshold) keys.
        split_keys = column + 1j * threshold
        splits = np.flatnonzero(~is_leaf)[np.argsort(split_keys[~is_leaf])]
        self._tests = split_keys[splits]
        self._turn_from = path[splits]
        self._turn_to = path[other_child[splits]]
        self._at_zero = np.searchsorted(self._tests, np.arange(column.max() + 2))
        self._first_paths = path[roots]
        self._most_turns = n_transitions.max()
        self._shares = normalize_rows(totals[is_leaf, :-1])[np.argsort(path[is_leaf])]

    def _mean_vote(
        self, column: np.ndarray, value: np.ndarray, next_path: np.ndarray
    ) -> np.ndarray:
        """Return the class probabilities for one row's nonzero entries.

        ``next_path`` is a scratch buffer that must map each path to itself. It is restored before returning.
        """
        search_keys = column.astype(complex)
        # Treat NaN as infinity, since neither is <= any threshold.
        search_keys.imag = np.fmin(value, np.inf)
        zero_idx = self._at_zero.take(column, mode="clip")
        value_idx = self._tests.searchsorted(search_keys)
        n_flipped = abs(value_idx - zero_idx)
        flipped_splits = (np.maximum(zero_idx, value_idx) - n_flipped.cumsum()).repeat(
            n_flipped
        )
        flipped_splits += np.arange(len(flipped_splits))
        source_paths = self._turn_from[flipped_splits]
        paths = self._first_paths
        np.maximum.at(next_path, source_paths, self._turn_to[flipped_splits])
        for _ in range(self._most_turns):
            paths = next_path[paths]
        next_path[source_paths] = source_paths
        total = self._shares.take(paths, axis=0).cumsum(axis=0)[-1]
        return total / total.cumsum()[-1]

    def timed_votes(self, vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        """Return class probabilities and latency in milliseconds for each vector from ``get_sparse_parts``."""
        (row, column, value), next_path = sparse_vectors_to_cells(vectors), np.arange(
            len(self._shares)
        )
        probabilities = np.empty((len(vectors), self._shares.shape[1]))
        seconds = np.empty(len(vectors))
        for row_idx, (start, end) in enumerate(
            pairwise(np.searchsorted(row, np.arange(len(vectors) + 1)).tolist())
        ):
            start_time = time.perf_counter()
            probabilities[row_idx] = self._mean_vote(
                column[start:end], value[start:end], next_path
            )
            seconds[row_idx] = time.perf_counter() - start_time
        return probabilities, 1e3 * seconds

    def timed_probabilities(self, source: VectorSource) -> Column:
        """Return a struct column with each row's class probabilities and ``latency_ms``."""
        names = [*PROBABILITY_COLUMNS, "latency_ms"]

        @arrow_udf(", ".join(f"{name} double" for name in names))
        def predict(rows: pa.Array) -> pa.Array:
            probabilities, latency_ms = self.timed_votes(source.unpack(rows))
            return pa.StructArray.from_arrays(
                [*probabilities.T, latency_ms], names=names
            )

        return predict.asNondeterministic()(source.prepared())
