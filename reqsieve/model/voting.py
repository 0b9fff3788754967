"""Run vectorized random forest inference on batches of sparse vectors.

Row-by-row traversal needs a sparse lookup at every node. Instead, the rows that reach a node are stored as a bitset,
so each split is applied to 64 rows at a time. Votes are summed in tree order, as in Spark ML, so the probabilities
are bitwise identical to those of the Spark ML model.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reqsieve.model.features import (
    PRECOMPUTED_VECTORS,
    VectorSource,
    sparse_vectors_to_cells,
    cells_to_sparse_vectors,
)
from reqsieve.model.trees import LEAF, Tree

# Memory budget that limits the rows per pass. Each node needs one bit per row.
BYTES_PER_PASS = 32 << 20
MAX_ROWS_PER_PASS = 2_048


def normalize_rows(weights: np.ndarray) -> np.ndarray:
    """Scale each row to sum to 1."""
    return weights / sum(weights.T)[:, None]


@lru_cache(maxsize=256)
def _binary_digits(n_numbers: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits of ``range(n_numbers)``, one column per number, and the place value of each bit."""
    bit_positions = np.arange(
        n_numbers.bit_length(), dtype=np.min_scalar_type(n_numbers)
    )[:, None]
    return np.arange(n_numbers) >> bit_positions & 1, 1 << bit_positions


class BatchPredictor:
    """Forest predictor with nodes grouped by depth and split conditions sorted by feature and threshold."""

    def __init__(self, trees: Sequence[Tree]):
        tree_sizes = [len(tree.column) for tree in trees]
        column, threshold, _, totals, left, right = map(np.concatenate, zip(*trees))
        self._roots = np.cumsum(tree_sizes) - tree_sizes
        self._n_nodes = len(column)
        left, right = (
            child + self._roots.repeat(tree_sizes) for child in (left, right)
        )
        # NumPy sorts complex numbers by real part first, so they work as searchable (column, threshold) keys.
        split_keys = column + 1j * threshold
        self._tests, self._levels, nodes = (
            np.unique(split_keys[column != LEAF]),
            [],
            self._roots,
        )
        # Per column: the index of its first non-negative threshold, its end offset, and its maximum threshold.
        columns = np.arange(column.max() + 2)
        self._at_zero = np.searchsorted(self._tests, columns)
        self._past = np.searchsorted(self._tests.real, columns, side="right")
        self._highest = np.append(-np.inf, self._tests.imag)[
            self._past * (np.diff(self._past, prepend=0) > 0)
        ]
        while len(nodes := nodes[column[nodes] != LEAF]):
            self._levels.append(
                (
                    nodes,
                    np.searchsorted(self._tests, split_keys[nodes]),
                    left[nodes],
                    right[nodes],
                )
            )
            nodes = np.append(left[nodes], right[nodes])
        self._leaves = [
            root + np.flatnonzero(tree.column == LEAF)
            for root, tree in zip(self._roots, trees)
        ]
        self._shares = [normalize_rows(totals[leaves, :-1]) for leaves in self._leaves]

    def passes(self, rows: pa.Array) -> Iterator[pa.Array]:
        """Split the rows into chunks that ``votes`` can process in bounded memory."""
        chunk_size = min(
            64 * max(BYTES_PER_PASS // (8 * self._n_nodes), 1), MAX_ROWS_PER_PASS
        )
        return (
            rows[start : start + chunk_size]
            for start in range(0, len(rows), chunk_size)
        )

    def _exceeding(self, vectors: pa.StructArray) -> np.ndarray:
        """Return a bitset per split condition of the rows whose value exceeds its threshold.

        A nonzero entry flips the conditions with thresholds between zero and its value, so only the endpoints of that
        range are marked, and a prefix sum fills it in. Values above their column's maximum threshold skip the search.
        """
        (row, column, value), n_words = sparse_vectors_to_cells(vectors), -(
            -len(vectors) // 64
        )
        lookup_tables = self._at_zero, self._past, self._highest
        zero_idx, value_idx, max_threshold = (
            table.take(column, mode="clip") for table in lookup_tables
        )
        in_range = np.flatnonzero(value <= max_threshold)
        value_idx[in_range] = np.searchsorted(
            self._tests, column[in_range] + 1j * np.nan_to_num(value[in_range])
        )
        deltas = np.zeros((len(self._tests) + 1, n_words), np.int64)
        row_bit = 1 << (row & 63)
        np.add.at(deltas.ravel(), zero_idx * n_words + (row >> 6), row_bit)
        np.subtract.at(deltas.ravel(), value_idx * n_words + (row >> 6), row_bit)
        split_masks = np.cumsum(deltas, axis=0, out=deltas)[:-1]
        split_masks[self._tests.imag < 0] -= 1
        return split_masks

    def votes(self, vectors: pa.StructArray) -> Iterator[np.ndarray]:
        """Yield each tree's leaf class probabilities for vectors from ``get_sparse_parts``."""
        split_masks = self._exceeding(vectors)
        node_masks = np.empty((self._n_nodes, split_masks.shape[1]), "<i8")
        node_masks[self._roots] = -1
        for nodes, split_idx, left, right in self._levels:
            parent_masks = node_masks.take(nodes, axis=0)
            node_masks[right] = right_masks = parent_masks & split_masks.take(
                split_idx, axis=0
            )
            node_masks[left] = parent_masks ^ right_masks
        for leaves, probabilities in zip(self._leaves, self._shares):
            # Leaf bitsets are disjoint, so summing over leaves recovers each row's leaf index bit by bit.
            leaf_bits, place_values = _binary_digits(len(leaves))
            packed = np.einsum(
                "dl,lw->dw", leaf_bits, node_masks.take(leaves, axis=0), order="C"
            )
            bits = np.unpackbits(
                packed.view(np.uint8), axis=1, count=len(vectors), bitorder="little"
            )
            yield probabilities.take(np.bitwise_or.reduce(bits * place_values), axis=0)

    def mean_votes(self, vectors: pa.StructArray) -> pa.StructArray:
        """Return mean class probabilities for vectors from ``get_sparse_parts``, in Spark ML's vector layout."""
        probabilities = np.vstack(
            [normalize_rows(sum(self.votes(chunk))) for chunk in self.passes(vectors)]
        )
        nonzero = np.nonzero(probabilities)
        return cells_to_sparse_vectors(
            (*nonzero, probabilities[nonzero]),
            len(probabilities),
            np.ones(probabilities.shape[1]),
        )

    def probability(self, source: VectorSource = PRECOMPUTED_VECTORS) -> Column:
        """Return each row's class probabilities as a Spark ML vector column."""

        @arrow_udf(VectorUDT())
        def predict(rows: pa.Array) -> pa.Array:
            return self.mean_votes(source.unpack(rows))

        return predict(source.prepared())
