"""Approximate nearest neighbour search over sparse vectors within each label, in time linear in the row count.

A label's rows are sorted several times, each time by a different weighted MinHash signature. The more weight two
vectors have in shared columns, the more likely their signatures are to match. Each ordering is split into equal-sized
blocks, exact distances are computed within each block, and each row keeps its nearest candidates across all orderings.
The block size bounds each unit of work regardless of skew, and a label that fits in one block is searched exhaustively.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    call_function,
    col,
    collect_set,
    posexplode,
    sort_array,
    struct,
)

from reqsieve.functions.draws import SEED, Draw
from reqsieve.model.features import (
    PackedRows,
    sparse_vectors_to_cells,
    features_as_struct,
)
from reqsieve.operators.batches import slice_batches
from reqsieve.operators.frames import get_shuffle_partitions
from reqsieve.operators.sampling import Quota, lookup_by_label, with_index_in_label

SIGNATURE_LENGTH = 3
# Accumulate dot products in chunks of this many columns to bound the size of the dense matrix.
COLUMNS_PER_PRODUCT = 2_048
BLOCKS_PER_TASK = 256
NEIGHBOUR_SCHEMA = "label string, row_id long, neighbour_id long, squared double"


def pairwise_squared_distances(vectors: pa.StructArray) -> np.ndarray:
    """Return pairwise squared Euclidean distances. Dot products use only columns that are nonzero in multiple vectors."""
    row, column, value = sparse_vectors_to_cells(vectors)
    squared_norms = np.bincount(row, value * value, len(vectors))
    is_shared = np.bincount(column) > 1
    shared_mask = is_shared[column]
    dot_products = np.zeros((len(vectors), len(vectors)))
    chunk_ids, chunk_column = np.divmod(
        np.cumsum(is_shared)[column[shared_mask]] - 1, COLUMNS_PER_PRODUCT
    )
    row, value = row[shared_mask], value[shared_mask]
    for chunk_mask in (chunk_ids == chunk_id for chunk_id in np.unique(chunk_ids)):
        dense = np.zeros((len(vectors), chunk_column[chunk_mask].max() + 1))
        dense[row[chunk_mask], chunk_column[chunk_mask]] = value[chunk_mask]
        dot_products += dense @ dense.T
    return squared_norms[:, None] + squared_norms - 2 * dot_products


def _k_smallest_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` smallest values, ordered by value then index, without a full sort."""
    row, column = np.nonzero(~(values > np.partition(values, k - 1)[:, [k - 1]]))
    ranked = column[np.lexsort((values[row, column], row))]
    return ranked[np.searchsorted(row, np.arange(len(values)))[:, None] + np.arange(k)]


@dataclass(frozen=True)
class NeighbourSearch:
    """Approximate k-NN search that compares each row with up to ``orderings * block_rows`` candidates."""

    neighbours: int = 5
    orderings: int = 8
    block_rows: int = 512
    seed: int = SEED

    def __post_init__(self):
        if min(self.neighbours, self.orderings) < 1 or self.block_rows < 2 * (
            self.neighbours + 1
        ):
            raise ValueError(
                "a search needs a neighbour, an ordering, and blocks of twice a row and its neighbours"
            )

    def signatures(self) -> Column:
        """Return one weighted MinHash signature of ``features`` per ordering, using squared values as weights."""

        def compute_minhash(vectors: pa.StructArray) -> pa.Array:
            row, column, value = sparse_vectors_to_cells(vectors)
            nonempty_rows, row_offsets = np.unique(row, return_index=True)
            minhashes = np.full(
                (len(vectors), self.orderings * SIGNATURE_LENGTH), -1, np.int32
            )
            for hash_idx in range(minhashes.shape[1] if len(row) else 0):
                exp_samples = np.random.default_rng([self.seed, hash_idx]).exponential(
                    size=column.max() + 1
                )
                # Positive floats sort like their bit patterns, so one reduction finds the lowest hash and its column.
                hashes = (
                    (exp_samples[column] / value**2)
                    .astype(np.float32)
                    .view(np.int32)
                    .astype(np.int64)
                )
                minhashes[nonempty_rows, hash_idx] = (
                    np.minimum.reduceat(hashes << 32 | column, row_offsets) & 0xFFFFFFFF
                )
            per_ordering = pa.FixedSizeListArray.from_arrays(
                minhashes.ravel(), SIGNATURE_LENGTH
            )
            return pa.FixedSizeListArray.from_arrays(per_ordering, self.orderings).cast(
                pa.list_(pa.list_(pa.int32()))
            )

        @arrow_udf("array<array<int>>")
        def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(compute_minhash, slice_batches(batches))

        return compute_signatures(features_as_struct())

    def blocks(self, matrix: DataFrame, label_counts: Quota) -> DataFrame:
        """Assign each ``row_id`` to a ``block`` per ``ordering``. A label's block sizes differ by at most one row."""
        entries = matrix.select(
            "label",
            "row_id",
            posexplode(self.signatures()).alias("ordering", "signature"),
        )
        entries = entries.withColumn(
            "ticket", Draw.of(struct("row_id", "ordering"), "ties", self.seed).bits
        )
        sort_keys = ["ordering", "signature", "ticket", "row_id"]
        indexed = with_index_in_label(
            entries,
            sort_keys,
            {label: n * self.orderings for label, n in label_counts.items()},
        )
        n_rows = lookup_by_label(label_counts)
        n_blocks = lookup_by_label(
            {label: -(-n // self.block_rows) for label, n in label_counts.items()}
        )
        block = call_function(
            "div", (col("place") % n_rows).cast("decimal(18)") * n_blocks, n_rows
        )
        return indexed.select("row_id", "ordering", block.alias("block"))

    def nearest_in_block(
        self, block: pa.Table, unpack: Callable[[pa.StructArray], pa.StructArray]
    ) -> pa.Table:
        """Return the ``neighbour_id`` and ``squared`` distance of each ``row_id``'s nearest neighbours in the block."""
        block = block.sort_by("row_id")
        vectors = unpack(block["packed"].combine_chunks())
        # Round so that floating-point summation order within a block doesn't affect tie-breaking.
        squared = pairwise_squared_distances(vectors).round(9)
        row_id = block["row_id"].to_numpy()
        np.fill_diagonal(squared, np.inf)
        nearest = _k_smallest_indices(squared, min(self.neighbours, len(block) - 1))
        neighbour_columns = {
            "neighbour_id": row_id[nearest].ravel(),
            "squared": np.take_along_axis(squared, nearest, 1).ravel(),
        }
        query_idx = np.arange(len(block)).repeat(nearest.shape[1])
        return pa.table(
            {"label": block["label"].take(query_idx), "row_id": row_id[query_idx]}
            | neighbour_columns
        )

    def run(
        self, matrix: DataFrame, label_counts: Quota, packed: PackedRows | None = None
    ) -> DataFrame:
        """Return the ``neighbour_ids`` for each ``label`` and ``row_id``, ordered by distance and then by id.

        ``matrix`` must be materialized, and ``label_counts`` must give its exact row count for every label to search.
        Labels with a single row are omitted. Each row is shuffled once per ordering, in ``packed`` form if provided.
        """
        filtered = matrix.where(col("label").isin(*label_counts))
        group_keys = ["label", "ordering", "block"]
        rows, prepare, unpack = packed or PackedRows.of_vectors(matrix)
        n_tasks = (
            sum(label_counts.values())
            * self.orderings
            // (self.block_rows * BLOCKS_PER_TASK)
        )
        candidates = (
            rows.where(col("label").isin(*label_counts))
            .join(self.blocks(filtered, label_counts), "row_id")
            .repartition(
                max(n_tasks, get_shuffle_partitions(matrix.sparkSession)), *group_keys
            )
            .withColumn("packed", prepare(col("packed")))
            .groupBy(group_keys)
            .applyInArrow(
                lambda block: self.nearest_in_block(block, unpack), NEIGHBOUR_SCHEMA
            )
        )
        ids_by_distance = sort_array(collect_set(struct("squared", "neighbour_id")))[
            "neighbour_id"
        ]
        nearest = F.slice(array_distinct(ids_by_distance), 1, self.neighbours)
        return candidates.groupBy("label", "row_id").agg(nearest.alias("neighbour_ids"))
