"""Zone maps for integer vectors: blocks ordered along a Hilbert curve, each with its minimum bounding box.

Neighbours on the curve are close in space, so the bounding boxes are tight and are enough to prune most centroids
that cannot be nearest to any vector in a block. Pruning improves as the data's intrinsic dimensionality falls.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from reqsieve.llm.frames import stage
from reqsieve.llm.hilbert import hilbert_keys

BLOCK_SCHEMA = pa.schema(
    {name: pa.list_(pa.int64()) for name in ("ids", "low", "high")}
    | {"offsets": pa.binary()}
)


class Block(NamedTuple):
    """Vectors stored as ``offsets`` from the ``low`` corner of their bounding box, in the smallest dtype that fits."""

    ids: pa.Array
    low: np.ndarray
    high: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, vectors: np.ndarray) -> "Block":
        """Build a block from the rows of a matrix."""
        low = vectors.min(axis=0)
        high = vectors.max(axis=0)
        return cls(
            ids,
            low,
            high,
            (vectors - low).astype(np.min_scalar_type((high - low).max())),
        )

    def vectors(self) -> np.ndarray:
        """Reconstruct the original vectors."""
        return self.offsets.astype(np.int64) + self.low

    def candidates(self, centroids: np.ndarray) -> np.ndarray:
        """Return the indices of centroids that may be nearest, including ties, to a point in the bounding box."""
        below = self.low - centroids
        above = centroids - self.high
        min_distances = np.square(np.maximum(below, above).clip(0)).sum(axis=1)
        max_distances = np.square(np.minimum(below, above)).sum(axis=1)
        return np.flatnonzero(min_distances <= max_distances.min())

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index and exact squared distance. Ties go to the lowest index."""
        candidates = self.candidates(centroids)
        points = self.offsets.astype(np.int64)
        targets = centroids[candidates] - self.low
        distances = (
            np.square(points).sum(axis=1)[:, None]
            - 2 * points @ targets.T
            + np.square(targets).sum(axis=1)
        )
        return candidates[distances.argmin(axis=1)], distances.min(axis=1)


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Yield each row of a zone map as a ``Block``."""
    for batch in batches:
        for ids, low, high, offsets in zip(*batch.columns):
            buffer = offsets.as_buffer()
            shape = (len(ids), len(low))
            matrix = np.frombuffer(
                buffer, f"u{buffer.size // (shape[0] * shape[1])}"
            ).reshape(shape)
            yield Block(
                ids.values, low.values.to_numpy(), high.values.to_numpy(), matrix
            )


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _bounding_box(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    ranges = (
        vectors.select(posexplode("vector"))
        .groupBy("pos")
        .agg(F.min("col"), F.max("col"))
    )
    _, low, high = zip(*sorted(ranges.collect()))
    if sum((upper - lower) ** 2 for lower, upper in zip(low, high)) >= 1 << 63:
        raise ValueError(
            "squared distances between these vectors don't fit 64 bits; scale them down"
        )
    return np.array(low), np.array(high)


def build_zone_map(vectors: DataFrame, block_rows: int, curve_bits: int) -> DataFrame:
    """Materialize a non-empty DataFrame of ``vec_id`` and ``vector`` as blocks of at most ``block_rows`` rows.

    The Hilbert curve covers a grid of ``2 ** curve_bits`` cells per dimension. Ids break ties in the sort, so
    duplicates of one vector can be split across as many tasks as needed.
    """
    low, high = _bounding_box(vectors)

    @arrow_udf("binary")
    def compute_hilbert_key(batch: pa.Array) -> pa.Array:
        cells = ((_as_matrix(batch) - low) << curve_bits) // (high - low + 1)
        return pa.array(map(bytes, hilbert_keys(cells, curve_bits)), pa.binary())

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                batch.slice(start, block_rows)
                for start in range(0, len(batch), block_rows)
            )
            ids, lows, highs, offsets = zip(
                *(
                    Block.of(chunk["vec_id"], _as_matrix(chunk["vector"]))
                    for chunk in chunks
                )
            )
            yield pa.record_batch(
                [ids, lows, highs, [matrix.tobytes() for matrix in offsets]],
                BLOCK_SCHEMA,
            )

    keyed = stage(
        vectors.select(
            col("vec_id").cast("long"),
            "vector",
            compute_hilbert_key("vector").alias("key"),
        )
    )
    return stage(
        keyed.orderBy("key", "vec_id")
        .drop("key")
        .mapInArrow(split_into_blocks, from_arrow_schema(BLOCK_SCHEMA))
    )
