"""K-means clustering of embeddings (Lloyd, 1982), using exact integer arithmetic over a zone map.

Vectors are shuffled once, into zone map blocks. Each iteration then scans the blocks in place: a block's bounding
box prunes the candidate centroids, a matrix product finds the nearest, and each task emits one partial sum per
cluster. Only the centroids are collected to the driver. Integer sums are order-independent, so the result is
deterministic across partitionings, block sizes and task retries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    concat,
    floor,
    forall,
    lit,
    posexplode,
    sha2,
    transform,
)

from reqsieve.functions.numbers import is_finite
from reqsieve.llm.arrays import matrix_to_list_array
from reqsieve.llm.frames import stage
from reqsieve.llm.zone_maps import build_zone_map, read_blocks
from reqsieve.operators.frames import empty

ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class ClusterSettings:
    """K-means cluster and iteration counts. ``block_rows`` and ``curve_bits`` only affect performance."""

    clusters: int = 40
    rounds: int = 5
    seed: int = 2
    block_rows: int = 256
    curve_bits: int = 4

    def __post_init__(self):
        if min(self.clusters, self.block_rows) < 1 or not 1 <= self.curve_bits <= 16:
            raise ValueError(
                "clusters and block_rows are positive, and curve_bits lies from 1 to 16"
            )


class Clusters(NamedTuple):
    """One ``centroids`` row per cluster, and each vector's ``vec_id``, ``cluster`` and squared ``distance``."""

    centroids: np.ndarray
    members: DataFrame


def quantize(
    embeddings: DataFrame, dimensions: int = 64, scale: int = 256
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``: each ``embedding`` multiplied by ``scale`` and rounded down.

    Embeddings that are null, have the wrong length, or contain a null or non-finite component are dropped.
    """
    is_valid = (array_size("embedding") == dimensions) & forall("embedding", is_finite)
    vector = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    return embeddings.where(is_valid).select("vec_id", vector.alias("vector"))


def _init_centroids(vectors: DataFrame, settings: ClusterSettings) -> np.ndarray:
    sample_key = sha2(
        concat(lit(f"{settings.seed}:"), col("vec_id").cast("string")), 256
    )
    ordered = vectors.select(sample_key.alias("ticket"), "vector").orderBy(
        asc_nulls_last("ticket"), "vector"
    )
    return np.array(
        [row.vector for row in ordered.limit(settings.clusters).collect()], np.int64
    )


def _update_centroids(centroids: np.ndarray, zone_map: DataFrame) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for block in read_blocks(batches):
            cluster, _ = block.nearest(centroids)
            np.add.at(sums, cluster, block.vectors())
            np.add.at(sizes, cluster, 1)
        (nonempty,) = np.nonzero(sizes)
        yield pa.record_batch(
            {
                "cluster": nonempty,
                "size": sizes[nonempty],
                "sums": matrix_to_list_array(sums[nonempty]),
            }
        )

    partial_sums = zone_map.mapInArrow(
        compute_partial_sums, "cluster long, size long, sums array<long>"
    ).select("*", posexplode("sums"))
    totals = (
        partial_sums.groupBy("cluster", "pos")
        .agg(F.sum("col"), F.sum("size"))
        .toArrow()
    )
    cluster, dimension, total, size = (column.to_numpy() for column in totals.columns)
    new_centroids = centroids.copy()
    new_centroids[cluster, dimension] = total // size
    return new_centroids


def cluster_vectors(
    vectors: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> Clusters:
    """Run k-means on rows of ``vec_id`` and ``vector``, as returned by ``quantize``. Other columns are ignored.

    The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, in that order; null ids
    sort last, and ties are broken by vector. With fewer rows than clusters, each row seeds a cluster, so empty input
    yields none. Each iteration sets a centroid to the mean of its vectors, rounded down; empty clusters keep their
    centroid. Distance ties go to the lowest cluster index. Duplicate rows are counted separately.
    """
    centroids = _init_centroids(vectors, settings)
    if not len(centroids):
        return Clusters(centroids, empty(vectors.sparkSession, ASSIGNMENT_SCHEMA))
    zone_map = build_zone_map(vectors, settings.block_rows, settings.curve_bits)
    for _ in range(settings.rounds):
        centroids = _update_centroids(centroids, zone_map)

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            cluster, distance = block.nearest(centroids)
            yield pa.record_batch(
                {
                    "vec_id": block.ids,
                    "cluster": cluster.astype(np.int32),
                    "distance": distance,
                }
            )

    return Clusters(
        centroids, stage(zone_map.mapInArrow(assign_clusters, ASSIGNMENT_SCHEMA))
    )
