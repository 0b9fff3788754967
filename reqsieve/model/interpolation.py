"""Oversample minority classes by interpolating between nearest neighbours (SMOTE; Chawla et al., 2002)."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct
from pyspark.sql.types import StructType

from reqsieve.functions.draws import Draw
from reqsieve.model.features import (
    PackedRows,
    sparse_vectors_to_cells,
    cells_to_sparse_vectors,
)
from reqsieve.model.neighbours import NeighbourSearch
from reqsieve.operators.batches import slice_batches
from reqsieve.operators.frames import empty, record
from reqsieve.operators.sampling import Quota, with_index_in_label
from reqsieve.storage.workspace import materialize

SAMPLED_PAIR_SCHEMA = (
    "label string, new_no long, row_id long, neighbour_id long, gap double"
)


def _interpolate(
    starts: pa.StructArray, ends: pa.StructArray, gaps: pa.Array
) -> pa.StructArray:
    (row, column, value), (end_row, end_column, end_value) = sparse_vectors_to_cells(
        starts
    ), sparse_vectors_to_cells(ends)
    entry_keys, entry_idx = np.unique(
        np.append(row << 32 | column, end_row << 32 | end_column), return_inverse=True
    )
    start = np.bincount(entry_idx[: len(row)], value, len(entry_keys))
    delta = np.bincount(entry_idx[len(row) :], end_value, len(entry_keys)) - start
    row = entry_keys >> 32
    column = entry_keys & 0xFFFFFFFF
    interpolated = start + gaps.to_numpy()[row] * delta
    nonzero = np.flatnonzero(interpolated)
    unit_scale = np.ones(starts.field("size")[0].as_py())
    features = cells_to_sparse_vectors(
        (row[nonzero], column[nonzero], interpolated[nonzero]), len(gaps), unit_scale
    )
    distance = np.sqrt(np.bincount(row, delta * delta, len(gaps)))
    return pa.StructArray.from_arrays(
        [distance, features], names=["distance", "features"]
    )


def _interpolate_packed_vectors(packed: PackedRows) -> Column:
    """Return the ``distance`` from packed ``start`` to ``end`` and the ``features`` interpolated at fraction ``gap``."""
    _, prepare, unpack = packed

    @arrow_udf(StructType().add("distance", "double").add("features", VectorUDT()))
    def interpolate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pairs in slice_batches(batches):
            yield _interpolate(
                unpack(pairs.field("start")),
                unpack(pairs.field("end")),
                pairs.field("gap"),
            )

    return interpolate(
        record(
            {
                "start": prepare(col("start")),
                "end": prepare(col("end")),
                "gap": col("gap"),
            }
        )
    )


def _sample_neighbour_pairs(
    matrix: DataFrame, label_counts: Quota, search: NeighbourSearch, packed: PackedRows
) -> DataFrame:
    spark = matrix.sparkSession
    majority_count = max(label_counts.values(), default=0)
    minority_counts = {
        label: count
        for label, count in label_counts.items()
        if 1 < count < majority_count
    }
    if not minority_counts:
        return empty(spark, SAMPLED_PAIR_SCHEMA)
    draw = Draw.of(struct("label", "new_no"), "interpolation", search.seed)

    def sample_row_indices(label: str) -> DataFrame:
        sample_ids = (
            spark.range(1, majority_count - minority_counts[label] + 1)
            .select(lit(label), "id")
            .toDF("label", "new_no")
        )
        return sample_ids.withColumn(
            "place", draw.next("row").below(minority_counts[label])
        )

    candidates = with_index_in_label(
        materialize(search.run(matrix, minority_counts, packed)),
        ["row_id"],
        minority_counts,
    )
    sampled = reduce(DataFrame.union, map(sample_row_indices, minority_counts)).join(
        candidates, ["label", "place"]
    )
    neighbour_id = (
        draw.next("neighbour").one_of(col("neighbour_ids")).alias("neighbour_id")
    )
    return sampled.select(
        "label",
        "new_no",
        "row_id",
        neighbour_id,
        draw.next("gap").fraction().alias("gap"),
    )


def oversample_minority_classes(
    matrix: DataFrame,
    label_counts: Quota,
    search: NeighbourSearch = NeighbourSearch(),
    packed: PackedRows | None = None,
) -> DataFrame:
    """Generate synthetic ``features`` to match the majority class size, numbered by ``new_no`` from 1 per ``label``.

    ``matrix`` must be materialized and have a unique ``row_id``, plus ``label`` and ``features``. ``label_counts``
    gives its row count per label. Each synthetic vector is interpolated at a uniform random fraction ``gap`` between a
    uniformly sampled ``row_id`` and one of its nearest same-label neighbours, ``neighbour_id``, which is ``distance``
    away. Labels with a single row are skipped. Random draws depend only on the seed.
    ``packed`` provides the same rows in a form that is cheaper to shuffle, and doesn't change the result.
    """
    packed = packed or PackedRows.of_vectors(matrix)
    starts = packed.rows.select("row_id", col("packed").alias("start"))
    pairs = _sample_neighbour_pairs(matrix, label_counts, search, packed)
    vector_pairs = pairs.join(starts, "row_id").join(
        starts.toDF("neighbour_id", "end"), "neighbour_id"
    )
    return vector_pairs.withColumn(
        "between", _interpolate_packed_vectors(packed)
    ).select(*pairs.columns, "between.*")
