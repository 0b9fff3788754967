import hashlib
import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from reqsieve.llm import queries
from reqsieve.llm.clustering import ClusterSettings, cluster_vectors, quantize
from reqsieve.llm.hilbert import hilbert_keys
from reqsieve.llm.zone_maps import Block, build_zone_map, read_blocks
from tests.llm.support import create_df, add_clashing_columns
from tests.support.tables import assert_rows_equal, collect_tuples

SCHEMA = queries.SCHEMAS["embeddings"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force(
    rows: list[tuple], dimensions: int, n_clusters: int
) -> tuple[list, list[tuple]]:
    """Run five iterations of brute-force k-means and return the centroids and each vector's assignment."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    seeds = sorted(
        valid_rows, key=lambda row: (row[0] is None, sha256(f"2:{row[0]}"), row[1])
    )[:n_clusters]
    points, centroids = (
        np.array([vector for _, vector in subset]) for subset in (valid_rows, seeds)
    )
    for is_last in [False] * 5 + [True]:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster in () if is_last else set(nearest):
            centroids[cluster] = (
                points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
            )
    return centroids.tolist(), list(
        zip(
            (row[0] for row in valid_rows),
            nearest.tolist(),
            distances.min(axis=1).tolist(),
        )
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = list(map(bytes, hilbert_keys(cells, bits)))
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_bounding_box_pruning_keeps_tied_centroids():
    block = Block.of(pa.array([1, 2]), np.array([[0], [2]]))
    centroids = np.array([[4], [0], [5]])
    assert block.candidates(centroids).tolist() == [0, 1]
    assert np.array_equal(block.nearest(centroids), [[1, 0], [0, 4]])


def test_zone_map_prunes_most_centroids(spark):
    points = np.random.default_rng(1).integers(-1_000_000, 1_000_000, (8_000, 3))
    vectors = create_df(
        spark, list(enumerate(points.tolist())), "vec_id long, vector array<long>"
    )
    blocks = list(
        read_blocks(
            build_zone_map(vectors, block_rows=16, curve_bits=6).toArrow().to_batches()
        )
    )
    assert sum(len(block.ids) for block in blocks) == len(points)
    assert all((block.vectors() == points[block.ids]).all() for block in blocks)
    assert np.mean([len(block.candidates(points[:40])) for block in blocks]) < 12


@pytest.mark.parametrize(
    "clusters, block_rows",
    [(12, 7), (1_000, 256)],
    ids=["small blocks", "too few rows"],
)
def test_ties_duplicates_and_edge_cases_match_brute_force(spark, clusters, block_rows):
    rows = list(
        enumerate((np.random.default_rng(2).integers(-3, 3, (200, 3)) / 256).tolist())
    )
    rows += [(n, [0.5, -0.001, 0.0]) for n in range(200, 300)] + [
        rows[0],
        (1, [9e5, 0, 0]),
        (None, [0.1, 0.2, 0.3]),
    ]
    invalid_vectors = [
        None,
        [],
        [1, 2],
        [1, 2, 3, 4],
        [1, None, 3],
        [1, math.nan, 3],
        [-math.inf, 2, 3],
    ]
    rows += list(enumerate(invalid_vectors, 900))
    vectors = add_clashing_columns(
        quantize(add_clashing_columns(create_df(spark, rows, SCHEMA), "vector"), 3),
        "cluster",
        "key",
    )
    result = cluster_vectors(vectors, ClusterSettings(clusters, block_rows=block_rows))
    expected_centroids, expected_members = brute_force(rows, 3, clusters)
    assert result.centroids.tolist() == expected_centroids
    assert_rows_equal(result.members, expected_members)


def test_returns_no_clusters_without_valid_vectors(spark, folder):
    folder.add(embeddings=create_df(spark, [(1, [])], SCHEMA).toArrow())
    assert queries.centroid_clusters(spark, folder.dir).isEmpty()


def test_raises_on_distance_overflow(spark):
    with pytest.raises(ValueError, match="don't fit 64 bits"):
        cluster_vectors(
            quantize(create_df(spark, [(1, [0.0]), (2, [1e30])], SCHEMA), 1)
        )


def test_sample_data_matches_brute_force(spark, sample):
    centroids, members = brute_force(
        collect_tuples(sample.arrow("embeddings").select(["vec_id", "embedding"])),
        64,
        40,
    )
    inertia = [
        sum(distance for _, cluster, distance in members if cluster == cluster_id)
        for cluster_id in range(40)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*member, inertia[member[1]], sum(inertia), digests[member[1]])
        for member in members
    ]
    assert_rows_equal(queries.centroid_clusters(spark, sample.dir), expected)
