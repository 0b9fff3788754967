"""Test nearest-neighbour search and vector interpolation against a dense, brute-force reference."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from reqsieve import plans
from reqsieve.model.features import FEATURE_SPACE_FILE, FeatureSpace, PackedRows
from reqsieve.model.interpolation import oversample_minority_classes
from reqsieve.model.neighbours import NeighbourSearch
from reqsieve.operators.sampling import count_rows_by_label
from reqsieve.storage.releases import Releases
from reqsieve.storage.workspace import materialize
from tests.support.models import group_by, recorded_split_rows
from tests.support.tables import (
    assert_near_expectation,
    assert_rows_equal,
    collect_records,
)


class PairwiseDistances:
    """Exact pairwise Euclidean distances between the rows' feature vectors."""

    def __init__(self, rows):
        self.place = {row.row_id: idx for idx, row in enumerate(rows)}
        self.vectors = np.array([row.features.toArray() for row in rows])
        sq_norms = (self.vectors**2).sum(axis=1)
        self.distances = np.sqrt(
            np.maximum(
                sq_norms[:, None] + sq_norms - 2 * self.vectors @ self.vectors.T, 0
            )
        )
        np.fill_diagonal(self.distances, np.inf)
        self.fifth_nearest = np.sort(self.distances)[:, 4]

    def is_near(self, row_id, neighbour_id, tolerance=1.05):
        row_idx = self.place[row_id]
        neighbour_idx = self.place[neighbour_id]
        return (
            self.distances[row_idx, neighbour_idx]
            <= tolerance * self.fifth_nearest[row_idx] + 1e-6
        )


@pytest.fixture(scope="module")
def balanced(spark, sample, tmp_path_factory):
    """Return the interpolation job's synthetic rows, its release, and exact pairwise distances per label."""
    out_dir = str(tmp_path_factory.mktemp("interpolated"))
    synthetic = collect_records(
        plans.interpolate_minority_rows(spark, sample.dir, out_dir)
    )
    release = Releases(spark, out_dir).latest()
    rows_by_label = group_by(release.read("matrix").collect(), "label")
    return (
        synthetic,
        release,
        {label: PairwiseDistances(rows) for label, rows in rows_by_label.items()},
    )


def test_synthetic_vectors_interpolate_between_neighbours(sample, balanced):
    synthetic, release, reference = balanced
    sizes = Counter(label for _, label, _ in recorded_split_rows(sample, "train"))
    max_size = max(sizes.values())
    assert_rows_equal(
        [(r.label, r.new_no) for r in synthetic],
        [(k, n + 1) for k in sizes for n in range(max_size - sizes[k])],
    )
    for row in synthetic:
        start, end = (
            reference[row.label].vectors[reference[row.label].place[n]]
            for n in (row.row_id, row.neighbour_id)
        )
        interpolated = start + row.gap * (end - start)
        assert 0 < row.gap < 1 and row.indices == np.flatnonzero(interpolated).tolist()
        assert (row.distance, row.value_sum) == pytest.approx(
            (np.linalg.norm(end - start), interpolated.sum())
        )
    assert (
        np.mean(
            [
                reference[row.label].is_near(row.row_id, row.neighbour_id)
                for row in synthetic
            ]
        )
        >= 0.98
    )
    assert_near_expectation(
        sum(row.gap < 0.25 for row in synthetic), len(synthetic), 0.25
    )

    assert (release.report["rows_before"], release.report["rows_after"]) == (
        sizes,
        dict.fromkeys(sizes, max_size),
    )
    originals = (
        release.read("balanced")
        .where("is_new = false")
        .select("row_id", "features")
        .collect()
    )
    assert dict(originals) == dict(
        release.read("matrix").select("row_id", "features").collect()
    )


@pytest.mark.parametrize(
    ("block_rows", "tolerance", "recall"), [(2_000, 1.0, 1.0), (64, 1.05, 0.9)]
)
def test_neighbours_are_exact_in_one_block_and_approximate_across_blocks(
    balanced, block_rows, tolerance, recall
):
    _, release, reference = balanced
    n_rows = len(reference["sqli"].place)
    rows = collect_records(
        NeighbourSearch(block_rows=block_rows).run(
            release.read("matrix"), {"sqli": n_rows}
        )
    )
    hits = [
        reference["sqli"].is_near(row.row_id, other_id, tolerance)
        for row in rows
        for other_id in set(row.neighbour_ids)
    ]
    assert len(hits) == 5 * n_rows and np.mean(hits) >= recall


def test_shuffling_texts_matches_shuffling_vectors(spark, sample, balanced):
    _, release, _ = balanced
    matrix_df = release.read("matrix")
    sizes = release.report["rows_before"]
    search = NeighbourSearch(orderings=2)
    corpus_df = materialize(
        plans.dedup_payloads(spark, sample.dir).join(matrix_df, "row_id", "left_semi")
    )
    texts = PackedRows.of_texts(
        corpus_df, FeatureSpace.load(spark, release.path(FEATURE_SPACE_FILE))
    )
    by_text, by_vector = (
        oversample_minority_classes(matrix_df, sizes, search, packed).collect()
        for packed in (texts, None)
    )
    assert (
        dict(texts.rows.dtypes)["packed"] == "string"
        and by_text
        and sorted(by_text) == sorted(by_vector)
    )


def test_oversampling_handles_small_classes_and_duplicate_or_zero_vectors(spark):
    vectors_by_label = {
        "benign": [{0: 1.0}] * 300,
        "sqli": [{}, {}, {1: 2.0, 3: 1.0}],
        "xss": [{2: 1.0}],
    }
    rows = [
        (label, Vectors.sparse(4, vector))
        for label, vectors in vectors_by_label.items()
        for vector in vectors
    ]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    matrix_df = materialize(
        spark.createDataFrame(rows_with_ids, ["row_id", "label", "features"])
    )
    synthetic = oversample_minority_classes(
        matrix_df, count_rows_by_label(matrix_df)
    ).collect()
    assert Counter(row.label for row in synthetic) == {"sqli": 297}
    pair_counts = Counter((row.row_id, row.neighbour_id) for row in synthetic)
    assert set(pair_counts) == {
        (a, b) for a in range(300, 303) for b in range(300, 303) if a != b
    }
    for n_sampled in pair_counts.values():
        assert_near_expectation(n_sampled, 297, 1 / 6)
    assert all(
        (row.distance == 0) == (row.features.numNonzeros() == 0) for row in synthetic
    )
    assert sorted(
        oversample_minority_classes(
            matrix_df.repartition(3), count_rows_by_label(matrix_df)
        ).collect()
    ) == sorted(synthetic)
    assert oversample_minority_classes(matrix_df.limit(0), {}).isEmpty()
