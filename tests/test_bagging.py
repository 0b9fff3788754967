"""Tests for sharding, bootstrap sampling, the bagged forest and the out-of-bag label audit."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col
from reqsieve.functions.draws import Draw
from reqsieve.model.bagging import BagLayout
from reqsieve.model.forest import ForestSettings, build_training_bags
from reqsieve.operators.sampling import with_split
from tests.support.models import group_by, probabilities
from tests.support.tables import (
    assert_near_expectation,
    assert_rows_equal,
    collect_records,
    collect_tuples,
)

CLASS_SIZES = {"benign": 700, "sqli": 180, "xss": 120}
WEIGHTS_ONLY = ForestSettings(oversample=False)


@pytest.fixture(scope="module")
def numbered(spark):
    """Return a stub feature matrix with the label counts in ``CLASS_SIZES``."""
    label_expr = "CASE WHEN id < 700 THEN 'benign' WHEN id < 880 THEN 'sqli' ELSE 'xss' END AS label"
    return spark.range(1_000, numPartitions=2).selectExpr(
        "id AS row_id", label_expr, "id AS features"
    )


@pytest.mark.parametrize(
    ("n_rows", "expected"),
    [(1, (1, 8)), (101, (2, 8)), (201, (4, 8)), (401, (8, 8)), (10**9, (10**7, 10**7))],
)
def test_bag_layout_adds_shards_to_bound_shard_size(n_rows, expected):
    assert BagLayout.of(n_rows, shard_rows=100, min_bags=8) == BagLayout(*expected)


@pytest.mark.parametrize("at_least", [0, 1])
def test_bootstrap_counts_are_poisson(spark, at_least):
    counts = dict(
        collect_tuples(
            spark.range(50_000)
            .groupBy(Draw.of(col("id"), "test").poisson(at_least))
            .count()
        )
    )
    assert min(counts) == at_least
    for k in range(at_least, 5):
        assert_near_expectation(
            counts[k], 50_000, 1 / math.factorial(k) / (math.e - at_least)
        )


def test_shards_are_disjoint_stratified_and_cover_all_rows(numbered):
    bags = build_training_bags(numbered, replace(WEIGHTS_ONLY, shard_rows=90))
    rows = collect_records(bags.rows)
    assert sorted(row.row_id for row in rows) == list(range(1_000))
    assert (
        bags.layout == BagLayout(12, 12)
        and max(Counter(row.bag for row in rows).values()) <= 90
    )
    for (_, label), n_rows in Counter((row.bag, row.label) for row in rows).items():
        assert abs(n_rows - CLASS_SIZES[label] / 12) < 1


def test_bootstrap_weights_are_class_balanced_and_independent_of_partitioning(numbered):
    bags = build_training_bags(numbered, WEIGHTS_ONLY)
    rows = collect_records(bags.rows)
    bags_per_row = Counter(row.row_id for row in rows)
    assert (
        len(bags_per_row) == 1_000
        and 1
        <= min(bags_per_row.values())
        < max(bags_per_row.values())
        < bags.layout.n_bags
    )
    for bag_rows in group_by(rows, "bag").values():
        for label_rows in group_by(bag_rows, "label").values():
            assert sum(row.weight for row in label_rows) == pytest.approx(
                sum(row.draws for row in bag_rows) / 3
            )
            assert np.ptp([row.weight / row.draws for row in label_rows]) < 1e-12
    assert_rows_equal(
        build_training_bags(numbered.repartition(5), WEIGHTS_ONLY).rows, bags.rows
    )


def test_downsamples_only_labels_above_row_limit(spark):
    matrix = spark.range(110).selectExpr(
        "id AS row_id", "if(id < 10, 'xss', 'benign') AS label", "id AS features"
    )
    sampled_df = build_training_bags(
        matrix, ForestSettings(max_rows_per_label=40)
    ).rows.dropDuplicates(["row_id", "copy_no"])
    rows_by_label = group_by(collect_records(sampled_df), "label")
    sizes = {
        label: (len(rows), len({row.features for row in rows}))
        for label, rows in rows_by_label.items()
    }
    assert sizes == {"benign": (40, 40), "xss": (40, 10)}
