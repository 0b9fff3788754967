"""Test that training and scoring avoid unnecessary writes, data transfer and recomputation without changing results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from reqsieve import plans
from reqsieve.model.features import cells_to_sparse_vectors
from reqsieve.model.forest import ForestSettings
from reqsieve.model.trees import LEAF, Tree
from reqsieve.model.voting import BatchPredictor
from reqsieve.operators import traffic
from reqsieve.operators.sampling import with_split
from reqsieve.plans import training
from reqsieve.storage import workspace
from tests.support.models import recorded_split_rows

TINY_FOREST = ForestSettings(trees=4, min_bags=2)


def count_python_eval_nodes(df):
    return df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")


@pytest.fixture
def stored_columns(monkeypatch):
    """Record the column names of all scratch tables written during the test."""
    original_write = workspace.write_table
    column_names = set()

    def write_spy(df, *args):
        column_names.update(df.columns)
        return original_write(df, *args)

    monkeypatch.setattr(workspace, "write_table", write_spy)
    return column_names


@pytest.fixture
def built_models(monkeypatch):
    """Record the paths of all Spark ML random forest models loaded during the test."""
    original_load = RandomForestClassificationModel.load
    model_paths = []

    def load_spy(path):
        model_paths.append(path)
        return original_load(path)

    monkeypatch.setattr(RandomForestClassificationModel, "load", load_spy)
    return model_paths


def test_compare_balancing_does_not_materialize_feature_vectors(
    spark, sample, stored_columns
):
    assert plans.compare_balancing(spark, sample.dir, TINY_FOREST).count() == 3 * len(
        recorded_split_rows(sample, "test")
    )
    assert "payload" in stored_columns and "features" not in stored_columns


def test_false_positive_analysis_builds_spark_ml_model_only_for_saving(
    spark, sample, built_models
):
    benign_rows = [
        row for row in recorded_split_rows(sample, "val") if row[1] == "benign"
    ]
    assert plans.analyse_false_positives(
        spark, sample.dir, forest=TINY_FOREST
    ).count() == len(benign_rows)
    assert len(built_models) == 1


def test_cross_validation_stores_no_vectors_and_builds_no_spark_ml_model(
    spark, sample, stored_columns, built_models
):
    assert plans.cross_validate_forest(spark, sample.dir, TINY_FOREST).count() == len(
        recorded_split_rows(sample, "train")
    )
    assert "features" not in stored_columns and not built_models


def test_feature_importance_reuses_materialized_corpus(spark, sample, monkeypatch):
    original_importance = training.column_importance
    input_files = []

    def importance_spy(model, documents):
        input_files.extend(documents.inputFiles())
        return original_importance(model, documents)

    monkeypatch.setattr(training, "column_importance", importance_spy)
    importance_rows = plans.forest_feature_importance(
        spark, sample.dir, forest=TINY_FOREST
    ).collect()
    assert sum(
        row.importance for row in importance_rows if row.n_nonzero
    ) == pytest.approx(1)
    assert input_files and not any("payloads.parquet" in path for path in input_files)


def test_retraining_deduplicates_and_decodes_only_reviewed_requests(
    spark, sample, monkeypatch, stored_columns
):
    original_request_texts = traffic.request_texts
    decoded_ids = set()

    def request_texts_spy(requests):
        decoded_ids.update(
            row.request_id for row in requests.select("request_id").collect()
        )
        return original_request_texts(requests)

    monkeypatch.setattr(traffic, "request_texts", request_texts_spy)
    test_ids = [
        row.request_id
        for row in plans.retrain_with_reviews(
            spark, sample.dir, forest=TINY_FOREST
        ).collect()
    ]
    assert (
        set(test_ids)
        < decoded_ids
        <= {review.request_id for review in sample.request_reviews}
    )
    assert len(test_ids) == len(set(test_ids)) > 0 and "features" not in stored_columns


def test_batch_predictor_searches_only_values_within_threshold_range(monkeypatch):
    totals = np.array([[2.0, 2, 0, 4], [2, 0, 0, 2], [0, 2, 0, 2]])
    children = np.array([[1, -1, -1], [2, -1, -1]])
    predictor = BatchPredictor(
        [
            Tree(
                np.array([1, LEAF, LEAF]),
                np.array([0.5, 0, 0]),
                np.zeros(3),
                totals,
                *children
            )
        ]
    )
    cells = (
        np.arange(6),
        np.array([0, 1, 1, 1, 2, 7]),
        np.array([0.9, 0.25, 0.5, 0.9, 0.1, 0.9]),
    )
    vectors = cells_to_sparse_vectors(cells, 6, np.ones(8))
    searchsorted = np.searchsorted
    key_counts = []
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda thresholds, keys: key_counts.append(len(keys))
        or searchsorted(thresholds, keys),
    )
    (votes,) = predictor.votes(vectors)
    assert votes.argmax(axis=1).tolist() == [0, 0, 0, 1, 0, 0] and sum(key_counts) == 2
