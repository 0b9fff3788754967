"""Test models on held-out rows. Most tests use small forests to keep the runtime short."""

import json
import math
import subprocess
import sys
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.compute as pc
import pytest

from reqsieve import plans
from reqsieve.errors import MissingInputError
from reqsieve.model.features import FeatureSpace
from reqsieve.model.forest import Forest, ForestSettings
from reqsieve.operators.sampling import with_split
from reqsieve.sources.synthetic import load_templates
from reqsieve.sources.tables import read_table
from reqsieve.storage.releases import Releases
from reqsieve.streaming.decisions import filter_arriving_requests
from tests.support import plain
from tests.support.models import (
    assert_prediction_is_argmax,
    group_by,
    macro_f1,
    probabilities,
    recorded_split_rows,
)
from tests.support.tables import assert_rows_equal, collect_records, collect_tuples

SMALL_FOREST = ForestSettings(trees=30, min_bags=4)


def assert_same_ids_and_labels(rows, expected):
    assert_rows_equal(
        [(row.row_id, row.label) for row in rows], [row[:2] for row in expected]
    )


@pytest.fixture(scope="module")
def trained(spark, sample, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    return model_dir, collect_records(
        plans.train_and_validate(spark, sample.dir, model_dir, SMALL_FOREST)
    )


@pytest.fixture
def model_dir(trained):
    return trained[0]


def test_training_predicts_held_out_rows_and_records_metrics(spark, sample, trained):
    model_dir, rows = trained
    assert_same_ids_and_labels(
        rows,
        [
            (row.row_id, row.label)
            for row in plain.deduplicate_payloads(
                plain.labelled(sample.payloads)
            ).values()
        ],
    )
    splits = group_by(rows, "split")
    assert {(row.predicted, *probabilities(row)) for row in splits["train"]} == {
        (None,) * 4
    }
    assert_prediction_is_argmax(splits["val"] + splits["test"])
    assert macro_f1(splits["test"]) > 0.95

    release = Releases(spark, model_dir).latest()
    assert_rows_equal(release.read("split"), [(row.row_id, row.split) for row in rows])
    (document,) = (
        json.loads(path.read_text())
        for path in Path(release.path("metrics")).glob("*/*.json")
    )
    assert document["f1_macro"] == round(macro_f1(splits["test"]), 4)
    assert document["cv_summary"]["f1_macro"]["mean"] > 0.95
    assert 0 < document["latency_p95_ms"] < 50
    assert document["split_sizes"]["train_balanced"] == 3 * max(
        map(len, group_by(splits["train"], "label").values())
    )
    assert (
        release.report["forest"]["fitted_rows"]
        == document["split_sizes"]["train_balanced"]
    )


def test_false_positive_analysis_uses_saved_model_and_split(
    spark, sample, trained, out_dir
):
    model_dir, rows = trained
    analysed = collect_records(
        plans.analyse_false_positives(spark, sample.dir, out_dir, model_dir)
    )
    expected = [
        (row.row_id, *probabilities(row))
        for row in rows
        if (row.split, row.label) == ("val", "benign")
    ]
    assert_rows_equal([(row.row_id, *probabilities(row)) for row in analysed], expected)
    release = Releases(spark, out_dir).latest()
    assert (
        release.report["fpr"]
        == sum(row.is_false_positive for row in analysed) / len(analysed)
        < 0.05
    )
    assert list(Path(release.path("false_positives")).glob("*/*.csv"))


def test_false_positive_analysis_can_train_on_recorded_split(spark, sample):
    rows = collect_records(
        plans.analyse_false_positives(spark, sample.dir, forest=SMALL_FOREST)
    )
    expected = [
        (row_id, text)
        for row_id, label, text in recorded_split_rows(sample, "val")
        if label == "benign"
    ]
    assert_rows_equal([(row.row_id, row.payload) for row in rows], expected)
    assert_prediction_is_argmax(rows)
    assert all(row.is_false_positive == (row.predicted != "benign") for row in rows)


@pytest.mark.parametrize(
    "job",
    [
        plans.analyse_false_positives,
        plans.forest_feature_importance,
        plans.score_request_batch,
        plans.vectorize_requests,
    ],
)
def test_missing_model_raises_descriptive_error(spark, sample, out_dir, job):
    with pytest.raises(MissingInputError, match="nothing is published"):
        job(spark, sample.dir, model_dir=out_dir)


def test_batch_scoring_agrees_with_analyst_verdicts(spark, sample):
    rows = collect_records(
        plans.score_request_batch(spark, sample.dir, forest=SMALL_FOREST)
    )
    expected = [
        (row.request_id, plain.request_payload(row))
        for row in plain.deduplicate_by_request_id(sample.live_requests)
    ]
    assert_rows_equal([(row.request_id, row.payload) for row in rows], expected)
    for row in rows:
        assert (row.threat, row.confidence) == max(
            row.probabilities.items(), key=lambda item: item[1]
        )
        assert (
            row.ml_decision
            == (row.threat != "benign" and row.confidence > 0.5)
            != row.allow
        )
    verdicts = plain.latest_verdicts(sample.request_reviews)
    outcomes = Counter(
        (verdicts[row.request_id] == "benign", row.allow)
        for row in rows
        if row.request_id in verdicts
    )
    assert (
        outcomes[True, True] > 9 * outcomes[True, False]
        and outcomes[False, False] > 5 * outcomes[False, True]
    )


def test_vectorize_requests_uses_saved_detector_feature_space(
    spark, hostile, model_dir
):
    expected_df = plans.vectorize_requests(spark, hostile.dir, f"{model_dir}/features")
    assert_rows_equal(
        plans.vectorize_requests(spark, hostile.dir, model_dir), expected_df
    )


def test_threshold_can_be_overridden_without_retraining(spark, hostile, model_dir):
    rows = collect_records(
        plans.score_request_batch(spark, hostile.dir, model_dir, threshold=0.8)
    )
    attacks = [row for row in rows if row.threat != "benign"]
    assert any(0.5 < row.confidence <= 0.8 for row in attacks)
    assert all(row.ml_decision == (row.confidence > 0.8) for row in attacks)


def test_streaming_decisions_match_batch_scoring(
    spark, hostile, model_dir, folder, out_dir
):
    for batch in (
        hostile.arrow("live_requests")[:300],
        hostile.arrow("live_requests")[200:],
    ):
        log_df = plans.stream_filter_requests(
            spark, folder.add(live_requests=batch).dir, out_dir, model_dir=model_dir
        )
    decisions = {
        row[0]: row[2:5]
        for row in collect_tuples(
            plans.score_request_batch(spark, hostile.dir, model_dir)
        )
    }
    requests = plain.deduplicate_by_request_id(hostile.live_requests)
    assert_rows_equal(
        log_df,
        [
            (r.request_id, r.ts, r.method, r.path, "scored", *decisions[r.request_id])
            for r in requests
        ],
    )


def test_out_of_domain_texts_are_scored_without_truncation(
    spark, model_dir, folder, reports
):
    prose = "plain words about nothing in particular. " * 2_000
    folder.add(
        documents=[{"doc_id": 1, "text": prose}, {"doc_id": 2, "text": None}],
        pages=[
            {"page_id": 1, "html": prose + "<script>alert(1)</script>"},
            {"page_id": 2, "html": " %20 "},
        ],
    )
    results = {
        row[:2]: row[2:]
        for row in collect_tuples(
            plans.probe_foreign_text(spark, folder.dir, model_dir)
        )
    }
    assert results["documents", 2] == results["pages", 2]
    assert (results["documents", 1][0], results["pages", 1][:2]) == (
        "uncategorized",
        ("html_tag_legit", "xss"),
    )
    assert "origin='pages'  fp_group='html_tag_legit'  n_texts=1" in reports.text


def test_cross_validation_excludes_held_out_fold_from_training(
    spark, sample, monkeypatch, reports, out_dir
):
    original_fit = Forest.fit_together
    train_ids_per_fold = []

    def recording_fit(matrices, *args):
        train_ids_per_fold.extend(
            {row.row_id for row in collect_records(df.select("row_id"))}
            for df in matrices
        )
        return original_fit(matrices, *args)

    monkeypatch.setattr(Forest, "fit_together", recording_fit)
    rows = collect_records(
        plans.cross_validate_forest(spark, sample.dir, SMALL_FOREST, out_dir)
    )
    assert_same_ids_and_labels(rows, recorded_split_rows(sample, "train"))
    assert train_ids_per_fold == [
        {row.row_id for row in rows if row.fold != fold} for fold in (1, 2, 3)
    ]
    assert all(macro_f1(fold) > 0.93 for fold in group_by(rows, "fold").values())
    assert "metric='f1_macro'  mean=0.9" in reports.text
    assert [
        fold["fold"] for fold in Releases(spark, out_dir).latest().report["folds"]
    ] == [1, 2, 3]


def test_balancing_strategies(spark, sample, reports):
    rows_by_strategy = group_by(
        collect_records(plans.compare_balancing(spark, sample.dir, SMALL_FOREST)),
        "strategy",
    )
    sizes = Counter(label for _, label, _ in recorded_split_rows(sample, "train"))
    n_balanced = 3 * max(sizes.values())
    for strategy, n_train in {
        "oversample": n_balanced,
        "weights": sizes.total(),
        "both": n_balanced,
    }.items():
        assert_same_ids_and_labels(
            rows_by_strategy[strategy], recorded_split_rows(sample, "test")
        )
        assert macro_f1(rows_by_strategy[strategy]) > 0.93
        assert f"strategy='{strategy}'  n_train={n_train} " in reports.text


def test_forest_sizes(spark, sample):
    rows_by_setting = group_by(
        collect_records(plans.forest_size_tradeoff(spark, sample.dir, SMALL_FOREST)),
        "setting",
    )
    full, half, shallow = (
        rows_by_setting[name][0] for name in ("full", "half", "shallow")
    )
    assert (full.n_trees, half.n_trees, shallow.n_trees) == (30, 15, 15)
    assert full.n_nodes > half.n_nodes > shallow.n_nodes
    for rows in rows_by_setting.values():
        assert_same_ids_and_labels(rows, recorded_split_rows(sample, "val"))
        assert macro_f1(rows) > 0.85


def test_augmented_training_detects_more_attack_variants(spark, sample):
    rows = collect_records(plans.variant_robustness(spark, sample.dir, SMALL_FOREST))
    attacks = [row for row in recorded_split_rows(sample, "test") if row[1] != "benign"]
    expected = [
        (n, no, label)
        for n, label, text in attacks
        for no, _ in [(0, text), *plain.variants(text, label)]
    ]
    assert_rows_equal(
        [(row.row_id, row.variant_no, row.label) for row in rows], expected
    )
    n_baseline_correct = sum(row.predicted_plain == row.label for row in rows)
    assert sum(row.predicted_augmented == row.label for row in rows) > max(
        n_baseline_correct, 0.9 * len(rows)
    )
