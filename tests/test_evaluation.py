import csv
import json
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from reqsieve import plans
from reqsieve.operators.metrics import compute_quality_metrics
from reqsieve.operators.quantiles import exact_quantile
from reqsieve.plans import evaluation_sql, splits_sql
from reqsieve.storage.releases import Releases
from tests.support import plain
from tests.support.tables import assert_rows_equal, collect_records, collect_tuples


def test_metrics_for_known_confusion_matrix(spark):
    matrix = [[54_631, 1, 313], [44, 33_677, 2], [75, 1, 17_550]]
    cells = [
        (label, predicted, n)
        for label, row in zip(plain.LABELS, matrix)
        for predicted, n in zip(plain.LABELS, row)
    ]
    df = spark.createDataFrame(cells, "label string, predicted string, n int")
    (metrics,) = collect_records(
        compute_quality_metrics(df.select("*", explode(sequence(lit(1), "n"))))
    )
    assert [
        round(x, 4) for x in (metrics.recall_sqli, metrics.recall_xss, metrics.f1_macro)
    ] == [0.9943, 0.9986, 0.9948]
    assert [round(x, 6) for x in (metrics.fpr, metrics.accuracy)] == [
        0.004312,
        0.995898,
    ]


@pytest.mark.parametrize("accuracy", [50, 1_000, 100_000])
@pytest.mark.parametrize("q", [0.0, 0.95])
def test_quantile_is_exact_regardless_of_sketch_accuracy(spark, q, accuracy):
    rng = random.Random(4)
    groups = {
        f"n={n}": [rng.lognormvariate(0, 2) for _ in range(n)]
        for n in (1, 2, 49, 50, 51, 1_000, 20_001)
    }
    groups["mostly one value"] = [7.0] * 9_500 + [
        rng.uniform(-5, 20) for _ in range(1_000)
    ]
    values = [
        (name, value)
        for name, group in groups.items()
        for value in [*group, None, np.nan, np.inf]
    ]
    df = spark.createDataFrame(values, "name string, x double")
    expected = [(name, float(np.quantile(group, q))) for name, group in groups.items()]
    assert_rows_equal(exact_quantile(df, "name", "x", q, accuracy), expected)


def test_metrics_documents_match_individual_reports(spark, data, out_dir):
    def query_as_dict(sql, key_length=2):
        return {
            row[:key_length]: row[key_length:]
            for row in collect_tuples(data.query(sql))
        }

    summary_df = plans.metrics_document(spark, data.dir, out_dir)
    matrix = query_as_dict(evaluation_sql.CONFUSION_MATRIX)
    verdicts = query_as_dict(evaluation_sql.RELEASE_VERDICTS)
    sizes = query_as_dict(splits_sql.SPLIT_SIZES, 3)
    expected = []
    for version in {version for version, _ in verdicts}:
        decimals = {
            "fpr": 6,
            "recall_sqli": 4,
            "recall_xss": 4,
            "f1_macro": 4,
            "latency_p95_ms": 2,
        }
        rounded = [
            (value := verdicts[version, name][0]) and round(value + 1e-12, n)
            for name, n in decimals.items()
        ]
        totals = [
            sum(
                values[column]
                for key, values in sizes.items()
                if key[:2] == (version, split)
            )
            for split, column in (("train", 0), ("train", 2), ("val", 0), ("test", 0))
        ]
        counts = [list(matrix[version, label][:3]) for label in plain.LABELS]
        expected.append(
            (version, counts, *rounded, verdicts[version, "fpr"][-1], *totals)
        )
    assert_rows_equal(summary_df, expected)

    paths = Path(Releases(spark, out_dir).latest().path("metrics")).glob("*/*.json")
    documents = {
        (document := json.loads(path.read_text("utf-8")))["model_version"]: document
        for path in paths
    }
    assert len(documents) == len(expected)
    for (version, item), report_row in query_as_dict(
        evaluation_sql.CLASS_REPORT
    ).items():
        expected_metrics = dict(
            zip(("precision", "recall", "f1-score", "support"), report_row)
        )
        assert documents[version]["classification_report"][item] == pytest.approx(
            expected_metrics
        )
        assert documents[version]["label_map"] == {"sqli": 0, "xss": 1, "benign": 2}
        assert (
            documents[version]["criteria"]["latency_pass"]
            == verdicts[version, "latency_p95_ms"][2]
        )
    for (version, metric), (_, mean, std, _) in query_as_dict(
        evaluation_sql.FOLD_SUMMARY
    ).items():
        assert documents[version]["cv_summary"][metric] == {"mean": mean, "std": std}


def test_false_positive_files_are_sorted_and_exist_even_if_empty(
    spark, hostile, out_dir
):
    report_df = plans.false_positive_report(spark, hostile.dir, out_dir)
    written = []
    for version_dir in Path(
        Releases(spark, out_dir).latest().path("false_positives")
    ).glob("version=*"):
        files = [
            list(csv.reader(path.open(newline="", encoding="utf-8")))
            for path in sorted(version_dir.glob("*.csv"))
        ]
        assert {tuple(file[0]) for file in files} == {tuple(report_df.columns)}
        written.append([(int(row[1]), row[2]) for file in files for row in file[1:]])
    sorted_rows = sorted(
        collect_records(report_df),
        key=lambda row: (-max(row.proba_sqli, row.proba_xss), row.row_id),
    )
    versions = {row.model_version for row in hostile.eval_scores}
    expected = [
        [
            (row.row_id, row.payload)
            for row in sorted_rows
            if row.model_version == version
        ]
        for version in versions
    ]
    assert [] in expected and sorted(written) == sorted(expected)


def test_threshold_tuning_allows_fpr_equal_to_limit(spark, folder):
    rows = [("benign", 0.0)] * 198 + [
        ("benign", 0.29),
        ("benign", 0.6),
        ("sqli", 0.57),
        ("sqli", 0.2),
    ]
    base_score = {
        "model_version": "v",
        "split": "val",
        "proba_xss": 0.0,
        "proba_benign": 0.0,
    }
    folder.add(
        payloads=[{"row_id": n, "label": label} for n, (label, _) in enumerate(rows)],
        eval_scores=[
            base_score | {"row_id": n, "proba_sqli": p} for n, (_, p) in enumerate(rows)
        ],
    )
    assert_rows_equal(
        plans.tune_thresholds(spark, folder.dir), [("v", 57, 101, 0.5, 0.005, 0.0, 0.0)]
    )
