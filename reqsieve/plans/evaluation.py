"""Evaluate model versions and blocking policies using the scores recorded for the corpus."""

from pyspark.sql import DataFrame, SparkSession

from reqsieve.functions.decisions import (
    BLOCK_THRESHOLD,
    should_block_per_class,
    decision_columns,
    has_valid_probabilities,
)
from reqsieve.operators import metrics, thresholds
from reqsieve.operators.metrics import MAX_FALSE_POSITIVE_RATE, VERSION
from reqsieve.operators.metrics_document import read_documents, write_documents
from reqsieve.sources.tables import read_table, read_tables
from reqsieve.storage.releases import Releases
from reqsieve.storage.workspace import materialize


def read_recorded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded scores and join them to their labelled corpus rows."""
    return metrics.with_labels(*read_tables(spark, data_dir, "eval_scores", "payloads"))


def threat_decisions(
    spark: SparkSession, data_dir: str, threshold: float = BLOCK_THRESHOLD
) -> DataFrame:
    """Apply the detector's blocking policy and the per-class policy to every recorded score."""
    decisions = decision_columns(threshold) | {
        "block_asymmetric": has_valid_probabilities() & should_block_per_class()
    }
    return (
        read_table(spark, data_dir, "eval_scores")
        .withColumns(decisions)
        .select("row_id", VERSION, *decisions)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the test set confusion matrix for each model version."""
    return metrics.build_confusion_matrix(read_recorded_scores(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's precision, recall and F1 on the test set, per class and averaged."""
    return metrics.build_classification_report(read_recorded_scores(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded cross-validation metrics with test set metrics; a gap suggests overfitting."""
    return metrics.summarise_folds(read_recorded_scores(spark, data_dir))


def acceptance_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model version against the release criteria for recall, false positive rate, F1 and latency."""
    return metrics.evaluate_release_criteria(read_recorded_scores(spark, data_dir))


def metrics_document(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each model version's evaluation as a JSON document, then read back and return the key metrics."""
    scores = materialize(
        read_recorded_scores(spark, data_dir).drop(
            "row_id", "payload", "source", "collected_at"
        )
    )
    with Releases.of_job(spark, "metrics_document", out_dir).publish() as release:
        write_documents(scores, release.path("metrics"))
    return read_documents(spark, release.path("metrics")).selectExpr(
        VERSION,
        "confusion_matrix",
        "fpr_explicit",
        "recall_sqli",
        "recall_xss",
        "f1_macro",
        "latency_p95_ms",
        "criteria.all_pass",
        "split_sizes.train_original",
        "split_sizes.train_balanced",
        "split_sizes.val AS val_rows",
        "split_sizes.test AS test_rows",
    )


def version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metric deltas between each model version and the previous one."""
    return metrics.compute_version_deltas(read_recorded_scores(spark, data_dir))


def compare_block_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attack and benign rows that each predefined policy would block."""
    return thresholds.evaluate_blocking_policies(read_recorded_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and false positive rate for each attack class, sweeping the threshold in 1% steps."""
    return thresholds.sweep_thresholds(read_recorded_scores(spark, data_dir))


def tune_thresholds(
    spark: SparkSession, data_dir: str, max_fpr: float = MAX_FALSE_POSITIVE_RATE
) -> DataFrame:
    """Find each model version's best threshold pair within ``max_fpr`` and evaluate it on the test set."""
    return thresholds.find_best_threshold_pair(
        read_recorded_scores(spark, data_dir), max_fpr
    )
