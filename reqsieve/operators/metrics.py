"""Compute quality metrics and evaluate release criteria from labelled predictions.

Rows are aggregated once into confusion counts per model, and the quality metrics are derived from those counts.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lag,
    least,
    lit,
    stddev_pop,
    when,
)

from reqsieve.functions.decisions import has_valid_probabilities, predicted_class
from reqsieve.functions.labels import LABELS
from reqsieve.functions.numbers import percentage
from reqsieve.operators.curation import filter_labelled
from reqsieve.operators.frames import explode_records
from reqsieve.operators.quantiles import exact_quantile
from reqsieve.operators.sampling import SPLITS, TEST, TRAIN

VERSION = "model_version"
PREVIOUS_VERSION, DEPLOYED_VERSION = "v1", "v2"
QUALITY_METRICS = ["recall_sqli", "recall_xss", "recall_benign", "f1_macro", "fpr"]
REPORT_MEASURES = ("precision", "recall", "f1")
# Maps each classification report row to the suffix of its metric columns.
REPORT_ITEMS = {label: label for label in LABELS} | {
    "macro avg": "macro",
    "weighted avg": "weighted",
}
MAX_FALSE_POSITIVE_RATE = 0.005
MAX_LATENCY_MS = 50.0


class ReleaseCriterion(NamedTuple):
    """A metric threshold that a model must meet to be released."""

    metric: str
    limit: float
    is_minimum: bool
    flag: str

    def holds(self) -> Column:
        """Return whether the metric column meets the threshold, treating null as false."""
        value = col(self.metric)
        return coalesce(
            value >= self.limit if self.is_minimum else value <= self.limit, lit(False)
        )


RELEASE_CRITERIA = (
    ReleaseCriterion("recall_sqli", 0.95, is_minimum=True, flag="recall_sqli_pass"),
    ReleaseCriterion("recall_xss", 0.95, is_minimum=True, flag="recall_xss_pass"),
    ReleaseCriterion("fpr", MAX_FALSE_POSITIVE_RATE, is_minimum=False, flag="fpr_pass"),
    ReleaseCriterion("f1_macro", 0.95, is_minimum=True, flag="f1_macro_pass"),
    ReleaseCriterion(
        "latency_p95_ms", MAX_LATENCY_MS, is_minimum=False, flag="latency_pass"
    ),
)


def meets_all_criteria() -> Column:
    """Return whether all ``RELEASE_CRITERIA`` are met."""
    return least(*[criterion.holds() for criterion in RELEASE_CRITERIA])


def with_labels(eval_scores: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join evaluation scores to labelled payloads and add ``predicted``, which is null for invalid probabilities."""
    predicted = when(has_valid_probabilities(), predicted_class())
    return eval_scores.join(filter_labelled(payloads), "row_id").withColumn(
        "predicted", predicted
    )


def get_recorded_split(
    eval_scores: DataFrame, version: str = DEPLOYED_VERSION
) -> DataFrame:
    """Return the ``row_id, split`` assignments recorded for a model version."""
    return eval_scores.where(
        (col(VERSION) == version) & col("split").isin(*SPLITS)
    ).select("row_id", "split")


def filter_scored_in_splits(scores: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits that have valid probabilities."""
    return scores.where(col("split").isin(*splits) & has_valid_probabilities())


def confusion_counts(predictions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate predictions into one row per key with nine ``<label>_as_<predicted>`` count columns."""
    count_exprs = [
        expr(
            f"sum(IF(label = '{label}' AND predicted = '{predicted}', count, 0)) AS {label}_as_{predicted}"
        )
        for label in LABELS
        for predicted in LABELS
    ]
    return (
        predictions.groupBy(*keys, "label", "predicted")
        .count()
        .groupBy(*keys)
        .agg(*count_exprs)
    )


def _sum_over_labels_sql(template: str) -> str:
    """Build a SQL expression that sums ``template`` over all labels, substituting each label for ``{0}``."""
    return "(" + " + ".join(template.format(label) for label in LABELS) + ")"


def _safe_ratio_sql(numerator: str, denominator: str, alias: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D) AS {alias}"


def compute_quality_metrics(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute confusion counts and classification metrics per key; division by zero gives 0.

    Columns are ``<measure>_<label>``, ``<measure>_macro`` and ``<measure>_weighted`` for precision,
    recall and f1, plus ``support_<label>``, ``support``, ``accuracy`` and ``fpr``.
    """
    total_exprs = []
    per_label_exprs = []
    average_exprs = []
    for label in LABELS:
        true_positives = f"{label}_as_{label}"
        total_exprs.append(
            f"{_sum_over_labels_sql(label + '_as_{0}')} AS support_{label}"
        )
        total_exprs.append(
            f"{_sum_over_labels_sql('{0}_as_' + label)} AS called_{label}"
        )
        per_label_exprs.append(
            _safe_ratio_sql(true_positives, f"called_{label}", f"precision_{label}")
        )
        per_label_exprs.append(
            _safe_ratio_sql(true_positives, f"support_{label}", f"recall_{label}")
        )
        per_label_exprs.append(
            _safe_ratio_sql(
                f"2 * {true_positives}",
                f"support_{label} + called_{label}",
                f"f1_{label}",
            )
        )
    for measure in REPORT_MEASURES:
        average_exprs.append(
            f"{_sum_over_labels_sql(measure + '_{0}')} / {len(LABELS)} AS {measure}_macro"
        )
        average_exprs.append(
            _safe_ratio_sql(
                _sum_over_labels_sql(measure + "_{0} * support_{0}"),
                "support",
                f"{measure}_weighted",
            )
        )
    return (
        confusion_counts(predictions, *keys)
        .selectExpr("*", *total_exprs)
        .selectExpr(
            "*", *per_label_exprs, f"{_sum_over_labels_sql('support_{0}')} AS support"
        )
        .selectExpr(
            "*",
            *average_exprs,
            _safe_ratio_sql(_sum_over_labels_sql("{0}_as_{0}"), "support", "accuracy"),
            _safe_ratio_sql("benign_as_sqli + benign_as_xss", "support_benign", "fpr"),
        )
    )


def build_confusion_matrix(scores: DataFrame) -> DataFrame:
    """Build the test set confusion matrix, with one row per version and true label."""
    records = (
        {"label": label}
        | {f"pred_{predicted}": col(f"{label}_as_{predicted}") for predicted in LABELS}
        for label in LABELS
    )
    matrix = confusion_counts(filter_scored_in_splits(scores, TEST), VERSION).select(
        VERSION, explode_records(records)
    )
    return matrix.withColumn("support", expr(_sum_over_labels_sql("pred_{0}")))


def report_item_columns(item: str) -> dict[str, Column]:
    """Return the ``compute_quality_metrics`` columns for the precision, recall, F1 and support of a ``REPORT_ITEMS`` entry."""
    measures = {
        measure: col(f"{measure}_{REPORT_ITEMS[item]}") for measure in REPORT_MEASURES
    }
    return measures | {
        "support": col(f"support_{item}" if item in LABELS else "support")
    }


def build_classification_report(scores: DataFrame) -> DataFrame:
    """Report per-class and average precision, recall and F1 on the test set for each version."""
    report_rows = explode_records(
        {"item": item} | report_item_columns(item) for item in REPORT_ITEMS
    )
    return compute_quality_metrics(
        filter_scored_in_splits(scores, TEST), VERSION
    ).select(VERSION, report_rows, "accuracy")


def summarise_folds(scores: DataFrame) -> DataFrame:
    """Return the cross-validation mean and standard deviation, plus the test value, per version and metric."""
    is_train = col("split") == TRAIN
    predictions = (
        filter_scored_in_splits(scores, TRAIN, TEST)
        .where(~is_train | col("fold").isNotNull())
        .withColumn("fold", when(is_train, col("fold")))
    )
    fold_value = when(is_train, col("value"))
    return (
        compute_quality_metrics(predictions, VERSION, "split", "fold")
        .unpivot([VERSION, "split"], QUALITY_METRICS, "metric", "value")
        .groupBy(VERSION, "metric")
        .agg(
            count(fold_value).cast("int").alias("n_folds"),
            F.round(avg(fold_value), 4).alias("mean"),
            F.round(stddev_pop(fold_value), 4).alias("std"),
            F.max(when(~is_train, col("value"))).alias("test_value"),
        )
        .where(col("n_folds") > 0)
    )


def compute_release_metrics(scores: DataFrame, split: str = TEST) -> DataFrame:
    """Compute the quality metrics and exact ``latency_p95_ms`` of a split for each version."""
    predictions = filter_scored_in_splits(scores, split)
    latency = exact_quantile(
        predictions, VERSION, "latency_ms", 0.95
    ).withColumnRenamed("quantile", "latency_p95_ms")
    return compute_quality_metrics(predictions, VERSION).join(latency, VERSION, "left")


def evaluate_release_criteria(scores: DataFrame) -> DataFrame:
    """Return the test value, threshold and pass/fail result per version and release criterion."""
    results = explode_records(
        {
            "metric": criterion.metric,
            "value": col(criterion.metric),
            "threshold": criterion.limit,
            "passed": criterion.holds(),
        }
        for criterion in RELEASE_CRITERIA
    )
    return compute_release_metrics(scores).select(
        VERSION, results, meets_all_criteria().alias("all_pass")
    )


def compute_split_sizes(scores: DataFrame) -> DataFrame:
    """Count rows per version, split and label, with the percentage of the split and the count after training set balancing."""
    split_window = Window.partitionBy(VERSION, "split")
    n_rows = col("n_rows")
    n_balanced = when(
        col("split") == TRAIN, F.max(n_rows).over(split_window)
    ).otherwise(n_rows)
    sizes = scores.groupBy(VERSION, "split", "label").agg(count("*").alias("n_rows"))
    return sizes.withColumns(
        {
            "pct": percentage(n_rows, F.sum(n_rows).over(split_window)),
            "n_balanced": n_balanced,
        }
    )


def compute_version_deltas(scores: DataFrame) -> DataFrame:
    """Compute the change in each test metric between consecutive versions, in percentage points."""
    metric_window = Window.partitionBy("metric").orderBy(VERSION)
    return (
        compute_quality_metrics(filter_scored_in_splits(scores, TEST), VERSION)
        .unpivot(VERSION, ["accuracy", *QUALITY_METRICS], "metric", "new_value")
        .select(
            VERSION,
            "metric",
            lag(VERSION).over(metric_window).alias("previous_version"),
            lag("new_value").over(metric_window).alias("old_value"),
            "new_value",
        )
        .where(col("previous_version").isNotNull())
        .withColumn("delta_pp", 100 * (col("new_value") - col("old_value")))
    )
