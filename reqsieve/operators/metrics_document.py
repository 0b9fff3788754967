"""Store each model version's full evaluation as one nested JSON document, for release records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct, when

from reqsieve.functions.labels import LABELS
from reqsieve.operators import metrics
from reqsieve.operators.frames import record
from reqsieve.operators.metrics import (
    RELEASE_CRITERIA,
    QUALITY_METRICS,
    REPORT_ITEMS,
    VERSION,
)
from reqsieve.operators.sampling import TEST, TRAIN, VAL
from reqsieve.storage import files
from reqsieve.storage.text_formats import VERSION_FOLDER, version_folder

_REPORT_ITEM_TYPE = (
    "struct<precision: double, recall: double, `f1-score`: double, support: long>"
)
_MEAN_STD_TYPE = "struct<mean: double, std: double>"
DOCUMENT_SCHEMA = f"""
    model_version string,
    label_map struct<sqli: int, xss: int, benign: int>,
    classification_report struct<
        sqli: {_REPORT_ITEM_TYPE}, xss: {_REPORT_ITEM_TYPE}, benign: {_REPORT_ITEM_TYPE}, `macro avg`: {_REPORT_ITEM_TYPE}, `weighted avg`: {_REPORT_ITEM_TYPE}, accuracy: double
    >,
    confusion_matrix array<array<long>>,
    fpr_explicit double, recall_sqli double, recall_xss double, f1_macro double, latency_p95_ms double,
    criteria struct<
        recall_sqli_pass: boolean, recall_xss_pass: boolean, fpr_pass: boolean, f1_macro_pass: boolean,
        latency_pass: boolean, all_pass: boolean
    >,
    cv_summary struct<
        recall_sqli: {_MEAN_STD_TYPE}, recall_xss: {_MEAN_STD_TYPE}, recall_benign: {_MEAN_STD_TYPE}, f1_macro: {_MEAN_STD_TYPE}, fpr: {_MEAN_STD_TYPE}
    >,
    split_sizes struct<train_original: long, train_balanced: long, val: long, test: long>
"""


def _build_cv_summaries(scores: DataFrame) -> DataFrame:
    fold_stats = {
        name: F.max(when(col("metric") == name, struct("mean", "std")))
        for name in QUALITY_METRICS
    }
    return (
        metrics.summarise_folds(scores)
        .groupBy(VERSION)
        .agg(record(fold_stats).alias("cv_summary"))
    )


def _build_split_sizes(scores: DataFrame) -> DataFrame:
    def sum_for_split(split: str, count_col: str = "n_rows") -> Column:
        return F.sum(when(col("split") == split, col(count_col)).otherwise(0))

    sizes = {
        "train_original": sum_for_split(TRAIN),
        "train_balanced": sum_for_split(TRAIN, "n_balanced"),
    }
    sizes |= {split: sum_for_split(split) for split in (VAL, TEST)}
    return (
        metrics.compute_split_sizes(scores)
        .groupBy(VERSION)
        .agg(record(sizes).alias("split_sizes"))
    )


def _build_report_item(item: str) -> Column:
    return record(
        {
            "f1-score" if name == "f1" else name: value
            for name, value in metrics.report_item_columns(item).items()
        }
    )


def build_documents(scores: DataFrame) -> DataFrame:
    """Build one ``DOCUMENT_SCHEMA`` row for each version that has scored test rows."""
    report = {item: _build_report_item(item) for item in REPORT_ITEMS} | {
        "accuracy": col("accuracy")
    }
    matrix = [
        array(*[f"{label}_as_{predicted}" for predicted in LABELS]) for label in LABELS
    ]
    criteria = {criterion.flag: criterion.holds() for criterion in RELEASE_CRITERIA} | {
        "all_pass": metrics.meets_all_criteria()
    }
    return (
        metrics.compute_release_metrics(scores)
        .join(_build_cv_summaries(scores), VERSION, "left")
        .join(_build_split_sizes(scores), VERSION, "left")
        .select(
            VERSION,
            record({label: code for code, label in enumerate(LABELS)}).alias(
                "label_map"
            ),
            record(report).alias("classification_report"),
            array(*matrix).alias("confusion_matrix"),
            F.round("fpr", 6).alias("fpr_explicit"),
            *[
                F.round(name, 4).alias(name)
                for name in ("recall_sqli", "recall_xss", "f1_macro")
            ],
            F.round("latency_p95_ms", 2).alias("latency_p95_ms"),
            record(criteria).alias("criteria"),
            "cv_summary",
            "split_sizes",
        )
    )


def write_documents(scores: DataFrame, path: str) -> None:
    """Write the metrics documents partitioned by version, with one JSON file per partition."""
    documents = build_documents(scores).select("*", version_folder())
    documents.write.partitionBy(VERSION_FOLDER).json(
        path, ignoreNullFields=False, encoding="UTF-8"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the metrics documents, failing on any that doesn't match the schema."""
    reader = spark.read.schema(DOCUMENT_SCHEMA).options(
        mode="FAILFAST", recursiveFileLookup=True
    )
    return reader.json(files.require(spark, path, "metrics documents"))
