"""Compute feature importances for a saved detector's random forest."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from reqsieve.functions.structure import FEATURE_NAMES
from reqsieve.model.detector import DETECTOR_FOLDER, Detector
from reqsieve.model.features import MANUAL, profile_columns
from reqsieve.storage.releases import Release


def column_importance(model: Release, documents: DataFrame) -> DataFrame:
    """Return each feature's block, name, nonzero count in ``documents``, split count and importance.

    Importance is the feature's share of a tree's decrease in Gini impurity, averaged over the trees that split.
    """
    spark = model.spark
    detector = Detector.load(model)
    blocks = {
        v.analyzer.name: v.terms.to_pylist() for v in detector.space.vocabularies
    } | {MANUAL: FEATURE_NAMES}
    columns = {
        "feature_no": pa.array(range(detector.space.width), pa.int32()),
        "block": [block for block, names in blocks.items() for _ in names],
        "name": [name for names in blocks.values() for name in names],
        "importance": detector.forest.trees.featureImportances.toArray(),
    }
    nodes = spark.read.parquet(model.path(f"{DETECTOR_FOLDER}/stages/*/data"))
    split_counts = (
        nodes.groupBy("nodeData.split.featureIndex")
        .count()
        .toDF("feature_no", "n_splits")
    )
    feature_stats = profile_columns(
        documents, detector.space.vocabularies
    ).withColumnRenamed("column_no", "feature_no")
    features = spark.createDataFrame(pa.table(columns)).join(
        feature_stats, "feature_no", "left"
    )
    counts = [zeroifnull(name).alias(name) for name in ("n_nonzero", "n_splits")]
    return features.join(split_counts, "feature_no", "left").select(
        "feature_no", "block", "name", *counts, "importance"
    )


def compute_block_importance(importances: DataFrame) -> DataFrame:
    """Return each feature block's total importance and its counts of used and unused features."""
    is_used = col("n_splits") > 0
    counts = count_if(is_used).alias("used_columns"), count_if(~is_used).alias(
        "unused_columns"
    )
    return importances.groupBy("block").agg(
        F.sum("importance").alias("importance"), *counts
    )
