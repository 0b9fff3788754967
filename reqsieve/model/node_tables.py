"""Read and write tree nodes in Spark ML's random forest persistence format."""

import json
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    array_repeat,
    col,
    get,
    lit,
    zeroifnull,
)

from reqsieve.model.trees import LEAF, Tree
from reqsieve.operators.frames import record
from reqsieve.storage import files
from reqsieve.storage.workspace import create_scratch_folder

NODE_SCHEMA = "tree_no long, node long, column long, threshold double, gain double, totals array<double>, left long, right long"


def save_as_model(
    nodes: DataFrame, n_trees: int, n_features: int, n_classes: int
) -> str:
    """Save ``nodes`` as a Spark ML forest in a scratch folder and return its path.

    ``nodes`` must match ``NODE_SCHEMA``, with trees numbered from 0.
    """
    spark = nodes.sparkSession
    weights = [col("totals")[class_idx] for class_idx in range(n_classes)]
    folder = create_scratch_folder(spark)

    def build_metadata(model_type: str, **fields: object) -> str:
        class_name = (
            f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        )
        header = {
            "class": class_name,
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": f"{model_type}_{uuid.uuid4().hex}",
        }
        return json.dumps(
            header | {"paramMap": {"impurity": "gini"}, "defaultParamMap": {}} | fields
        )

    split = {
        "featureIndex": col("column").cast("int"),
        "leftCategoriesOrThreshold": array_repeat(
            "threshold", (col("column") != LEAF).cast("int")
        ),
        "numCategories": -1,
    }
    node = {
        "id": col("node").cast("int"),
        "prediction": array_position(array(*weights), array_max(array(*weights))) - 1.0,
        "impurity": 1 - sum(weight**2 for weight in weights) / sum(weights) ** 2,
        "impurityStats": array(*weights),
        "rawCount": col("totals")[n_classes].cast("long"),
        "gain": col("gain"),
        "leftChild": col("left").cast("int"),
        "rightChild": col("right").cast("int"),
        "split": record(split),
    }
    node_data = nodes.select(
        col("tree_no").cast("int").alias("treeID"), record(node).alias("nodeData")
    )
    node_data.write.parquet(f"{folder}/data")
    trees = spark.range(0, n_trees, 1, 1).select(
        col("id").cast("int"), lit(build_metadata("DecisionTree")), lit(1.0)
    )
    trees.toDF("treeID", "metadata", "weights").write.parquet(f"{folder}/treesMetadata")
    shape = {"numFeatures": n_features, "numClasses": n_classes, "numTrees": n_trees}
    forest_metadata = build_metadata(
        "RandomForest", paramMap={"impurity": "gini", "numTrees": n_trees}, **shape
    )
    files.write_text(spark, f"{folder}/metadata/part-00000", forest_metadata)
    return folder


def read_trees(spark: SparkSession, folder: str) -> list[Tree]:
    """Read the trees of a saved forest. Only continuous features are supported."""
    node_data = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
    fields = {
        "column": col("split.featureIndex"),
        "threshold": zeroifnull(get("split.leftCategoriesOrThreshold", 0)),
        "totals": array_append("impurityStats", col("rawCount").cast("double")),
        "left": col("leftChild"),
        "right": col("rightChild"),
    }
    nodes = (
        node_data.withColumns(fields).select("treeID", "id", *Tree._fields).toArrow()
    )
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    totals = (
        nodes["totals"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    roots = np.flatnonzero(nodes["id"].to_numpy() == 0)
    field_arrays = [
        np.split(totals if name == "totals" else nodes[name].to_numpy(), roots[1:])
        for name in Tree._fields
    ]
    return list(map(Tree, *field_arrays))
