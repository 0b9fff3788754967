"""Train a random forest and predict class probabilities.

Spark ML's built-in fit stores each training row densely (80 kB with all features) and runs a job for every tree
level. Here a single job shuffles the sparse rows into bags of bounded size and trains each bag's trees in the task
that receives it. The trees are then loaded as one standard Spark ML model.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, java_method, lit

from reqsieve.concurrency import map_concurrently
from reqsieve.functions.decisions import PROBABILITY_COLUMNS, predicted_class
from reqsieve.functions.draws import SEED
from reqsieve.functions.labels import LABELS, encode_label
from reqsieve.model.bagging import ROW_KEY, BagLayout, Bags
from reqsieve.model.features import (
    PRECOMPUTED_VECTORS,
    VectorSource,
    sparse_vectors_to_cells,
    get_sparse_parts,
)
from reqsieve.model.node_tables import NODE_SCHEMA, read_trees, save_as_model
from reqsieve.model.single_votes import SingleRowPredictor
from reqsieve.model.trees import Bag, Tree
from reqsieve.model.voting import BatchPredictor
from reqsieve.operators.frames import with_column_evaluated_once
from reqsieve.operators.sampling import StratifiedSampler, oversample

# The maximum tree depth that Spark ML models support.
MAX_DEPTH = 30
# A task sorts its bags before processing them one by one; keep this small so the sort does not spill.
BAGS_PER_TASK = 8


@dataclass(frozen=True)
class ForestSettings:
    """Random forest training settings. Every tree has access to all feature columns.

    Each fit holds at most ``shard_rows`` rows. The trees are distributed over at least ``min_bags`` bags, and if
    there are more bags than ``trees``, each bag gets one. Deep trees grow with the row count, so the model's size
    is bounded by ``max_rows_per_label``: a larger class is uniformly downsampled to that many rows, and ``None``
    disables the limit. ``concurrent_fits`` defaults to one per core and doesn't affect the model.
    """

    trees: int = 300
    max_depth: int = MAX_DEPTH
    min_leaf_rows: int = 2
    max_rows_per_label: int | None = 1_000_000
    shard_rows: int = 5_000
    min_bags: int = 8
    oversample: bool = True
    class_weights: bool = True
    seed: int = SEED
    concurrent_fits: int | None = field(default=None, repr=False)

    def __post_init__(self):
        if min(self.trees, self.shard_rows, self.min_bags) < 1:
            raise ValueError(
                "a forest needs at least one tree, one bag and one row per shard"
            )
        if self.min_leaf_rows < 1 or not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"a tree needs at least one row per leaf and a depth from 0 to {MAX_DEPTH}"
            )

    def n_tasks(self, bags: Bags) -> int:
        """Return the number of tasks to split the bags across, which caps how many are processed in parallel."""
        cores = bags.draws.sparkSession.sparkContext.defaultParallelism
        n_bags = bags.layout.n_bags
        return min(
            self.concurrent_fits or cores * -(-n_bags // (cores * BAGS_PER_TASK)),
            n_bags,
        )


def build_target_column(class_no: Column, n_classes: int) -> Column:
    """Build a ``target`` column whose metadata gives Spark ML the number of classes, even if one has no rows."""
    return class_no.cast("double").alias(
        "target", metadata={"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )


def with_probabilities(df: DataFrame, probabilities: list[Column]) -> DataFrame:
    """Add the three probability columns and the ``predicted`` class."""
    return df.withColumns(dict(zip(PROBABILITY_COLUMNS, probabilities))).withColumn(
        "predicted", predicted_class()
    )


def with_class_probabilities(scored: DataFrame) -> DataFrame:
    """Replace Spark ML's ``probability`` vector with the three probability columns."""
    unpacked = with_column_evaluated_once(
        scored, "probability", vector_to_array("probability")
    )
    probability_cols = {
        name: col("probability")[class_no]
        for class_no, name in enumerate(PROBABILITY_COLUMNS)
    }
    return unpacked.withColumns(probability_cols).drop("probability")


def build_training_bags(
    df: DataFrame, settings: ForestSettings, source: VectorSource = PRECOMPUTED_VECTORS
) -> Bags:
    """Balance materialized rows of ``row_id``, ``label`` and the source's column as configured, and sample bags."""
    sampler = StratifiedSampler(df, "training rows", settings.seed)
    if not sampler.sizes:
        raise ValueError("there are no labelled rows to train on")
    sample_sizes = {
        label: min(size, settings.max_rows_per_label or size)
        for label, size in sampler.sizes.items()
    }
    sampled = df.where(*sampler.among_first(sample_sizes))
    keys = sampled.select("row_id", "label")
    vectors = sampled.select("row_id", source.column)
    if settings.oversample:
        keys = oversample(keys, settings.seed)
        n_rows = len(sample_sizes) * max(sample_sizes.values())
    else:
        keys = keys.withColumn("copy_no", lit(0))
        n_rows = sum(sample_sizes.values())
    layout = BagLayout.of(
        n_rows, settings.shard_rows, min(settings.min_bags, settings.trees, n_rows)
    )
    return Bags.draw(
        keys, vectors, n_rows, layout, settings.class_weights, settings.seed, source
    )


def _disable_prediction_columns(
    model: RandomForestClassificationModel,
) -> RandomForestClassificationModel:
    return model.setRawPredictionCol("").setPredictionCol("")


def _train_tree_nodes(
    bags: Bags, settings: ForestSettings, trees_per_bag: list[int], n_features: int
) -> DataFrame:
    """Train each bag's trees and return their nodes. A tree depends only on its bag, its index in it and the seed."""
    tree_offsets = list(accumulate(trees_per_bag, initial=0))
    source = bags.source

    def train_bag(rows: pa.Table) -> pa.Table:
        # Sort the rows so that floating-point sums of weights are deterministic across runs.
        rows, bag_no = (
            rows.sort_by([(name, "ascending") for name in ROW_KEY]),
            rows["bag"][0].as_py(),
        )
        cells = sparse_vectors_to_cells(
            source.unpack(rows[source.column].combine_chunks())
        )
        bag = Bag(
            cells,
            n_features,
            rows["class_no"].to_numpy(),
            rows["weight"].to_numpy(),
            len(LABELS),
        )
        trees = []
        for tree_index in range(trees_per_bag[bag_no]):
            rng = np.random.default_rng([bag_no, tree_index, settings.seed % 2**64])
            nodes = bag.grow(settings.max_depth, settings.min_leaf_rows, rng).to_arrow()
            trees.append(
                nodes.add_column(
                    0,
                    "tree_no",
                    pa.repeat(tree_offsets[bag_no] + tree_index, len(nodes)),
                )
            )
        return pa.concat_tables(trees)

    training_df = bags.rows.select(
        "bag", *ROW_KEY, "weight", encode_label().alias("class_no"), source.column
    )
    partitioned = training_df.where(col("bag") < len(trees_per_bag)).repartitionById(
        settings.n_tasks(bags), "bag"
    )
    return (
        partitioned.withColumn(source.column, source.prepared())
        .groupBy("bag")
        .applyInArrow(train_bag, NODE_SCHEMA)
    )


def _build_model_from_trees(
    java_trees: list, template: RandomForestClassificationModel
) -> RandomForestClassificationModel:
    """Build a Spark ML model from trees that are already in the JVM."""
    gateway = SparkSession.active().sparkContext._gateway
    package = "org.apache.spark.ml.classification"
    tree_array = gateway.new_array(
        getattr(gateway.jvm, f"{package}.DecisionTreeClassificationModel"),
        len(java_trees),
    )
    tree_array[:] = java_trees
    java_class = getattr(gateway.jvm, f"{package}.RandomForestClassificationModel")
    model = RandomForestClassificationModel(
        java_class(template.uid, tree_array, template.numFeatures, template.numClasses)
    )
    model.set(model.numTrees, len(java_trees))
    model._java_obj.set("numTrees", len(java_trees))
    return _disable_prediction_columns(model)


def train_ensemble_members(
    bags: Bags, settings: ForestSettings, n_trees: int | None = None
) -> list["Forest"]:
    """Train a small forest per bag, with ``n_trees`` trees in total (by default at least one per bag)."""
    forest = Forest.grow(bags, settings, n_trees)
    java_trees = list(forest.trees._java_obj.trees())
    offsets = accumulate(bags.share_out(forest.n_trees), initial=0)
    bag_slices = [slice(*bounds) for bounds in pairwise(offsets)]
    return [
        Forest(
            _build_model_from_trees(java_trees[s], forest.trees),
            arrays=forest.arrays[s],
        )
        for s in bag_slices
    ]


@dataclass(frozen=True)
class Forest:
    """A fitted random forest and, unless it was loaded from storage, the ``bags`` it was trained on.

    If ``arrays`` holds the same trees, scoring is batched. Otherwise Spark ML scores row by row and requires
    a ``features`` vector column. ``model`` is the Spark ML model, or the directory where it is saved.
    """

    model: RandomForestClassificationModel | str
    bags: Bags | None = None
    arrays: Sequence[Tree] = field(default=(), repr=False, compare=False)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: ForestSettings,
        source: VectorSource = PRECOMPUTED_VECTORS,
    ) -> "Forest":
        """Balance materialized rows of ``row_id``, ``label`` and the source's column, and train a forest."""
        return cls.grow(build_training_bags(df, settings, source), settings)

    @classmethod
    def fit_together(
        cls,
        dfs: Sequence[DataFrame],
        settings: ForestSettings,
        source: VectorSource = PRECOMPUTED_VECTORS,
    ) -> list["Forest"]:
        """Run ``fit`` on each DataFrame concurrently, so no core is idle while bags remain."""
        fit = partial(cls.fit, settings=settings, source=source)
        return map_concurrently(dfs[0].sparkSession, fit, dfs, len(dfs))

    @classmethod
    def grow(
        cls, bags: Bags, settings: ForestSettings, n_trees: int | None = None
    ) -> "Forest":
        """Train ``n_trees`` trees (by default at least one per bag) on previously sampled bags."""
        trees_per_bag = bags.share_out(
            n_trees or max(settings.trees, bags.layout.n_bags)
        )
        n_features = (
            bags.source.width
            or bags.vectors.select(get_sparse_parts()["size"]).first()[0]
        )
        path = save_as_model(
            _train_tree_nodes(bags, settings, trees_per_bag, n_features),
            sum(trees_per_bag),
            n_features,
            len(LABELS),
        )
        return cls(path, bags, read_trees(bags.draws.sparkSession, path))

    @classmethod
    def pool(cls, members: Sequence["Forest"], bags: Bags | None = None) -> "Forest":
        """Merge the members into one forest in which every tree has equal weight."""
        java_trees = [
            tree for member in members for tree in member.trees._java_obj.trees()
        ]
        arrays = [tree for member in members for tree in member.arrays]
        return cls(
            _build_model_from_trees(java_trees, members[0].trees),
            bags,
            arrays if len(arrays) == len(java_trees) else (),
        )

    @cached_property
    def trees(self) -> RandomForestClassificationModel:
        """The Spark ML model. Scoring with ``arrays`` doesn't need it, so a saved model is loaded lazily."""
        if isinstance(self.model, str):
            return _disable_prediction_columns(
                RandomForestClassificationModel.load(self.model)
            )
        return self.model

    @cached_property
    def voters(self) -> BatchPredictor:
        """The batch predictor built from ``arrays``."""
        return BatchPredictor(self.arrays)

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return len(self.arrays) or self.trees.getNumTrees

    @property
    def n_nodes(self) -> int:
        """The number of nodes in all trees."""
        return sum(len(tree.column) for tree in self.arrays) or self.trees.totalNumNodes

    def describe(self) -> dict[str, int]:
        """Return the tree and node counts and, if known, the number of balanced training rows, shards and bags."""
        training_stats = (
            {"fitted_rows": self.bags.n_rows} | asdict(self.bags.layout)
            if self.bags
            else {}
        )
        return {"n_trees": self.n_trees, "n_nodes": self.n_nodes} | training_stats

    def with_probability(
        self, df: DataFrame, source: VectorSource = PRECOMPUTED_VECTORS
    ) -> DataFrame:
        """Add the ``probability`` vector to rows with the source's column, as the Spark ML model does."""
        if not self.arrays:
            return self.trees.transform(df)
        return df.withColumn("probability", self.voters.probability(source))

    def predict(
        self, df: DataFrame, source: VectorSource = PRECOMPUTED_VECTORS
    ) -> DataFrame:
        """Add the class probabilities and the ``predicted`` class to rows with the source's column."""
        scored = with_class_probabilities(self.with_probability(df, source))
        return scored.withColumn("predicted", predicted_class())

    def predict_timed(
        self, df: DataFrame, source: VectorSource = PRECOMPUTED_VECTORS
    ) -> DataFrame:
        """Like ``predict``, but also add each row's ``latency_ms``, measured on the executor.

        Each row is scored against all trees and timed individually.
        """
        if self.arrays:
            timed = df.withColumn(
                "timed", SingleRowPredictor(self.arrays).timed_probabilities(source)
            )
            scored = with_probabilities(
                timed, [col("timed")[name] for name in PROBABILITY_COLUMNS]
            )
            return scored.withColumn("latency_ms", col("timed.latency_ms")).drop(
                "timed"
            )
        # The nanoTime call is nondeterministic, so Spark never reorders work across it.
        nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
        scored = Forest(self.trees).predict(df.withColumn("started", nano_time))
        return scored.withColumn("latency_ms", (nano_time - col("started")) / 1e6).drop(
            "started"
        )
