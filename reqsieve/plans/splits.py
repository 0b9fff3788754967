"""Split the corpus into train, validation and test sets, balance the classes, and publish the splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_set,
    count_if,
    sort_array,
    when,
)

from reqsieve.functions.draws import SEED
from reqsieve.operators import sampling, variants
from reqsieve.operators.curation import filter_labelled
from reqsieve.operators.frames import get_shuffle_partitions, spread
from reqsieve.operators.metrics import (
    DEPLOYED_VERSION,
    VERSION,
    get_recorded_split,
    compute_split_sizes,
)
from reqsieve.operators.sampling import FOLDS, SPLITS, TRAIN, in_split
from reqsieve.plans.evaluation import read_recorded_scores
from reqsieve.sources.tables import read_table, read_tables
from reqsieve.stages.export import export, join_with_split
from reqsieve.storage.buckets import Buckets
from reqsieve.storage.releases import Releases
from reqsieve.storage.workspace import materialize


def _read_training_rows(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    payloads, eval_scores = read_tables(spark, data_dir, "payloads", "eval_scores")
    return filter_labelled(payloads).join(
        get_recorded_split(eval_scores, version).where(in_split(TRAIN)),
        "row_id",
        "left_semi",
    )


def split_stratified(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Create and save a 70/15/15 split stratified by label."""
    labelled = filter_labelled(read_table(spark, data_dir, "payloads")).select(
        "row_id", "label"
    )
    with Releases.of_job(spark, "split_stratified", out_dir).publish() as release:
        split_counts = {split: count_if(in_split(split)) for split in SPLITS}
        return release.write_counted(
            "split", sampling.with_split(labelled, seed), **split_counts
        )


def split_grouped(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split the distinct payloads before augmenting them, so each variant is in the same split as its original."""
    originals = materialize(
        variants.distinct_texts(
            filter_labelled(read_table(spark, data_dir, "payloads"))
        )
    )
    augmented = variants.with_variants(spread(sampling.with_split(originals, seed)))
    return augmented.select(
        col("row_id").alias("origin_id"), "variant_no", "payload", "label", "split"
    )


def split_by_family(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split the corpus so that each family of existing duplicates and variants stays in a single split.

    Payloads that match after cleaning are duplicates regardless of label, and null payloads are treated as
    empty. The 70/15/15 ratios apply to the number of families per label, not the number of rows.
    """
    labelled = filter_labelled(read_table(spark, data_dir, "payloads")).fillna(
        {"payload": ""}
    )
    clustered = materialize(
        variants.cluster_near_duplicates(labelled, once_cleaned=True)
    )
    by_family = clustered.selectExpr(
        "row_id", "family_id", "label AS own_label", "family_label AS label"
    )
    split = sampling.with_split(by_family, seed, group="family_id")
    return split.select("row_id", col("own_label").alias("label"), "family_id", "split")


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    version: str = DEPLOYED_VERSION,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign a model version's training rows to new, equally sized stratified folds."""
    train_df = materialize(
        _read_training_rows(spark, data_dir, version).select("row_id", "label")
    )
    return sampling.with_fold(train_df, folds, seed)


def oversample_training(
    spark: SparkSession,
    data_dir: str,
    version: str = DEPLOYED_VERSION,
    seed: int = SEED,
) -> DataFrame:
    """Oversample a model version's training rows until every class matches the size of the majority class."""
    train_df = materialize(
        _read_training_rows(spark, data_dir, version).select(
            "row_id", "payload", "label"
        )
    )
    return sampling.oversample(train_df, seed).select(
        "row_id", "copy_no", "payload", "label"
    )


def class_weights(
    spark: SparkSession, data_dir: str, version: str = DEPLOYED_VERSION
) -> DataFrame:
    """Return a model version's training rows with weights that balance the classes without oversampling."""
    train_df = _read_training_rows(spark, data_dir, version)
    return train_df.select(
        "row_id",
        "label",
        sampling.class_weight(sampling.count_rows_by_label(train_df)).alias("weight"),
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and class distribution of each recorded split, before and after oversampling."""
    return compute_split_sizes(read_recorded_scores(spark, data_dir))


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the held-out rows that leaked into each model version's training data and so inflate its metrics."""
    return variants.measure_split_leakage(read_recorded_scores(spark, data_dir))


def split_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the versions that trained on or held out each row; only rows never trained on give a fair comparison.

    The ``corpus`` and ``splits`` tables are bucketed identically by ``row_id``, so neither this result nor
    exporting any version from the two tables requires a shuffle.
    """
    payloads, eval_scores = read_tables(spark, data_dir, "payloads", "eval_scores")
    buckets = Buckets("row_id", get_shuffle_partitions(spark))
    recorded_splits = eval_scores.where(in_split(*SPLITS))
    with Releases.of_job(spark, "split_history", out_dir).publish() as release:
        corpus = release.write("corpus", filter_labelled(payloads), buckets=buckets)
        splits = release.write(
            "splits",
            recorded_splits.select("row_id", VERSION, "split"),
            buckets=buckets,
        )

    def aggregate_versions(split: str) -> Column:
        versions = sort_array(collect_set(when(in_split(split), col(VERSION))))
        return array_join(versions, ",").alias(f"{split}_versions")

    never_trained_on = bool_and(~in_split(TRAIN)).alias("never_trained_on")
    return (
        join_with_split(corpus, splits)
        .groupBy("row_id", "label")
        .agg(*map(aggregate_versions, SPLITS), never_trained_on)
    )


def export_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: str = DEPLOYED_VERSION,
) -> DataFrame:
    """Stage 6: publish a model version's three splits as CSV, with encoded labels and handcrafted features."""
    payloads, eval_scores = read_tables(spark, data_dir, "payloads", "eval_scores")
    with Releases.of_job(spark, "export_dataset", out_dir).publish() as release:
        return export(release, payloads, get_recorded_split(eval_scores, version))
