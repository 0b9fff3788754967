"""Train detectors and run training experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from reqsieve.functions.causes import classify_false_positive
from reqsieve.functions.decisions import PROBABILITY_COLUMNS
from reqsieve.functions.labels import is_attack
from reqsieve.model import experiments
from reqsieve.model.boosting import BoostingSettings
from reqsieve.model.detector import Detector
from reqsieve.model.enrichment import HISTORY_SCHEMA, Enrichment, EnrichmentSettings
from reqsieve.model.experiments import SplitMatrix
from reqsieve.model.features import (
    FEATURE_SPACE_FILE,
    FeatureSpace,
    PackedRows,
    vector_summary_columns,
)
from reqsieve.model.forest import ForestSettings
from reqsieve.model.importance import compute_block_importance, column_importance
from reqsieve.model.interpolation import oversample_minority_classes
from reqsieve.model.label_audit import audit_labels
from reqsieve.model.neighbours import NeighbourSearch
from reqsieve.operators.frames import spread
from reqsieve.operators.metrics import get_recorded_split
from reqsieve.operators.sampling import TRAIN, in_split, count_rows_by_label, with_split
from reqsieve.plans.curation import dedup_payloads
from reqsieve.reports import log_summary
from reqsieve.sources.synthetic import load_templates
from reqsieve.sources.tables import read_table
from reqsieve.stages.analyse import analyse
from reqsieve.stages.run import RunSettings, run_stages
from reqsieve.stages.train import train
from reqsieve.stages.vectorize import vectorize
from reqsieve.storage.releases import Release, Releases
from reqsieve.storage.workspace import (
    zstd_compression,
    materialize,
    resolve_output_folder,
)

# The pipeline adds 350,000 synthetic rows to any input and trains four forests. The job fits each on a small sample
# but still scores every row, which is fast enough to smoke-test new input. The ``run`` command has no such low cap.
QUICK_RUN = RunSettings(
    forest=ForestSettings(max_rows_per_label=1_000, shard_rows=750, min_bags=4)
)


def _split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated corpus with the deployed version's split assignments."""
    return dedup_payloads(spark, data_dir).join(
        get_recorded_split(read_table(spark, data_dir, "eval_scores")), "row_id"
    )


def _build_split_matrix(spark: SparkSession, data_dir: str) -> SplitMatrix:
    return SplitMatrix.of(_split_corpus(spark, data_dir))


def _build_split_texts(spark: SparkSession, data_dir: str) -> SplitMatrix:
    return SplitMatrix.of_texts(_split_corpus(spark, data_dir))


def load_or_train_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    forest: ForestSettings,
    corpus: DataFrame | None = None,
) -> Release:
    """Return the latest release in ``model_dir``, or train and save a detector if ``model_dir`` is None.

    Pass the deduplicated ``corpus``, if already available, to avoid recomputing it.
    """
    model_releases = Releases.of_job(spark, "detector", model_dir)
    if model_dir is None:
        with model_releases.publish() as release:
            Detector.fit(
                dedup_payloads(spark, data_dir) if corpus is None else corpus, forest
            ).save(release)
    return model_releases.require("the model")


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: RunSettings = QUICK_RUN,
) -> DataFrame:
    """Run all six stages, from raw files to exported datasets. Rerun with the same ``out_dir`` to resume."""
    releases = run_stages(
        spark,
        data_dir,
        resolve_output_folder(spark, "run_all_stages", out_dir),
        settings,
    )
    rows = [
        (stage_no, stage, "done", release.report["rows_in"], release.report["rows_out"])
        for stage_no, (stage, release) in enumerate(releases.items(), 1)
    ]
    return spark.createDataFrame(
        rows, "stage_no int, stage string, status string, rows_in long, rows_out long"
    )


def train_and_validate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Stage 4: train on the deduplicated corpus and return each row's split, with predictions for held-out rows."""
    model_releases = Releases.of_job(spark, "train_and_validate", out_dir)
    with model_releases.nested("features").publish() as feature_release:
        vectorize(feature_release, materialize(dedup_payloads(spark, data_dir)))
    with model_releases.publish() as release:
        scores = train(release, feature_release, forest)
    holdout_columns = [
        when(~in_split(TRAIN), col(name)).alias(name)
        for name in ("predicted", *PROBABILITY_COLUMNS)
    ]
    return scores.select("row_id", "label", "split", *holdout_columns)


def analyse_false_positives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Stage 5: score the benign validation rows with a saved detector and flag false positives.

    ``model_dir`` holds the detector and its split; if omitted, a detector is trained on the recorded split.
    """
    corpus = materialize(dedup_payloads(spark, data_dir))
    model_releases = Releases.of_job(spark, "detector", model_dir)
    if model_dir is None:
        with model_releases.publish() as model_release:
            split = model_release.write(
                "split", get_recorded_split(read_table(spark, data_dir, "eval_scores"))
            )
            Detector.fit(
                corpus.join(split.where(in_split(TRAIN)), "row_id"), forest
            ).save(model_release)
    with Releases.of_job(
        spark, "analyse_false_positives", out_dir
    ).publish() as release:
        scores = analyse(
            release,
            corpus,
            model_releases.require("the model"),
            read_table(spark, data_dir, "fp_advice"),
        )
    fp_group = classify_false_positive(col("payload")).alias("fp_group")
    is_false_positive = is_attack("predicted").alias("is_false_positive")
    return scores.select(
        "row_id",
        "payload",
        "source",
        fp_group,
        "predicted",
        *PROBABILITY_COLUMNS,
        is_false_positive,
    )


def cross_validate_forest(
    spark: SparkSession,
    data_dir: str,
    forest: ForestSettings = ForestSettings(),
    out_dir: str | None = None,
) -> DataFrame:
    """Return out-of-fold predictions for the training rows, keeping duplicates in the same fold."""
    with Releases.of_job(spark, "cross_validate_forest", out_dir).publish() as release:
        return experiments.cross_validate(
            _build_split_texts(spark, data_dir), forest, release.report
        )


def compare_balancing(
    spark: SparkSession,
    data_dir: str,
    forest: ForestSettings = ForestSettings(),
    out_dir: str | None = None,
) -> DataFrame:
    """Return test set predictions for each balancing strategy: oversampling, class weights and both."""
    with Releases.of_job(spark, "compare_balancing", out_dir).publish() as release:
        return experiments.balancing_trials(
            _build_split_texts(spark, data_dir), forest, release.report
        )


def forest_size_tradeoff(
    spark: SparkSession,
    data_dir: str,
    forest: ForestSettings = ForestSettings(),
    out_dir: str | None = None,
) -> DataFrame:
    """Return validation predictions from smaller forests to measure the trade-off between speed and quality."""
    with Releases.of_job(spark, "forest_size_tradeoff", out_dir).publish() as release:
        return experiments.size_trials(
            _build_split_texts(spark, data_dir), forest, release.report
        )


def variant_robustness(
    spark: SparkSession,
    data_dir: str,
    forest: ForestSettings = ForestSettings(),
    out_dir: str | None = None,
) -> DataFrame:
    """Evaluate whether data augmentation improves detection of variants of unseen attacks."""
    with Releases.of_job(spark, "variant_robustness", out_dir).publish() as release:
        return experiments.augmentation_trial(
            _split_corpus(spark, data_dir), forest, release.report
        )


def boosted_ensemble(
    spark: SparkSession,
    data_dir: str,
    forest: ForestSettings = ForestSettings(),
    boosting: BoostingSettings = BoostingSettings(),
    out_dir: str | None = None,
) -> DataFrame:
    """Return test set probabilities from the forest, the boosted trees and an ensemble that averages the two."""
    with Releases.of_job(spark, "boosted_ensemble", out_dir).publish() as release:
        return experiments.ensemble_trial(
            _build_split_matrix(spark, data_dir), forest, boosting, release.report
        )


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute the importance of each word, character and handcrafted feature in a saved detector's forest."""
    corpus = materialize(
        dedup_payloads(spark, data_dir).select("row_id", "payload", "label")
    )
    model_release = load_or_train_model(spark, data_dir, model_dir, forest, corpus)
    with Releases.of_job(
        spark, "forest_feature_importance", out_dir
    ).publish() as release:
        importances = release.write(
            "columns", column_importance(model_release, spread(corpus))
        )
        release.report["blocks"] = log_summary(
            "importance per block", compute_block_importance(importances)
        )
    return importances


def full_forest_label_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a detector on the full corpus and use out-of-bag predictions to flag likely mislabelled rows."""
    with Releases.of_job(
        spark, "full_forest_label_audit", out_dir
    ).publish() as release:
        return audit_labels(
            release, materialize(dedup_payloads(spark, data_dir)), forest
        )


def interpolate_minority_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    search: NeighbourSearch = NeighbourSearch(),
) -> DataFrame:
    """Balance the training matrix with SMOTE-style interpolation and return a summary of each synthetic vector.

    The ``balanced`` table holds both the original and the synthetic vectors, the latter flagged by ``is_new``.
    """
    train_df = materialize(_split_corpus(spark, data_dir).where(in_split(TRAIN)))
    with zstd_compression(spark), Releases.of_job(
        spark, "interpolate_minority_rows", out_dir
    ).publish() as release:
        matrix = vectorize(release, train_df).select("row_id", "label", "features")
        label_counts = count_rows_by_label(matrix)
        packed_texts = PackedRows.of_texts(
            train_df, FeatureSpace.load(spark, release.path(FEATURE_SPACE_FILE))
        )
        synthetic = oversample_minority_classes(
            matrix, label_counts, search, packed_texts
        )
        combined = matrix.unionByName(synthetic, allowMissingColumns=True).withColumn(
            "is_new", isnotnull("new_no")
        )
        balanced = release.write("balanced", combined, "is_new")
        release.report.update(
            rows_before=label_counts, rows_after=count_rows_by_label(balanced)
        )
    return balanced.where("is_new").select(
        *synthetic.drop("features").columns, *vector_summary_columns()
    )


def enrich_until_gate_passes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
    settings: EnrichmentSettings = EnrichmentSettings(),
) -> DataFrame:
    """Retrain with benign rows targeting false positives until the quality gate passes; return one row per attempt."""
    corpus = with_split(materialize(dedup_payloads(spark, data_dir)), forest.seed)
    enrichment = Enrichment(
        load_templates(spark, data_dir),
        read_table(spark, data_dir, "fp_advice"),
        forest,
        settings,
    )
    with Releases.of_job(
        spark, "enrich_until_gate_passes", out_dir
    ).publish() as release:
        detector, enriched_corpus, release.report["attempts"] = enrichment.run(corpus)
        detector.save(release)
        release.write("corpus", enriched_corpus.drop("split"))
        release.write("split", enriched_corpus.select("row_id", "split"))
    return spark.createDataFrame(release.report["attempts"], HISTORY_SCHEMA)
