"""Error analysis of each model version's misclassified rows, used to decide what training data to add."""

from pyspark.sql import DataFrame, SparkSession

from reqsieve.operators import drafts, mistakes
from reqsieve.operators.curation import filter_labelled
from reqsieve.operators.metrics import DEPLOYED_VERSION, PREVIOUS_VERSION
from reqsieve.plans.evaluation import read_recorded_scores
from reqsieve.sources.tables import read_table, read_tables
from reqsieve.storage.releases import Releases
from reqsieve.storage.workspace import materialize


def _load_false_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    return mistakes.false_positives(read_recorded_scores(spark, data_dir))


def false_positive_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the validation false positives with their likely causes, and write them as CSV per model version."""
    report = materialize(mistakes.format_report(_load_false_positives(spark, data_dir)))
    with Releases.of_job(spark, "false_positive_report", out_dir).publish() as release:
        mistakes.write_report(
            report,
            read_table(spark, data_dir, "eval_scores"),
            release.path("false_positives"),
        )
    return report


def top_false_positives(
    spark: SparkSession, data_dir: str, top: int = mistakes.TOP_FALSE_POSITIVES
) -> DataFrame:
    """Return the highest-confidence false positives for each model version."""
    return mistakes.get_top_false_positives(_load_false_positives(spark, data_dir), top)


def false_positive_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false positives by likely cause and recommend the kind of benign data to add."""
    return mistakes.advice_by_group(
        _load_false_positives(spark, data_dir), read_table(spark, data_dir, "fp_advice")
    )


def draft_benign_templates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Draft a template for each false positive pattern and write the drafts out for review."""
    with Releases.of_job(spark, "draft_benign_templates", out_dir).publish() as release:
        patterns = release.write(
            "drafts", drafts.draft_patterns(_load_false_positives(spark, data_dir))
        )
        release.write("payload_templates.parquet", drafts.drafts_to_templates(patterns))
    return patterns


def false_positive_cues(
    spark: SparkSession, data_dir: str, top: int = mistakes.TERMS_PER_FALSE_POSITIVE
) -> DataFrame:
    """Find the terms that make each false positive look like an attack; new templates should include them."""
    return mistakes.find_misleading_terms(
        _load_false_positives(spark, data_dir),
        filter_labelled(read_table(spark, data_dir, "payloads")),
        top,
    )


def false_positives_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the false positive rate for each source."""
    return mistakes.false_positive_rates_by_source(
        read_recorded_scores(spark, data_dir)
    )


def missed_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out attacks that each model version would have failed to block."""
    return mistakes.find_unblocked_attacks(read_recorded_scores(spark, data_dir))


def prediction_changes(
    spark: SparkSession,
    data_dir: str,
    old_version: str = PREVIOUS_VERSION,
    new_version: str = DEPLOYED_VERSION,
) -> DataFrame:
    """Return rows whose prediction changed between two versions, marked as fixed, broken or still wrong."""
    eval_scores, payloads = read_tables(spark, data_dir, "eval_scores", "payloads")
    return mistakes.find_changed_predictions(
        eval_scores, payloads, old_version, new_version
    )
