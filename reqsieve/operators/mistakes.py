"""Model error analysis: false positives, missed attacks and prediction changes between versions."""

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, row_number, substring, when

from reqsieve.functions.causes import classify_false_positive
from reqsieve.functions.decisions import (
    attack_probability,
    should_block_top_class,
    has_valid_probabilities,
    predicted_class,
)
from reqsieve.functions.labels import (
    ATTACK_LABELS,
    BENIGN,
    SQLI,
    XSS,
    is_attack,
    is_benign,
    encode_label,
    source_or_unknown,
)
from reqsieve.functions.numbers import percentage
from reqsieve.operators.curation import filter_labelled, with_defaults
from reqsieve.operators.frames import collect_at_most, spread
from reqsieve.operators.joins import join_salted
from reqsieve.operators.metrics import VERSION, filter_scored_in_splits
from reqsieve.operators.ngrams import WORD_ANALYZER
from reqsieve.operators.profiles import rank_by_gap, document_frequency_by_label
from reqsieve.operators.sampling import TEST, VAL, count_rows_by_label
from reqsieve.operators.terms import term_counts
from reqsieve.storage import files
from reqsieve.storage.text_formats import VERSION_FOLDER, version_folder, write_csv
from reqsieve.storage.workspace import materialize

TOP_FALSE_POSITIVES = 30
EXCERPT_LENGTH = 60
TERMS_PER_FALSE_POSITIVE = 3
MAX_VERSIONS = 10_000


def _percentage_of_version(count_col: str) -> Column:
    return percentage(
        col(count_col), F.sum(count_col).over(Window.partitionBy(VERSION))
    )


def false_positives(scores: DataFrame) -> DataFrame:
    """Return the benign validation rows predicted as attacks, with their likely cause in ``fp_group``."""
    false_positives = with_defaults(
        filter_scored_in_splits(scores, VAL).where(is_benign() & is_attack("predicted"))
    )
    return false_positives.withColumn(
        "fp_group", classify_false_positive(col("payload"))
    )


def format_report(false_positives: DataFrame) -> DataFrame:
    """Convert false positives to the published report schema, which has both class codes and class names."""
    return false_positives.select(
        VERSION,
        "row_id",
        "payload",
        encode_label().alias("label"),
        col("label").alias("label_str"),
        encode_label("predicted").alias("predicted"),
        col("predicted").alias("predicted_str"),
        "proba_benign",
        "proba_sqli",
        "proba_xss",
        "source",
        "fp_group",
    )


def write_report(report: DataFrame, versions: DataFrame, path: str) -> None:
    """Write CSV partitioned by version, highest attack probability first; versions with no rows get a header-only file."""
    sorted_report = report.select("*", version_folder()).orderBy(
        VERSION_FOLDER, attack_probability().desc(), "row_id"
    )
    write_csv(sorted_report, path, VERSION_FOLDER)
    header = ",".join(f'"{name}"' for name in report.columns) + "\n"
    for (version,) in collect_at_most(
        versions.select(version_folder()).distinct(), MAX_VERSIONS, "model versions"
    ):
        partition_path = f"{path}/{VERSION_FOLDER}={quote(version, safe='+()')}"
        if not files.exists(report.sparkSession, partition_path):
            files.write_text(
                report.sparkSession, f"{partition_path}/part-00000.csv", header
            )


def get_top_false_positives(
    false_positives: DataFrame, top_n: int = TOP_FALSE_POSITIVES
) -> DataFrame:
    """Return the ``top_n`` false positives by attack probability for each version."""
    rank_window = Window.partitionBy(VERSION).orderBy(
        attack_probability().desc(), "row_id"
    )
    return (
        false_positives.withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= top_n)
        .select(
            VERSION,
            "rank_no",
            "row_id",
            substring("payload", 1, EXCERPT_LENGTH).alias("excerpt"),
            "predicted",
            attack_probability().alias("attack_proba"),
            "fp_group",
        )
    )


def advice_by_group(false_positives: DataFrame, fp_advice: DataFrame) -> DataFrame:
    """Count false positives per version and likely cause, and join the advice on which benign data to add."""
    group_counts = false_positives.groupBy(VERSION, "fp_group").agg(
        count("*").alias("n_false")
    )
    with_advice = group_counts.withColumn(
        "pct", _percentage_of_version("n_false")
    ).join(fp_advice, "fp_group", "left")
    return with_advice.select(VERSION, "fp_group", "n_false", "pct", "advice")


def find_misleading_terms(
    false_positives: DataFrame,
    documents: DataFrame,
    top_n: int = TERMS_PER_FALSE_POSITIVE,
) -> DataFrame:
    """Return the word terms in each false positive that are most associated with its predicted attack class.

    A term's ``gap`` is its relative document frequency in that class minus that in the benign class.
    """
    label_counts = count_rows_by_label(documents)
    is_predicted_sqli = col("predicted") == SQLI
    fp_terms = term_counts(
        false_positives.select(VERSION, "row_id", "predicted", "payload"), WORD_ANALYZER
    )
    with_frequencies = join_salted(
        fp_terms,
        materialize(document_frequency_by_label(spread(documents))),
        ["term"],
        "n_benign",
        "row_id",
    )
    count_cols = {
        "n_in": when(is_predicted_sqli, col("n_sqli")).otherwise(col("n_xss")),
        "inside": when(is_predicted_sqli, label_counts.get(SQLI, 1)).otherwise(
            label_counts.get(XSS, 1)
        ),
        "n_out": col("n_benign"),
        "outside": lit(label_counts.get(BENIGN, 1)),
    }
    top_terms = rank_by_gap(
        with_frequencies.withColumns(count_cols), [VERSION, "row_id"], top_n
    ).where(col("gap") > 0)
    return top_terms.select(VERSION, "row_id", "predicted", "rank_no", "term", "gap")


def false_positive_rates_by_source(scores: DataFrame) -> DataFrame:
    """Compute false positive counts and rates on the validation set per version and source."""
    source_counts = (
        filter_scored_in_splits(scores, VAL)
        .where(is_benign())
        .groupBy(VERSION, source_or_unknown())
        .agg(
            count("*").alias("n_benign"),
            count_if(is_attack("predicted")).alias("n_false"),
            *[
                count_if(col("predicted") == label).alias(f"n_as_{label}")
                for label in ATTACK_LABELS
            ],
        )
    )
    fpr = col("n_false") / col("n_benign")
    return source_counts.withColumns(
        {"fpr": fpr, "pct_of_false": _percentage_of_version("n_false")}
    )


def find_unblocked_attacks(scores: DataFrame) -> DataFrame:
    """Return the held-out attacks that would not be blocked, with the reason: predicted benign or low confidence."""
    missed_attacks = with_defaults(
        filter_scored_in_splits(scores, VAL, TEST).where(
            is_attack() & ~should_block_top_class()
        )
    )
    reason = (
        when(is_benign("predicted"), "called_benign")
        .otherwise("low_confidence")
        .alias("reason")
    )
    attack_proba = attack_probability().alias("attack_proba")
    return missed_attacks.select(
        VERSION, "row_id", "split", "payload", "label", "source", reason, attack_proba
    )


def find_changed_predictions(
    eval_scores: DataFrame, payloads: DataFrame, old_version: str, new_version: str
) -> DataFrame:
    """Return the rows whose prediction differs between two versions, joining only that small subset to the payloads."""

    def get_predictions(version: str, alias: str) -> DataFrame:
        valid_scores = eval_scores.where(
            (col(VERSION) == version) & has_valid_probabilities()
        )
        return valid_scores.select("row_id", predicted_class().alias(alias))

    old_predicted = col("old_predicted")
    new_predicted = col("new_predicted")
    label = col("label")
    outcome = (
        when(new_predicted == label, "fixed")
        .when(old_predicted == label, "broken")
        .otherwise("still_wrong")
    )
    return (
        get_predictions(old_version, "old_predicted")
        .join(get_predictions(new_version, "new_predicted"), "row_id")
        .where(old_predicted != new_predicted)
        .join(with_defaults(filter_labelled(payloads)), "row_id")
        .select(
            "row_id",
            "payload",
            label,
            old_predicted,
            new_predicted,
            outcome.alias("outcome"),
        )
    )
