"""Clean, deduplicate and profile the raw corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reqsieve.functions.text import (
    clean_text,
    clean_until_stable,
    is_long_enough,
    null_to_empty,
    strip,
)
from reqsieve.operators import curation, upserts
from reqsieve.operators.frames import spread, with_column_evaluated_once
from reqsieve.sources.tables import read_table
from reqsieve.stages.curate import CurateSettings, curate
from reqsieve.storage.releases import Releases


def curate_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: CurateSettings = CurateSettings(),
) -> DataFrame:
    """Stage 2: write the cleaned, deduplicated corpus plus obfuscated variants of a sample of its attacks."""
    with Releases.of_job(spark, "curate_corpus", out_dir).publish() as release:
        return curate(release, read_table(spark, data_dir, "payloads"), settings)


def clean_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one cleaning pass to each payload and flag whether it changed."""
    text = null_to_empty("payload")
    df = with_column_evaluated_once(
        read_table(spark, data_dir, "payloads"), "cleaned", clean_text(text)
    )
    return df.select("row_id", "cleaned", (col("cleaned") != text).alias("changed"))


def decode_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload until it stops changing, and return the result with the number of passes."""
    df = spread(read_table(spark, data_dir, "payloads"))
    return with_column_evaluated_once(
        df, "peeled", clean_until_stable(null_to_empty("payload"))
    ).select("row_id", "peeled.*")


def dedup_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row for each cleaned payload and valid label, with its occurrence count."""
    return curation.deduplicate(read_table(spark, data_dir, "payloads"))


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by the length filter and by deduplication, per label and source."""
    return curation.compute_curation_funnel(read_table(spark, data_dir, "payloads"))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payloads with conflicting labels, a sign of files that were labelled in bulk."""
    return curation.find_conflicting_labels(read_table(spark, data_dir, "payloads"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of raw rows that pass the length filter, flagging a benign minority."""
    return curation.compute_label_balance(
        read_table(spark, data_dir, "payloads").where(is_long_enough(strip("payload")))
    )


def source_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class row counts and the distinct payload count for each source."""
    return curation.profile_sources(read_table(spark, data_dir, "payloads"))


def approx_distinct_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate the number of payloads per source and label after deduplication."""
    return curation.estimate_distinct(read_table(spark, data_dir, "payloads"))


def merge_new_collections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each month's rows into the stored corpus, preserving previously published ids."""
    releases = Releases.of_job(spark, "merge_new_collections", out_dir)
    return upserts.merge_collections(releases, read_table(spark, data_dir, "payloads"))
