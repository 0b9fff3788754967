"""Ingest raw files as labelled payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reqsieve.functions.draws import SEED
from reqsieve.functions.labels import UNKNOWN_SOURCE
from reqsieve.operators.curation import validate
from reqsieve.reports import publish_summary, report_skipped_files
from reqsieve.sources import csv_files, delivery, http_logs, raw_folder, wordlists
from reqsieve.sources.tables import read_table, read_tables
from reqsieve.stages.collect import CollectSettings, collect, count_by_label_and_source
from reqsieve.storage import files
from reqsieve.storage.releases import Releases
from reqsieve.storage.text_formats import read_csv, write_csv

INTERIM_SCHEMA = "row_id long, payload string, label string, source string"


def collect_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: CollectSettings = CollectSettings(),
) -> DataFrame:
    """Stage 1: write one corpus from all files and generators, and return row counts by label and source."""
    with Releases.of_job(spark, "collect_corpus", out_dir).publish() as release:
        return count_by_label_and_source(collect(release, data_dir, settings))


def land_raw_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Load raw files into the collection stage's input tables and return each line and CSV digest.

    Files are read from ``<raw_dir>/<kind>/<file_id>``, where ``raw_dir`` defaults to ``<data_dir>/raw``. The
    latest release is a data directory containing the landed tables.
    """
    manifest = read_table(spark, data_dir, "source_files")
    with Releases.of_job(spark, "land_raw_files", out_dir).publish() as release:
        raw_folder.land_files(
            release,
            raw_dir or f"{data_dir}/raw",
            manifest,
            raw_folder.path_by_kind_and_id(),
        )
        for name in raw_folder.HAND_WRITTEN_TABLES:
            if files.exists(spark, f"{data_dir}/{name}.parquet"):
                release.write(f"{name}.parquet", read_table(spark, data_dir, name))
    return raw_folder.read_landed_contents(release)


def check_source_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files that are missing, unlisted or have an invalid label, for review before collection."""
    tables = read_tables(
        spark, data_dir, "source_files", "csv_files", "http_log_lines", "wordlist_lines"
    )
    return delivery.reconcile_delivery(*tables)


def read_csv_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read payloads from third-party CSV files. Unusable files are reported without failing the job."""
    records, skipped = csv_files.load_files(
        *read_tables(spark, data_dir, "source_files", "csv_files")
    )
    with Releases.of_job(spark, "read_csv_sources", out_dir).publish() as release:
        report_skipped_files(release, skipped)
    return records


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the encoding, payload column and dropped record counts by reason for each listed CSV file."""
    return csv_files.audit_files(
        *read_tables(spark, data_dir, "source_files", "csv_files")
    )


def parse_http_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the HTTP logs into one payload per request and report missing log files."""
    manifest, lines = read_tables(spark, data_dir, "source_files", "http_log_lines")
    with Releases.of_job(spark, "parse_http_logs", out_dir).publish() as release:
        report_skipped_files(
            release, delivery.find_missing_files(manifest, delivery.HTTP_LOG, lines)
        )
    return http_logs.read_requests(manifest, lines)


def read_wordlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct attack wordlist entries with the location of their first occurrence."""
    return wordlists.read_entries(
        *read_tables(spark, data_dir, "source_files", "wordlist_lines")
    )


def cap_wordlist_sample(
    spark: SparkSession,
    data_dir: str,
    limit: int = wordlists.MAX_XSS_PAYLOADS,
    seed: int = SEED,
) -> DataFrame:
    """Return the wordlist entries, downsampling XSS entries to ``limit`` so they don't dominate."""
    return wordlists.cap_xss_entries(
        read_wordlists(spark, data_dir), limit, seed
    ).select("label", "payload", "source")


def reload_interim_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as CSV for tools that need it, and read it back with missing values filled."""
    corpus = read_table(spark, data_dir, "payloads").select(
        "row_id", "payload", "label", "source"
    )
    with Releases.of_job(spark, "reload_interim_csv", out_dir).publish() as release:
        write_csv(corpus, release.path("corpus"))
    reloaded = read_csv(spark, release.path("corpus"), INTERIM_SCHEMA)
    return reloaded.fillna({"payload": "", "label": "", "source": UNKNOWN_SOURCE})


def validate_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each raw row's stripped payload, numeric label and outcome (``ok`` or the rejection reason)."""
    validated = validate(read_table(spark, data_dir, "payloads"))
    rejected_counts = validated.where(col("outcome") != "ok").groupBy("outcome").count()
    publish_summary(
        Releases.of_job(spark, "validate_payloads", out_dir),
        "refused rows",
        rejected_counts,
    )
    return validated.select("row_id", "payload", "outcome", "label_num")
