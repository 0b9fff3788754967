"""Ingest streams of raw files and rows into the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reqsieve.operators.curation import (
    first_occurrence_aggregates,
    keep_first_occurrence,
    filter_usable,
    validate,
)
from reqsieve.operators.upserts import CORPUS_SCHEMA, DEDUP_KEY
from reqsieve.reports import report_skipped_files
from reqsieve.sources.csv_files import load_arrivals
from reqsieve.storage.incremental import AppendLog, KeyedTable
from reqsieve.streaming.runner import StreamJob

RECORDS_SCHEMA = "file_id long, record_no long, payload string, label string, source string, arrived_at timestamp"


def collect_arriving_files(job: StreamJob) -> DataFrame:
    """Append the valid records from each incoming CSV file. Other files are reported and skipped."""
    records = AppendLog(job.releases("records"), RECORDS_SCHEMA, ["file_id"])
    skipped_releases = job.releases("skipped")

    def process_batch(batch_id: str, files: DataFrame) -> None:
        raw_records, skipped_files = load_arrivals(
            job.read("source_files"), files.dropDuplicates(["file_id"])
        )
        valid_records = validate(raw_records).where(col("outcome") == "ok")
        records.append_new(
            batch_id,
            files.select("file_id"),
            lambda new_files: valid_records.join(new_files, "file_id"),
        )
        if skipped_releases.latest(batch_id) is None:
            with skipped_releases.publish(batch_id) as release:
                report_skipped_files(release, skipped_files)

    job.follow(job.stream("csv_files"), process_batch)
    return records.read()


def curate_arriving_rows(job: StreamJob) -> DataFrame:
    """Upsert raw rows into the corpus, deduplicating by cleaned text and label regardless of arrival order."""
    schema = f"{CORPUS_SCHEMA}, copies long, first_seen timestamp, last_seen timestamp"
    corpus = KeyedTable(job.releases("corpus"), schema, DEDUP_KEY)
    merge_aggs = [
        *first_occurrence_aggregates(),
        F.sum("copies").alias("copies"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]

    def process_batch(batch_id: str, payloads: DataFrame) -> None:
        deduplicated = keep_first_occurrence(
            filter_usable(payloads),
            first_seen=F.min("collected_at"),
            last_seen=F.max("collected_at"),
        )
        corpus.upsert(batch_id, deduplicated, merge_aggs)

    job.follow(job.stream("payloads"), process_batch)
    return corpus.read()
