"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from reqsieve.storage import files

SCHEMAS = {
    "source_files": "file_id long, file_name string, kind string, label string, text_column string",
    "csv_files": "file_id long, arrived_at timestamp, content binary",
    "http_log_lines": "file_id long, line_no long, line string",
    "wordlist_lines": "file_id long, line_no long, line string",
    "payload_templates": "template_id long, label string, category string, pattern string",
    "slot_words": "slot string, word string",
    "fp_advice": "fp_group string, advice string",
    "payloads": "row_id long, payload string, label string, source string, collected_at timestamp",
    "eval_scores": (
        "row_id long, model_version string, split string, fold int, "
        "proba_sqli double, proba_xss double, proba_benign double, latency_ms double"
    ),
    "live_requests": (
        "request_id long, ts timestamp, received_at timestamp, client_id long, "
        "method string, path string, query string, body binary"
    ),
    "live_scores": (
        "request_id long, scored_at timestamp, model_version string, "
        "probabilities struct<sqli: double, xss: double, benign: double>, latency_ms double"
    ),
    "request_reviews": "review_id long, request_id long, reviewed_at timestamp, label string",
    "documents": "doc_id long, text string",
    "pages": "page_id long, html string",
}


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return files.require(spark, f"{data_dir}/{name}.parquet", f"table {name}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or raise a ``MissingInputError`` naming the missing table."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        _require_table_path(spark, data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    _require_table_path(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, the file source ignores files much older than the newest one. It also accepts a
    # single file only if the path is a glob pattern.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )
