"""Reconcile the manifest of expected raw files with the delivered files."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, when

from reqsieve.functions.labels import has_valid_label

CSV = "csv"
HTTP_LOG = "http_log"
WORDLIST = "wordlist"


def get_listed_files(source_files: DataFrame, kind: str) -> DataFrame:
    """Return the manifest entries of the given kind."""
    return source_files.where(col("kind") == kind)


def find_missing_files(
    source_files: DataFrame, kind: str, lines: DataFrame
) -> DataFrame:
    """Return ``kind, file_id, file_name, reason`` for listed files with no delivered lines."""
    missing_files = get_listed_files(source_files, kind).join(
        lines.select("file_id").distinct(), "file_id", "left_anti"
    )
    return missing_files.select(
        "kind", "file_id", "file_name", lit("missing").alias("reason")
    )


def reconcile_delivery(
    source_files: DataFrame,
    csv_files: DataFrame,
    http_log_lines: DataFrame,
    wordlist_lines: DataFrame,
) -> DataFrame:
    """Return the ``status`` and ``size`` (bytes for CSV, otherwise lines) of each listed or delivered file."""
    sizes_by_kind = [
        df.select(lit(kind).alias("kind"), "file_id", size.alias("size"))
        for kind, df, size in (
            (CSV, csv_files.where(col("content").isNotNull()), octet_length("content")),
            (HTTP_LOG, http_log_lines, lit(1)),
            (WORDLIST, wordlist_lines, lit(1)),
        )
    ]
    delivered = (
        reduce(DataFrame.unionByName, sizes_by_kind)
        .groupBy("kind", "file_id")
        .agg(F.sum("size").alias("size"))
    )
    status = (
        when(col("file_name").isNull(), "unlisted")
        .when(col("size").isNull(), "missing")
        .when(has_valid_label(), "ok")
        .otherwise("bad_label")
    )
    joined = source_files.join(delivered, ["kind", "file_id"], "full")
    return joined.select(
        "kind", "file_id", "file_name", "label", status.alias("status"), "size"
    )
