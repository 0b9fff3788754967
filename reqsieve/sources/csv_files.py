"""Load third-party CSV files, each stored as bytes in one row and each with its own schema and encoding.

Spark's CSV reader requires one schema and encoding for all files, can't distinguish records with too many fields
from those with too few, and reads a file with quoted line breaks in a single task. Files are therefore split into
runs of records and parsed in parallel with regular expressions. Results don't depend on the run size, ``chunk_bytes``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count_if,
    get,
    greatest,
    lit,
    lower,
    posexplode_outer,
    size,
    transform,
    when,
)

from reqsieve.operators.frames import spread, with_column_evaluated_once
from reqsieve.sources.csv_chunks import CHUNK_BYTES, split_into_record_runs
from reqsieve.sources.csv_syntax import extract_raw_fields, unquote
from reqsieve.sources.delivery import CSV, get_listed_files

RECORD_COLUMNS = ("file_id", "record_no", "payload", "label", "source")


def _open(files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return record runs with the parsed ``header``, the text column's ``column_no`` and the file's ``status``."""
    header = col("header")
    exact_pos = array_position(header, col("text_column"))
    ignore_case_pos = array_position(
        transform(header, lambda name: lower(name)), lower("text_column")
    )
    status = (
        when(col("encoding").isNull(), "missing")
        .when(size("records") == 0, "empty")
        .when(~col("is_closed"), "unreadable")
        .when(col("column_no").isNull(), "no_column")
        .otherwise("ok")
    )
    return (
        with_column_evaluated_once(
            split_into_record_runs(files, chunk_bytes),
            "header",
            transform(extract_raw_fields(header), unquote),
        )
        .withColumn(
            "column_no",
            when(exact_pos > 0, exact_pos)
            .when(ignore_case_pos > 0, ignore_case_pos)
            .cast("int")
            - 1,
        )
        .transform(with_column_evaluated_once, "status", status)
    )


def _parse_records(runs: DataFrame) -> DataFrame:
    """Return one row per data record, with its ``payload`` and an ``outcome``: 'too_long', 'empty' or 'loaded'.

    A skipped or header-only run still produces one row, with a null ``record_no`` and ``outcome``.
    """
    is_first_run = col("records_before") == 0
    data_records = when(
        col("status") == "ok",
        F.slice("records", is_first_run.cast("int") + 1, size("records")),
    )
    outcome = (
        when(array_size("fields") > col("n_columns"), "too_long")
        .when(col("payload") != "", "loaded")
        .when(col("record_no").isNotNull(), "empty")
    )
    return (
        runs.withColumns(
            {
                "used_column": get("header", col("column_no")),
                "n_columns": array_size("header"),
            }
        )
        .select("*", posexplode_outer(data_records).alias("position", "record"))
        .withColumn("record_no", greatest("records_before", lit(1)) + col("position"))
        .withColumn("fields", extract_raw_fields(col("record")))
        .transform(
            with_column_evaluated_once,
            "payload",
            unquote(get("fields", col("column_no"))),
        )
        .withColumns({"outcome": outcome, "source": col("file_name")})
    )


def _load_records(runs: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _parse_records(runs).where(col("outcome") == "loaded").select(*columns)


def _join_listed_files(source_files: DataFrame, csv_files: DataFrame) -> DataFrame:
    return spread(csv_files).join(get_listed_files(source_files, CSV), "file_id")


def _with_missing_files(source_files: DataFrame, file_results: DataFrame) -> DataFrame:
    return (
        get_listed_files(source_files, CSV)
        .join(file_results, "file_id", "left")
        .fillna({"status": "missing"})
    )


def _get_skip_reasons(files: DataFrame, status: Column) -> DataFrame:
    return files.where(status != "ok").select(
        lit(CSV).alias("kind"), "file_id", "file_name", status.alias("reason")
    )


def load_files(
    source_files: DataFrame, csv_files: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return the valid records and the listed files that can't be loaded, scanning the files once."""
    runs = _open(_join_listed_files(source_files, csv_files), chunk_bytes)
    statuses = runs.where("records_before = 0").select("file_id", "status")
    return _load_records(runs, RECORD_COLUMNS), _get_skip_reasons(
        _with_missing_files(source_files, statuses), col("status")
    )


def load_arrivals(
    source_files: DataFrame, csv_files: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Load one delivery like ``load_files``, but keep ``arrived_at`` and report unlisted files, not absent ones."""
    runs = _open(
        spread(csv_files).join(get_listed_files(source_files, CSV), "file_id", "left"),
        chunk_bytes,
    )
    reason = when(col("file_name").isNull(), "unlisted").otherwise(col("status"))
    return _load_records(runs, (*RECORD_COLUMNS, "arrived_at")), _get_skip_reasons(
        runs.where("records_before = 0"), reason
    )


def audit_files(
    source_files: DataFrame, csv_files: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return each listed file's load status, encoding, selected column and record counts by outcome."""
    is_loadable = col("status") == "ok"
    counts = {"n_records": F.count("record_no")} | {
        f"n_{outcome}": count_if(col("outcome") == outcome)
        for outcome in ("too_long", "empty", "loaded")
    }
    file_results = (
        _parse_records(_open(_join_listed_files(source_files, csv_files), chunk_bytes))
        .groupBy(
            "file_id",
            "status",
            "encoding",
            when(is_loadable, col("used_column")).alias("used_column"),
        )
        .agg(*[when(is_loadable, count).alias(name) for name, count in counts.items()])
    )
    return _with_missing_files(source_files, file_results).select(file_results.columns)
