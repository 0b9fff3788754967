"""Ingest a folder of downloaded files into the tables that the collection stage reads.

The folder for each file kind is scanned as a whole, and the results are joined with the manifest of expected files.
"""

import posixpath
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    current_timestamp,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    split,
    substr,
    url_decode,
    when,
)

from reqsieve.functions.text import decode_utf8
from reqsieve.reports import report_skipped_files
from reqsieve.sources.delivery import CSV, HTTP_LOG, WORDLIST
from reqsieve.sources.tables import SCHEMAS
from reqsieve.storage import files
from reqsieve.storage.releases import Release
from reqsieve.storage.workspace import materialize

HAND_WRITTEN_TABLES = ("payload_templates", "slot_words", "fp_advice")
LINE_TABLES = {HTTP_LOG: "http_log_lines", WORDLIST: "wordlist_lines"}
BYTE_ORDER_MARK = "﻿"
# Each CSV file is stored as one binary value, which limits its size. Larger files are reported as unreadable.
MAX_CSV_BYTES = 2_000_000_000
_SCHEME_AND_HOST = r"\A\w+:(//[^/]*)?"


def path_by_kind_and_id() -> Column:
    """Return the relative path of a listed file in a layout with one subfolder per kind."""
    return concat_ws("/", "kind", "file_id")


def _normalize_uri(column_name: str) -> Column:
    return regexp_replace(column_name, _SCHEME_AND_HOST, "").alias("uri")


def _list_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List each file's ``uri`` and relative ``path``; ``is_empty`` flags empty files, which scans skip."""
    scan = spark.read.format("binaryFile").load(raw_dir, recursiveFileLookup=True)
    non_empty_files = scan.select(_normalize_uri("_metadata.file_path"), "length")
    base_dir = re.sub(_SCHEME_AND_HOST, "", files.qualify_path(spark, raw_dir))
    path = substr(
        url_decode(replace("uri", lit("+"), lit("%2B"))), lit(len(base_dir) + 2)
    )
    all_files = (
        files.list_input_files(scan)
        .select(_normalize_uri("value"))
        .join(non_empty_files, "uri", "left")
    )
    return all_files.select(
        "uri", path.alias("path"), isnull("length").alias("is_empty")
    )


def _scan_files(
    reader: DataFrameReader,
    raw_dir: str,
    input_files: DataFrame,
    file_filter: str = "true",
) -> DataFrame:
    """Return all readable rows of ``input_files``, with ``kind``, ``file_id`` and ``read_no``.

    The scan is limited to the files' deepest common directory, and to their extension if they all share one.
    ``file_filter`` is a predicate that is pushed down and applied before a file is opened.
    """
    extension = regexp_extract("path", r"\.\w+\z", 0)
    shared_extension = when(
        F.min(extension) == F.max(extension), F.min(extension)
    ).otherwise("")
    min_path, max_path, suffix = input_files.agg(
        F.min("path"), F.max("path"), shared_extension
    ).first()
    common_dir = posixpath.dirname(
        posixpath.commonprefix([min_path or "", max_path or ""])
    )
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", common_dir)
    tolerant_reader = reader.options(
        recursiveFileLookup=True, ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    rows = tolerant_reader.load(
        f"{raw_dir}/{escaped_dir}", pathGlobFilter=f"*{suffix}"
    ).where(file_filter if min_path else "false")
    read_no = monotonically_increasing_id().alias("read_no")
    numbered_rows = rows.select(
        "*", "_metadata", _normalize_uri("_metadata.file_path"), read_no
    )
    return numbered_rows.join(input_files.select("uri", "kind", "file_id"), "uri")


def _read_whole_files(raw_dir: str, input_files: DataFrame) -> DataFrame:
    """Read each file into one ``file_id, arrived_at, content`` row."""
    rows = _scan_files(
        input_files.sparkSession.read.format("binaryFile"),
        raw_dir,
        input_files,
        f"length <= {MAX_CSV_BYTES}",
    )
    empty_files = input_files.where("is_empty").select(
        "file_id", current_timestamp(), lit(b"")
    )
    return rows.select(
        "file_id", col("modificationTime").alias("arrived_at"), "content"
    ).union(empty_files)


def _read_lines(raw_dir: str, input_files: DataFrame) -> DataFrame:
    """Read files into ``kind, file_id, line_no, line`` rows. A line ends at LF, CRLF or a lone CR.

    Large files are read in splits, and each split's line numbers are offset by the line count of earlier splits.
    Byte counts detect partially read files and byte order marks dropped by the reader.
    """
    reader = input_files.sparkSession.read.format("text").option("lineSep", "\n")
    scans = (
        _scan_files(reader, raw_dir, input_files.where(col("kind") == kind))
        for kind in LINE_TABLES
    )
    records = reduce(DataFrame.union, scans)
    exploded_lines = posexplode(
        split(regexp_replace(decode_utf8(col("value")), r"\r\z", ""), "\r")
    )
    lines = materialize(
        records.withColumn("n_bytes", octet_length("value") + 1)
        .select(
            "kind",
            "file_id",
            "_metadata.file_size",
            "_metadata.file_block_start",
            "read_no",
            "n_bytes",
            exploded_lines,
        )
        .withColumn("n_bytes", when(col("pos") == 0, col("n_bytes")))
    )
    split_key = ["file_id", "file_block_start", "file_size"]
    file_window = Window.partitionBy("file_id")
    splits = lines.groupBy(split_key).agg(
        count("*").alias("n_lines"), F.sum("n_bytes").alias("split_bytes")
    )
    totals = {
        "lines_before": F.sum("n_lines").over(file_window.orderBy("file_block_start"))
        - col("n_lines"),
        "bytes_unread": col("file_size") - F.sum("split_bytes").over(file_window),
    }
    complete_file_splits = splits.withColumns(totals).where(
        col("bytes_unread") <= len(BYTE_ORDER_MARK.encode())
    )
    line_no = col("lines_before") + row_number().over(
        Window.partitionBy(split_key).orderBy("read_no", "pos")
    )
    bom = when((col("line_no") == 1) & (col("bytes_unread") > 0), BYTE_ORDER_MARK)
    numbered_lines = lines.join(complete_file_splits, split_key).withColumn(
        "line_no", line_no
    )
    return numbered_lines.select(
        "kind", "file_id", "line_no", concat_ws("", bom, "col").alias("line")
    )


def land_files(
    release: Release, raw_dir: str, source_files: DataFrame, path: Column
) -> None:
    """Write the listed files to the release as input tables, reading each from its ``path`` under ``raw_dir``.

    CSV files are stored as raw bytes; others are read as UTF-8. Missing, unreadable and unlisted files are reported.
    """
    spark = release.spark
    is_csv = col("kind") == CSV
    manifest = release.write("source_files.parquet", source_files).withColumn(
        "path", path
    )
    discovered_files = _list_files(
        spark, files.require(spark, raw_dir, "the folder of raw files")
    )
    all_files = materialize(manifest.join(discovered_files, "path", "full"))
    input_files = all_files.dropna(subset=["uri", "file_id"])
    landed_ids = release.write(
        "csv_files.parquet", _read_whole_files(raw_dir, input_files.where(is_csv))
    ).select("file_id")
    lines = _read_lines(raw_dir, input_files.where(~is_csv))
    for kind, table in LINE_TABLES.items():
        written_lines = release.write(
            f"{table}.parquet", lines.where(col("kind") == kind).drop("kind")
        )
        landed_ids = landed_ids.union(written_lines.select("file_id").distinct())
    non_empty_ids = input_files.where("NOT is_empty").select("file_id")
    unreadable = non_empty_ids.join(landed_ids, "file_id", "left_anti").withColumn(
        "reason", lit("unreadable")
    )
    reason = (
        when(isnull("uri"), "missing")
        .when(isnull("file_id"), "unlisted")
        .otherwise(col("reason"))
    )
    name = coalesce("file_name", "path").alias("file_name")
    skipped = all_files.join(unreadable, "file_id", "left").select(
        "kind", "file_id", name, reason.alias("reason")
    )
    report_skipped_files(release, skipped.dropna(subset="reason"))


def read_landed_contents(release: Release) -> DataFrame:
    """Return one row per landed line, plus one per CSV file with ``line_no`` 0 and its ``sha256`` checksum."""
    contents = release.read("csv_files.parquet").selectExpr(
        f"'{CSV}' AS kind",
        "file_id",
        "0L AS line_no",
        "string(NULL) AS line",
        "sha2(content, 256) AS sha256",
    )
    for kind, table in LINE_TABLES.items():
        contents = contents.unionByName(
            release.read(f"{table}.parquet").withColumn("kind", lit(kind)), True
        )
    return contents


def _read_hand_written(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    path = files.require(spark, f"{raw_dir}/{table}.csv", f"table {table}")
    return spark.read.csv(
        path, SCHEMAS[table], header=True, escape='"', multiLine=True, mode="FAILFAST"
    )


def land_download_folder(release: Release, raw_dir: str) -> None:
    """Land a folder that lists its own files in ``source_files.csv``, with their relative paths as ``file_name``.

    The hand-written tables may lie next to that list, also as ``<table>.csv``.
    """
    land_files(
        release,
        raw_dir,
        _read_hand_written(release.spark, raw_dir, "source_files"),
        col("file_name"),
    )
    for name in HAND_WRITTEN_TABLES:
        if files.exists(release.spark, f"{raw_dir}/{name}.csv"):
            release.write(
                f"{name}.parquet",
                _read_hand_written(release.spark, raw_dir, name).fillna(""),
            )
