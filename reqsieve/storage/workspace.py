"""Folders on the cluster's shared storage, for intermediate tables and outputs without an explicit path."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from reqsieve.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CODEC_SETTING = "spark.sql.parquet.compression.codec"

# Table paths created within ``scratch_scope``, by thread ID. Unlike a context variable, a dict can be pickled with a task.
_scratch_paths_by_thread: dict[int, list[str]] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reqsieve-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job: str, out_dir: str | None = None
) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for the job on shared storage."""
    return (
        out_dir or f"{get_checkpoint_folder(spark)}/reqsieve/{job}-{uuid.uuid4().hex}"
    )


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it."""
    rows.write.partitionBy(*partition_by).parquet(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


@contextmanager
def zstd_compression(spark: SparkSession) -> Iterator[None]:
    """Use Zstandard for Parquet writes within the block, trading some speed for smaller files."""
    previous_codec = spark.conf.get(CODEC_SETTING)
    spark.conf.set(CODEC_SETTING, "zstd")
    try:
        yield
    finally:
        spark.conf.set(CODEC_SETTING, previous_codec)


def checkpoint(rows: DataFrame, use_cache: bool = True) -> DataFrame:
    """Truncate lineage like ``materialize``, but preserve the exact partitioning and row order.

    Spark caches thousands of rows per batch, so disable ``use_cache`` when individual rows are very large.
    """
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    if not use_cache:
        return rows.checkpoint()
    try:
        # Persist first to avoid recomputing the rows when the checkpoint is written.
        return rows.persist().checkpoint()
    finally:
        rows.unpersist()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    path = resolve_output_folder(spark, "scratch")
    files.make_folder(spark, path)
    files.delete_on_exit(spark, path)
    return path


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Compute rows once and truncate their lineage by writing a scratch table that survives executor loss.

    The table is deleted when the enclosing ``scratch_scope`` exits, or otherwise when the application does.
    """
    path = resolve_output_folder(rows.sparkSession, "scratch")
    written_df = write_table(rows, path, *partition_by)
    files.delete_on_exit(rows.sparkSession, path)
    _scratch_paths_by_thread.get(threading.get_ident(), []).append(path)
    return written_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created within the block. Scopes cannot be nested."""
    _scratch_paths_by_thread[threading.get_ident()] = []
    try:
        yield
    finally:
        for path in _scratch_paths_by_thread.pop(threading.get_ident()):
            files.delete_temp_folder(spark, path)


def read_together(tables: Sequence[DataFrame]) -> DataFrame:
    """Read any number of unpartitioned Parquet tables with the same schema in a single scan."""
    paths = [unquote(uri) for table in tables for uri in table.inputFiles()]
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*paths)
