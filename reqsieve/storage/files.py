"""Small-file operations on any file system Spark is configured for (local, HDFS, S3, ...)."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from reqsieve.errors import MissingInputError


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def require(spark: SparkSession, path: str, what: str) -> str:
    """Return the path if it exists; otherwise raise a ``MissingInputError`` that names the input."""
    if not exists(spark, path):
        raise MissingInputError(f"{what} not found at {path}")
    return path


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches the glob pattern, or None if nothing matches."""
    file_system, hadoop_path = _locate(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def list_input_files(df: DataFrame) -> DataFrame:
    """Return ``inputFiles`` as a DataFrame with a ``value`` column, taken directly from Spark's file index."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    jvm_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(jvm_dataset.toDF(), spark)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    file_system, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Register a folder created by this application for deletion when the application exits."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.deleteOnExit(hadoop_path)


def delete_temp_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a folder registered with ``delete_on_exit``. Unregistered paths are ignored."""
    file_system, hadoop_path = _locate(spark, path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)
