"""CSV and JSON helpers for external consumers, using a dialect that preserves attack payloads intact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif, url_encode
from pyspark.sql.types import StructType

from reqsieve.storage import files

# RFC 4180 quoting. By default Spark would escape with backslashes, trim values and drop NUL.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
VERSION_FOLDER = "version"


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a new folder of CSV files, each with a header."""
    df.write.options(**CSV_DIALECT, quoteAll=True).partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``write_csv``. Empty strings are read as null; malformed records raise an error."""
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(files.require(spark, path, "CSV files"))


def version_folder() -> Column:
    """URL-encode ``model_version`` for use as a folder name on any file system."""
    return coalesce(nullif(url_encode("model_version"), lit("")), lit("(empty)")).alias(
        VERSION_FOLDER
    )
