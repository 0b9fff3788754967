"""DataFrame helpers for reading documents, staging intermediate results and avoiding column name collisions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, make_valid_utf8, row_number, struct, xxhash64
from pyspark.sql.types import NumericType, StringType

from reqsieve.functions.text import null_to_empty
from reqsieve.operators.joins import hint_shuffle_join
from reqsieve.storage.workspace import materialize

DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep salt buckets small when a salted join shuffles whole documents.
DOCUMENTS_PER_SALT = 20_000


def sanitize_text(column: Column | str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(null_to_empty(column))


def document_key() -> Column:
    """Build a join key that sorts by id and distinguishes documents even with null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(null_to_empty("text")).alias("text_hash"),
    )


def join_with_texts(results: DataFrame, texts: DataFrame) -> DataFrame:
    """Join results, at most one per document, to the full documents on ``doc``, their ``document_key``.

    The documents are only sorted if there are too many for a hash join with the results as the build side.
    """
    return texts.join(hint_shuffle_join(results, texts.count()), "doc")


def is_first_occurrence(key: str) -> Column:
    """Return true for exactly one row per ``document_key``."""
    return row_number().over(Window.partitionBy(key).orderBy(key)) == 1


def pack_columns(rows: DataFrame, **internal_cols: Column) -> DataFrame:
    """Append ``internal_cols``, renaming the input columns by position to avoid name collisions."""
    input_aliases = [f"input_{position}" for position in range(len(rows.columns))]
    return rows.select("*", *internal_cols.values()).toDF(
        *input_aliases, *internal_cols
    )


def row_hash(rows: DataFrame) -> Column:
    """Hash a row's numeric and string columns, so that any id column distinguishes rows with the same text."""
    indices = (
        index
        for index, field in enumerate(rows.schema)
        if isinstance(field.dataType, NumericType | StringType)
    )
    return xxhash64(*[rows[index] for index in indices])


def restore_columns(
    packed_df: DataFrame, rows: DataFrame, **results: Column
) -> DataFrame:
    """Select the columns packed from ``rows`` under their original names, along with the ``results`` columns."""
    aliased = {name: result.alias(name) for name, result in results.items()}
    restored = [
        aliased.pop(name.lower(), col(f"input_{index}").alias(name))
        for index, name in enumerate(rows.columns)
    ]
    return packed_df.select(*restored, *aliased.values())


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make each action in the block delete its shuffle files from the executors when it finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def stage(rows: DataFrame) -> DataFrame:
    """Run ``materialize`` and clean up the shuffle files, which are not needed once the table is written."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows)
