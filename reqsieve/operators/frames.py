"""DataFrame and Column helpers for controlling the query plan."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
)
from pyspark.sql.types import StructType

SMALL_INPUT_BYTES_PER_CORE = 16 << 20
MIN_BYTES_PER_TASK = 16 << 10
MAX_MERGED_PARTITIONS = 256
COPIES_PER_BLOCK = 64
# monotonically_increasing_id() keeps the position within the partition in this many low bits.
POSITION_BITS = 33


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work; return larger inputs unchanged.

    Spark sizes partitions by bytes, so a few megabytes would otherwise run in a single task.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    n_partitions = min(n_cores, estimated_bytes // MIN_BYTES_PER_TASK)
    max_partition_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    is_small = estimated_bytes < n_cores * min(
        SMALL_INPUT_BYTES_PER_CORE, max_partition_bytes
    )
    return rows.repartition(n_partitions) if n_partitions > 1 and is_small else rows


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it exactly once per row.

    The optimiser inlines a projected expression into every filter and field access that uses it.
    It doesn't inline across a generator, and exploding a single-element array has negligible cost.
    """
    return rows.withColumn(name, explode(array(value)))


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def replicate_rows(
    rows: DataFrame, copies_col: str, key: str, max_mean_copies: float
) -> DataFrame:
    """Replicate each row by the count in ``copies_col``, adding a zero-based ``copy_no``.

    Copies are generated in blocks to bound the array size per row. If ``max_mean_copies`` indicates
    that some rows will need several blocks, the blocks are repartitioned before being exploded.
    """
    last_copy = col(copies_col).cast("long") - 1
    first_copy = col("first_copy")
    block_starts = sequence(lit(0), last_copy, lit(COPIES_PER_BLOCK))
    blocks = rows.where(last_copy >= 0).withColumn("first_copy", explode(block_starts))
    if max_mean_copies > COPIES_PER_BLOCK:
        blocks = blocks.repartition(
            get_shuffle_partitions(rows.sparkSession), key, first_copy
        )
    copy_no = explode(
        sequence(first_copy, least(last_copy, first_copy + COPIES_PER_BLOCK - 1))
    )
    return blocks.withColumn("copy_no", copy_no).drop("first_copy")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_top_rows(aggregated: DataFrame, limit: int, *order: Column | str) -> DataFrame:
    """Return the first ``limit`` rows of an aggregated DataFrame in the given order.

    Spark merges the top rows of all partitions in a single task. With more than ``MAX_MERGED_PARTITIONS``
    shuffle partitions, an intermediate stage first merges them into fewer partitions.
    """
    if get_shuffle_partitions(aggregated.sparkSession) > MAX_MERGED_PARTITIONS:
        position = monotonically_increasing_id() % (1 << POSITION_BITS)
        aggregated = (
            aggregated.sortWithinPartitions(*order)
            .where(position < limit)
            .repartition(MAX_MERGED_PARTITIONS)
        )
    return aggregated.orderBy(*order).limit(limit)


def record(fields: dict[str, Column | str | float]) -> Column:
    """Build a struct from the given fields, treating non-Column values as literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def explode_records(records: Iterable[dict[str, Column | str | float]]) -> Column:
    """Return a generator column for ``select`` that emits one row per ``record``."""
    return inline(array(*map(record, records)))


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"{description} has more than {limit:,} rows")
    return collected


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can prune joins and unions with it."""
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(null_cols).limit(0)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, passing it to Spark as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(value)), data_type)
