"""Assign consecutive row IDs without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from reqsieve.operators.frames import POSITION_BITS, nested_literal
from reqsieve.storage.workspace import materialize

RUN_BITS = 14


def _sort_with_partition_offsets(
    rows: DataFrame, sort_cols: Sequence[str], size: Column
) -> DataFrame:
    """Sort rows and add ``place`` (a monotonic ID), ``partition`` and ``before`` (the total ``size`` of earlier partitions)."""
    sorted_rows = materialize(
        rows.orderBy(*sort_cols).withColumn("place", monotonically_increasing_id())
    )
    sorted_rows = sorted_rows.withColumn(
        "partition", shiftright("place", POSITION_BITS).cast("int")
    )
    partition_sizes = dict(sorted_rows.groupBy("partition").agg(F.sum(size)).collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
    ]
    return sorted_rows.withColumn(
        "before", get(nested_literal(offsets, "array<long>"), "partition")
    )


def with_row_id(
    rows: DataFrame, sort_cols: Sequence[str], id_col: str = "row_id"
) -> DataFrame:
    """Add consecutive zero-based IDs in ``id_col``, ordered by ``sort_cols``, which must have no ties.

    The rows are sorted and materialised to make their range partitioning stable. Each row's position
    within its partition is then offset by the row count of all preceding partitions.
    """
    row_id = col("before") + col("place") % (1 << POSITION_BITS)
    return _sort_with_partition_offsets(rows, sort_cols, lit(1)).select(
        row_id.alias(id_col), *rows.columns
    )


def with_row_id_by_position(
    rows: DataFrame, file_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Add row IDs like ``with_row_id``, ordered by ``file_cols`` and the integer ``position_col`` within each file.

    Positions are grouped into range buckets, and only the bucket counts are globally sorted and materialised, not the rows.
    """
    bucket_cols = [*file_cols, "run_no"]
    bucketed_rows = rows.withColumn("run_no", shiftright(position_col, RUN_BITS))
    bucket_counts = _sort_with_partition_offsets(
        bucketed_rows.groupBy(bucket_cols).count(), bucket_cols, col("count")
    )
    running_total = F.sum("count").over(
        Window.partitionBy("partition").orderBy("place")
    )
    bucket_offsets = bucket_counts.select(
        *bucket_cols, (col("before") + running_total - col("count")).alias("before")
    )
    row_id = (
        col("before")
        + row_number().over(Window.partitionBy(bucket_cols).orderBy(position_col))
        - 1
    )
    return bucketed_rows.join(bucket_offsets, bucket_cols).select(
        row_id.alias("row_id"), *rows.columns
    )
