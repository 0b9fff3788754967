"""Split very long conversations into segments so they don't have to fit in a single row or task."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from reqsieve.llm.frames import stage
from reqsieve.operators.batches import slice_batches
from reqsieve.operators.joins import join_group_aggregates
from reqsieve.operators.numbering import with_row_id

SEGMENT_COLUMNS = ("conv_id", "segment_no", "n_segments")
TURNS_PER_SEGMENT = 1_024


def with_segments(
    turns: DataFrame, order_by: Sequence[Column | str], turns_per_segment: int
) -> DataFrame:
    """Add ``segment_no`` and ``n_segments`` based on each turn's position in its conversation, not its turn number.

    Conversations that fit in one segment are not repartitioned. Only longer ones are numbered, using a range sort
    that distributes turns even when they tie on all of ``order_by``. Null ids are treated as one conversation.
    """
    if turns_per_segment < 2:
        raise ValueError("a segment holds two turns or more")
    keyed = turns.withColumn("conversation", struct("conv_id"))
    join_key = ["conversation"]
    long_keys = stage(
        keyed.groupBy(join_key)
        .count()
        .where(col("count") > turns_per_segment)
        .select(join_key)
    )
    single_segment_columns = {
        "segment_no": lit(0).cast("long"),
        "n_segments": lit(1).cast("long"),
    }
    if long_keys.isEmpty():
        return turns.withColumns(single_segment_columns)
    turns_to_segment = stage(
        keyed.join(long_keys, join_key, "left_semi").withColumn(
            "tie", monotonically_increasing_id()
        )
    )
    numbered = with_row_id(turns_to_segment, ["conv_id", *order_by, "tie"])
    row_ranges = stage(
        numbered.groupBy(join_key).agg(
            F.min("row_id").alias("first_id"), count("*").alias("n_rows")
        )
    )
    segmented = join_group_aggregates(
        numbered, row_ranges, join_key, "n_rows", "row_id"
    ).select(
        *turns.columns,
        expr(f"(row_id - first_id) div {turns_per_segment} AS segment_no"),
        expr(f"(n_rows - 1) div {turns_per_segment} + 1 AS n_segments"),
    )
    return (
        keyed.join(long_keys, join_key, "left_anti")
        .select(turns.columns)
        .withColumns(single_segment_columns)
        .union(segmented)
    )


def merge_segments(
    segments: DataFrame,
    sum_columns: Sequence[str],
    hash_columns: Sequence[str],
    concat_columns: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """Merge segments into one row per ``conv_id``, summing ``sum_columns`` and concatenating ``concat_columns`` in order.

    Each of ``hash_columns`` becomes the SHA-256 of its non-empty values joined by ``separator``. Single-segment
    conversations are hashed without a shuffle. Each longer one streams through one task because SHA-256 is sequential.
    """
    is_single_segment = col("n_segments") == 1
    digests = [sha2(name, 256).alias(name) for name in hash_columns]
    single_segment = segments.where(is_single_segment).select(
        "conv_id", *sum_columns, *concat_columns, *digests
    )
    schema = to_arrow_schema(single_segment.schema)

    def merge_conversation(conv_id: int | None, rows: Iterable[dict]) -> dict:
        totals, texts, hashers = (
            dict.fromkeys(sum_columns, 0),
            {name: [] for name in concat_columns},
            {},
        )
        for row in rows:
            totals = {name: total + row[name] for name, total in totals.items()}
            for name in concat_columns:
                texts[name].append(row[name])
            for name in filter(row.get, hash_columns):
                text = separator + row[name] if name in hashers else row[name]
                hashers.setdefault(name, hashlib.sha256()).update(text.encode())
        hashes = {
            name: hashers.get(name, hashlib.sha256()).hexdigest()
            for name in hash_columns
        }
        return (
            {"conv_id": conv_id}
            | totals
            | {name: "".join(texts[name]) for name in concat_columns}
            | hashes
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        for conversation in groupby(rows, lambda row: row["conv_id"]):
            yield pa.RecordBatch.from_pylist(
                [merge_conversation(*conversation)], schema
            )

    multi_segment = segments.where(~is_single_segment).select(
        "segment_no", *single_segment.columns
    )
    sorted_segments = multi_segment.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment_no"
    )
    return single_segment.union(
        sorted_segments.mapInArrow(merge_partition, single_segment.schema)
    )
