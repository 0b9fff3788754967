"""Limit memory usage when processing Arrow batches."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

# Vectorized text processing can use up to 100 times the input's memory, so batches are processed in slices.
SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def slice_batches(
    batches: Iterable[Batch], max_bytes: int = SLICE_BYTES
) -> Iterator[Batch]:
    """Split batches into slices of at most ``max_bytes``. A row that exceeds the limit gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from slice_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        else:
            yield batch


@contextmanager
def limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about ``SLICE_BYTES`` for actions run in this context.

    Otherwise, a batch can hold thousands of rows of any size.
    """
    previous_limit = spark.conf.get(BATCH_BYTES_SETTING)
    spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, previous_limit)
