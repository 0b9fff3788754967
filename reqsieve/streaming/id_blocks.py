"""Stateful streaming helpers that key state by blocks of consecutive request ids.

Keying by block instead of by request amortizes each Python call over many rows, and tracking a seen request
takes one bit. Each block covers a fixed number of ids, which bounds its state size.
"""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, shiftright, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK_BITS = 10
# Rows are buffered in state as JSON, whose default timestamp format would drop microseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

StateUpdateFn = Callable[
    [tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]
]


class IdBitmap:
    """A bitmap-backed set of request ids within one block."""

    def __init__(self, bitmap_bytes: bytes):
        self._bits = int.from_bytes(bitmap_bytes)

    def __contains__(self, request_id: int) -> bool:
        return bool(self._bits & self._bit(request_id))

    def __bytes__(self) -> bytes:
        return self._bits.to_bytes(-(-self._bits.bit_length() // 8))

    def add(self, request_id: int) -> None:
        """Add a request id to the set."""
        self._bits |= self._bit(request_id)

    @staticmethod
    def _bit(request_id: int) -> int:
        return 1 << request_id % (1 << BLOCK_BITS)


def serialize_fields(df: DataFrame) -> Column:
    """Serialize all columns except ``request_id`` to a JSON ``fields`` column, so the state can hold any schema."""
    return to_json(
        struct(*df.drop("request_id").columns), _LOSSLESS_JSON_OPTIONS
    ).alias("fields")


def deserialize_fields(column: str, source_df: DataFrame) -> Column:
    """Parse a JSON column produced by ``serialize_fields(source_df)`` back into a struct."""
    return from_json(
        column, source_df.drop("request_id").schema, _LOSSLESS_JSON_OPTIONS
    )


def apply_with_block_state(
    events: DataFrame,
    reduce_fn: Callable[[pd.DataFrame], pd.DataFrame],
    update_fn: StateUpdateFn,
    output_schema: str,
    state_schema: str,
) -> DataFrame:
    """Apply ``update_fn`` to each block's events and state, producing rows with ``output_schema``.

    ``reduce_fn`` reduces the events before the shuffle, so a heavily duplicated request does not skew its block.
    """
    reduced = events.mapInPandas(lambda batches: map(reduce_fn, batches), events.schema)
    blocks = reduced.withColumn("block", shiftright("request_id", BLOCK_BITS)).groupBy(
        "block"
    )
    return blocks.applyInPandasWithState(
        update_fn, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
