"""Join each request to its score using Spark's keyed state, regardless of arrival order or lateness.

A stream-stream join would either retain both sides indefinitely or drop late rows at a watermark. Here only
unmatched rows are buffered. Once matched, both rows are evicted from the state, and a single bit is kept to detect
later duplicates.
"""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming.state import GroupState

from reqsieve.operators.traffic import DECISION_COLUMNS, with_decision
from reqsieve.streaming.id_blocks import (
    IdBitmap,
    serialize_fields,
    deserialize_fields,
    apply_with_block_state,
)
from reqsieve.streaming.runner import StreamJob

ARRIVAL_COLUMNS = ("request_id", "is_score", "fields")
PAIR_SCHEMA = "request_id long, request string, score string"
STATE_SCHEMA = "paired binary, requests map<long, string>, scores map<long, string>"


def _deduplicate_batch(batch: pd.DataFrame) -> pd.DataFrame:
    return batch.drop_duplicates(["request_id", "is_score"])


def _pair_block(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap_bytes, pending_requests, pending_scores = (
        state.get if state.exists else (b"", {}, {})
    )
    paired_ids = IdBitmap(bitmap_bytes)
    emitted_ids = set(pending_requests)
    for batch in batches:
        for request_id, is_score, fields in zip(
            *(batch[name].tolist() for name in ARRIVAL_COLUMNS)
        ):
            if request_id not in paired_ids:
                (pending_scores if is_score else pending_requests).setdefault(
                    request_id, fields
                )
    output_rows = []
    for request_id in pending_requests.keys() & pending_scores.keys():
        output_rows.append(
            (
                request_id,
                pending_requests.pop(request_id),
                pending_scores.pop(request_id),
            )
        )
        paired_ids.add(request_id)
    output_rows += [
        (request_id, pending_requests[request_id], None)
        for request_id in pending_requests.keys() - emitted_ids
    ]
    state.update((bytes(paired_ids), pending_requests, pending_scores))
    if output_rows:
        yield pd.DataFrame(output_rows, columns=["request_id", "request", "score"])


def pair_with_scores(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Join the request and score streams on ``request_id``.

    Both sides are deduplicated, and each request is emitted exactly once with its score. If the score has not
    arrived by the end of the request's micro-batch, the request is first emitted once with null score columns.
    """
    streams = {"request": requests, "score": scores}
    request_events, score_events = (
        df.select(
            "request_id", lit(side == "score").alias("is_score"), serialize_fields(df)
        ).dropna()
        for side, df in streams.items()
    )
    pairs = apply_with_block_state(
        request_events.union(score_events),
        _deduplicate_batch,
        _pair_block,
        PAIR_SCHEMA,
        STATE_SCHEMA,
    )
    deserialized = pairs.withColumns(
        {side: deserialize_fields(side, df) for side, df in streams.items()}
    )
    return deserialized.select("request_id", "request.*", "score.*")


def consume_scored_requests(
    job: StreamJob, requests: DataFrame, handler: Callable[[str, DataFrame], object]
) -> None:
    """Join requests to the deployed model's decisions and call ``handler(batch_id, batch_df)`` per micro-batch.

    See ``pair_with_scores`` for the join semantics.
    """
    decisions = with_decision(job.stream("live_scores")).select(DECISION_COLUMNS)
    job.follow_stateful(pair_with_scores(requests, decisions), handler)
