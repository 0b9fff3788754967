"""Join a stream of reviews to the deployed model's scores, regardless of arrival order.

A request can be reviewed again at any time, so scores are retained indefinitely in a table. A review that arrives
before its score is buffered in Spark's keyed state and evicted in the micro-batch that contains the score.
Apart from pending reviews, the state holds one bit per scored request.
"""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_timestamp, unix_micros
from pyspark.sql.streaming.state import GroupState

from reqsieve.operators.traffic import DECISION_COLUMNS, with_decision
from reqsieve.storage.incremental import AppendLog, id_range_bucket_expr
from reqsieve.streaming.id_blocks import (
    IdBitmap,
    serialize_fields,
    deserialize_fields,
    apply_with_block_state,
)
from reqsieve.streaming.runner import StreamJob

REVIEW_ORDER = ["reviewed_micros", "review_id"]
OUTPUT_SCHEMA = "request_id long, is_score boolean, fields string"
STATE_SCHEMA = "scored binary, waiting map<long, struct<reviewed_micros: long, review_id: long, fields: string>>"


def _deduplicate_keep_latest(batch: pd.DataFrame) -> pd.DataFrame:
    return batch.sort_values(REVIEW_ORDER).drop_duplicates(
        ["request_id", "is_score"], keep="last"
    )


def _emit_scored_reviews(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit new scores and the latest pending review for each request that has been scored."""
    bitmap_bytes, pending_reviews = state.get if state.exists else (b"", {})
    scored_ids = IdBitmap(bitmap_bytes)
    output_rows = []
    for batch in batches:
        for event in batch.itertuples():
            request_id = event.request_id
            if not event.is_score:
                review = event.reviewed_micros, event.review_id, event.fields
                pending_reviews[request_id] = max(
                    pending_reviews.get(request_id, review), review
                )
            elif request_id not in scored_ids:
                output_rows.append((request_id, True, event.fields))
                scored_ids.add(request_id)
    ready_ids = [
        request_id for request_id in pending_reviews if request_id in scored_ids
    ]
    output_rows += [
        (request_id, False, pending_reviews.pop(request_id)[-1])
        for request_id in ready_ids
    ]
    state.update((bytes(scored_ids), pending_reviews))
    if output_rows:
        yield pd.DataFrame(output_rows, columns=["request_id", "is_score", "fields"])


def consume_scored_reviews(
    job: StreamJob, reviews: DataFrame, handler: Callable[[str, DataFrame], object]
) -> None:
    """Join reviews to their requests' decisions and call ``handler(batch_id, batch_df)`` per micro-batch.

    A review is emitted once, as soon as its score is available, however late that is. If several reviews of a request
    become ready in the same batch, only the latest is emitted, ordered by ``reviewed_at`` and then ``review_id``.
    Scores are deduplicated, and each batch looks up only its own requests in the scores table.
    """
    decisions = with_decision(job.stream("live_scores")).select(DECISION_COLUMNS)
    score_log = AppendLog(
        job.releases("scores"),
        decisions.schema.toDDL(),
        ["request_id"],
        bucket_by=id_range_bucket_expr("request_id"),
    )

    def to_events(df: DataFrame, is_score: bool) -> DataFrame:
        order_cols = (
            [lit(0), lit(0)]
            if is_score
            else [unix_micros(to_timestamp("reviewed_at")), "review_id"]
        )
        columns = "request_id", lit(is_score), *order_cols, serialize_fields(df)
        return df.select(*columns).toDF(
            "request_id", "is_score", *REVIEW_ORDER, "fields"
        )

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        def extract_side(source_df: DataFrame, is_score: bool) -> DataFrame:
            side_df = batch_df.where(col("is_score") == is_score)
            return side_df.withColumn(
                "fields", deserialize_fields("fields", source_df)
            ).select("request_id", "fields.*")

        score_log.append(extract_side(decisions, is_score=True), batch_id)
        ready_reviews = extract_side(reviews, is_score=False)
        handler(
            batch_id,
            ready_reviews.join(score_log.matching(ready_reviews), "request_id"),
        )

    events = to_events(reviews, is_score=False).union(
        to_events(decisions, is_score=True)
    )
    job.follow_stateful(
        apply_with_block_state(
            events,
            _deduplicate_keep_latest,
            _emit_scored_reviews,
            OUTPUT_SCHEMA,
            STATE_SCHEMA,
        ),
        process_batch,
    )
