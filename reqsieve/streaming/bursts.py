"""Sessionize each client's blocked requests into bursts, with one row per incident."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, unix_micros

from reqsieve.functions.labels import ATTACK_LABELS
from reqsieve.functions.times import MINUTE_MICROS, period_start
from reqsieve.storage.incremental import KeyedTable
from reqsieve.streaming.pairing import consume_scored_requests
from reqsieve.streaming.runner import StreamJob

MAX_GAP_MICROS = 30 * MINUTE_MICROS
BURST_SCHEMA = "client_id long, first_ts timestamp, last_ts timestamp, n_sqli long, n_xss long, absorbed boolean"
COUNT_COLUMNS = [f"n_{label}" for label in ATTACK_LABELS]


def _aggregate_spans(blocked_requests: DataFrame) -> DataFrame:
    """Pre-aggregate blocked requests into one time span per client and 30-minute bucket.

    No gap within a bucket can be long enough to end a burst. This limits skew: even a gateway
    that sends a third of all traffic contributes at most 48 rows per day to the sort.
    """
    counts = [
        count_if(col("threat") == label).alias(name)
        for label, name in zip(ATTACK_LABELS, COUNT_COLUMNS)
    ]
    buckets = blocked_requests.groupBy(
        "client_id", period_start("ts", MAX_GAP_MICROS).alias("slot")
    )
    return buckets.agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *counts
    ).drop("slot")


def _merge_spans(spans: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge new spans with the stored bursts and return the new or changed rows.

    Stored bursts that were merged into an earlier-starting burst are marked as ``absorbed``.
    """
    active_bursts = (
        stored.where(~col("absorbed")).drop("absorbed").withColumn("is_new", lit(False))
    )
    all_spans = active_bursts.unionByName(spans.withColumn("is_new", lit(True)))
    client_window = Window.partitionBy("client_id").orderBy("first_ts", "is_new")
    previous_end = F.max("last_ts").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_max_gap = (
        unix_micros("first_ts") - unix_micros(previous_end) <= MAX_GAP_MICROS
    )
    burst_window = Window.partitionBy("client_id", "burst_no")
    totals: dict[str, Column] = {
        name: F.sum(name).over(burst_window) for name in COUNT_COLUMNS
    }
    return (
        all_spans.withColumn("absorbed", coalesce(within_max_gap, lit(False)))
        .withColumn("burst_no", count_if(~col("absorbed")).over(client_window))
        .withColumns(
            totals
            | {
                "last_ts": F.max("last_ts").over(burst_window),
                "changed": F.max("is_new").over(burst_window),
            }
        )
        .where(col("changed") & ~(col("absorbed") & col("is_new")))
        .select(stored.columns)
    )


def track_bursts(job: StreamJob) -> DataFrame:
    """Update the bursts table incrementally. A late request or score may extend a burst or merge two."""
    bursts = KeyedTable(
        job.releases("bursts"),
        BURST_SCHEMA,
        ["client_id", "first_ts"],
        match_on=["client_id"],
    )

    def process_batch(batch_id: str, requests: DataFrame) -> None:
        bursts.apply(
            batch_id,
            _aggregate_spans(requests.where(~col("allow")).dropna(subset="client_id")),
            _merge_spans,
        )

    consume_scored_requests(
        job,
        job.stream("live_requests").select("request_id", "client_id", "ts"),
        process_batch,
    )
    return bursts.read().where(~col("absorbed")).drop("absorbed")
