"""Streaming metrics for the production filter.

Each monitor maintains two tables: a ledger with one row per request, and the running totals. Each batch
is written to the ledger first. The resulting deltas are then added to the totals, which are never recomputed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from reqsieve.functions.labels import ATTACK_LABELS, is_benign
from reqsieve.functions.numbers import safe_divide
from reqsieve.functions.times import utc_day, utc_hour
from reqsieve.operators.curation import filter_labelled
from reqsieve.operators.frames import explode_records
from reqsieve.operators.metrics import MAX_FALSE_POSITIVE_RATE, VERSION
from reqsieve.operators.traffic import latest_review, with_decision
from reqsieve.operators.upserts import VERDICT_SCHEMA
from reqsieve.storage.incremental import STORED, AppendLog, KeyedTable
from reqsieve.storage.releases import Releases
from reqsieve.streaming.runner import StreamJob
from reqsieve.streaming.scores import consume_scored_reviews


class RunningCounts:
    """Persistent counts of the rows matching each condition, by period and model version."""

    def __init__(
        self,
        releases: Releases,
        period_col: str,
        period_type: str,
        conditions: dict[str, Column],
    ):
        counts_ddl = ", ".join(f"{name} long" for name in conditions)
        self.table = KeyedTable(
            releases,
            f"{period_col} {period_type}, {VERSION} string, {counts_ddl}",
            [period_col, VERSION],
        )
        self.conditions = conditions

    def add(self, batch_id: str, rows: DataFrame, sign: Column) -> None:
        """Increment the counts for matching rows, or decrement them where ``sign`` is -1."""
        deltas = [
            F.sum(when(condition, sign).otherwise(0)).alias(name)
            for name, condition in self.conditions.items()
        ]
        totals = [F.sum(name).alias(name) for name in self.conditions]
        self.table.upsert(batch_id, rows.groupBy(*self.table.key).agg(*deltas), totals)


def monitor_block_rate(job: StreamJob) -> DataFrame:
    """Track request counts, scoring errors, blocks by threat and the block rate per hour and model version."""
    schema = f"request_id long, hour_start timestamp, {VERSION} string, threat string, allow boolean, day date"
    ledger = AppendLog(job.releases("requests"), schema, ["request_id"], ["day"])
    threat = col("threat")
    conditions = {"n_requests": lit(True), "n_errors": threat.isNull()}
    conditions |= {
        f"n_blocked_{label}": ~col("allow") & (threat == label)
        for label in ATTACK_LABELS
    }
    hourly_counts = RunningCounts(
        job.releases("hourly"), "hour_start", "timestamp", conditions
    )

    def process_batch(batch_id: str, scores: DataFrame) -> None:
        period_cols = utc_hour("scored_at").alias("hour_start"), utc_day(
            "scored_at"
        ).alias("day")
        decisions = with_decision(scores).select(
            "request_id", VERSION, "threat", "allow", *period_cols
        )
        hourly_counts.add(batch_id, ledger.append_new(batch_id, decisions), lit(1))

    job.follow(job.stream("live_scores"), process_batch)
    return hourly_counts.table.read().withColumn(
        "block_rate", expr("(n_blocked_sqli + n_blocked_xss) / n_requests")
    )


def monitor_false_alarms(job: StreamJob) -> DataFrame:
    """Track false positives and false negatives per day and model version, using the latest analyst verdicts."""
    schema = f"{VERDICT_SCHEMA}, previous_label string, {VERSION} string, allow boolean, day date"
    ledger = KeyedTable(job.releases("verdicts"), schema, ["request_id"], ["day"])
    merge_aggs = [
        *map(
            latest_review,
            ("review_id", "reviewed_at", "label", VERSION, "allow", "day"),
        ),
        F.max(when(col(STORED), col("label"))).alias("previous_label"),
    ]
    benign = is_benign("verdict")
    allow = col("allow")
    conditions = {
        "n_benign": benign,
        "n_false": benign & ~allow,
        "n_attacks": ~benign,
        "n_missed": ~benign & allow,
    }
    daily_counts = RunningCounts(job.releases("daily"), "day", "date", conditions)

    def process_batch(batch_id: str, reviews: DataFrame) -> None:
        scored_reviews = reviews.dropna(subset="threat").withColumn(
            "day", utc_day("scored_at")
        )
        upserted = ledger.upsert(batch_id, scored_reviews, merge_aggs)
        deltas = [
            {"verdict": col("label"), "sign": 1},
            {"verdict": col("previous_label"), "sign": -1},
        ]
        daily_counts.add(
            batch_id,
            upserted.select("day", VERSION, allow, explode_records(deltas)),
            col("sign"),
        )

    consume_scored_reviews(
        job, filter_labelled(job.stream("request_reviews")), process_batch
    )
    fpr = safe_divide("n_false", "n_benign")
    return daily_counts.table.read().withColumns(
        {"fpr": fpr, "alert": fpr > MAX_FALSE_POSITIVE_RATE}
    )
