"""Log the filter's decision for each request.

Duplicates of a request have the same timestamp. The logs are partitioned by day, so each batch
only needs to check the partitions it touches for duplicates.
"""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from reqsieve.functions.decisions import BLOCK_THRESHOLD
from reqsieve.functions.times import utc_day
from reqsieve.model.detector import Detector
from reqsieve.operators.frames import spread
from reqsieve.operators.traffic import with_payload, with_status
from reqsieve.storage.incremental import AppendLog, KeyedTable, Transform
from reqsieve.storage.workspace import materialize
from reqsieve.streaming.pairing import consume_scored_requests
from reqsieve.streaming.runner import StreamJob

_OUTCOME_SCHEMA = "method string, path string, status string, threat string, confidence double, allow boolean"
_JOB_FAILURES = (PySparkException, Py4JJavaError)


def _try_decide(decide_fn: Transform, requests: DataFrame) -> DataFrame | None:
    try:
        return materialize(decide_fn(requests))
    except _JOB_FAILURES:
        return None


def _isolate_failures(decide_fn: Transform, requests: DataFrame) -> DataFrame:
    """Retry a failed batch by recursive bisection, allowing the requests that fail on their own (fail open).

    If scoring also fails for an empty payload, the failure is not caused by the data and all requests are allowed.
    """
    min_id, max_id = requests.agg(F.min("request_id"), F.max("request_id")).first()
    empty_request = requests.limit(1).withColumns({"query": lit(""), "body": lit(b"")})
    if min_id == max_id or _try_decide(decide_fn, empty_request) is None:
        fail_open_exprs = (
            "'error' AS status",
            "string(NULL) AS threat",
            "double(NULL) AS confidence",
            "true AS allow",
        )
        return requests.selectExpr("*", *fail_open_exprs)
    in_lower_half = col("request_id") <= (min_id + max_id) // 2
    halves = requests.where(in_lower_half), requests.where(~in_lower_half)
    lower, upper = (
        _try_decide(decide_fn, half) or _isolate_failures(decide_fn, half)
        for half in halves
    )
    return lower.unionByName(upper)


def filter_arriving_requests(
    job: StreamJob, detector: Detector, threshold: float = BLOCK_THRESHOLD
) -> DataFrame:
    """Score each new request with the detector and log the decision. Requests that fail at any step are allowed."""
    schema = f"request_id long, ts timestamp, {_OUTCOME_SCHEMA}, day date"
    log = AppendLog(job.releases("decisions"), schema, ["request_id"], ["day"])

    def score_requests(requests: DataFrame) -> DataFrame:
        status = when(isnull("threat"), "error").otherwise("scored").alias("status")
        decisions = detector.decide(with_payload(spread(requests)), threshold)
        return decisions.select(
            *requests.columns, status, "threat", "confidence", "allow"
        )

    def process_batch(batch_id: str, requests: DataFrame) -> None:
        try:
            log.append_new(batch_id, requests, score_requests)
        except _JOB_FAILURES:
            logging.getLogger(__name__).exception(
                "%s could not be scored as a whole", batch_id
            )
            log.append_new(
                batch_id,
                requests,
                lambda new_df: _isolate_failures(score_requests, materialize(new_df)),
            )

    job.follow(
        job.stream("live_requests").withColumn("day", utc_day("ts")), process_batch
    )
    return log.read().drop("day")


def log_recorded_decisions(job: StreamJob) -> DataFrame:
    """Log each request's decision based on the deployed model's score. A late score appends a correction."""
    log = KeyedTable(
        job.releases("decisions"),
        f"request_id long, day date, {_OUTCOME_SCHEMA}",
        ["request_id"],
        ["day"],
    )
    requests = job.stream("live_requests").select(
        "request_id", utc_day("ts").alias("day"), "method", "path"
    )
    consume_scored_requests(
        job,
        requests,
        lambda batch_id, batch_df: log.append(
            with_status(batch_df).select(log.columns), batch_id
        ),
    )
    return log.read()
