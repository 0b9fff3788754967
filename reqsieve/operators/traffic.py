"""Live traffic: logged requests, the deployed model's scores and the analysts' verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    max_by,
    percentile_approx,
    size,
    struct,
    when,
)

from reqsieve.functions.decisions import PROBABILITY_COLUMNS, decision_columns
from reqsieve.functions.labels import LABELS, is_benign
from reqsieve.functions.numbers import is_finite, safe_divide
from reqsieve.functions.requests import has_invalid_utf8_body, request_payload
from reqsieve.functions.text import is_long_enough
from reqsieve.functions.times import utc_day
from reqsieve.functions.tokens import tokenize_words
from reqsieve.operators.curation import clean_payloads, filter_labelled
from reqsieve.operators.frames import with_column_evaluated_once
from reqsieve.operators.metrics import MAX_LATENCY_MS, VERSION
from reqsieve.operators.terms import Vocabulary, count_in_vocabulary_occurrences

DECISION_COLUMNS = ["request_id", "scored_at", VERSION, "threat", "confidence", "allow"]
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of a quantile estimate is at most 1 / accuracy.
LATENCY_SKETCH_ACCURACY = 2_000


def deduplicate_requests(rows: DataFrame) -> DataFrame:
    """Deduplicate on ``request_id``, since at-least-once logging produces exact duplicates."""
    return rows.dropDuplicates(["request_id"])


def with_payload(requests: DataFrame) -> DataFrame:
    """Add the detector's input ``payload`` and the ``body_damaged`` flag for invalid UTF-8."""
    return requests.withColumns(
        {"payload": request_payload(), "body_damaged": has_invalid_utf8_body()}
    )


def request_texts(live_requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add the ``with_payload`` columns."""
    return with_payload(deduplicate_requests(live_requests))


def with_decision(live_scores: DataFrame) -> DataFrame:
    """Add the filter's decision for each score. ``threat`` is null if the score is invalid."""
    probability_cols = {
        name: col("probabilities")[label]
        for name, label in zip(PROBABILITY_COLUMNS, LABELS)
    }
    return live_scores.withColumns(probability_cols).withColumns(decision_columns())


def with_status(df: DataFrame) -> DataFrame:
    """Add ``status`` to requests left-joined with their ``DECISION_COLUMNS``. Unscored requests are allowed."""
    status = (
        when(isnull("scored_at"), "unscored")
        .when(isnull("threat"), "error")
        .otherwise("scored")
    )
    return df.withColumn("status", status).fillna({"allow": True})


def join_request_decisions(requests: DataFrame, live_scores: DataFrame) -> DataFrame:
    """Return one row per request, with its ``status`` and the ``DECISION_COLUMNS`` of its score."""
    decisions_df = deduplicate_requests(
        with_decision(live_scores).select(DECISION_COLUMNS)
    )
    return with_status(
        deduplicate_requests(requests).join(decisions_df, "request_id", "left")
    )


def latest_review(column: str) -> Column:
    """Return an aggregate that takes ``column`` from the latest review, breaking ties by highest id."""
    return max_by(column, struct("reviewed_at", "review_id")).alias(column)


def verdicts(request_reviews: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Return each request's latest review, review count and ``disputed`` flag, ignoring invalid labels."""
    return (
        filter_labelled(request_reviews)
        .groupBy("request_id", *extra_group_cols)
        .agg(
            *map(latest_review, ("review_id", "reviewed_at", "label")),
            count("*").alias("n_reviews"),
            (F.min("label") != F.max("label")).alias("disputed"),
        )
    )


def find_confirmed_errors(
    live_requests: DataFrame, live_scores: DataFrame, request_reviews: DataFrame
) -> DataFrame:
    """Return the cleaned payloads of confirmed false positives and false negatives, with the analysts' label."""
    decisions_df = (
        with_decision(live_scores)
        .where(col("threat").isNotNull())
        .select("request_id", "ml_decision")
    )
    misclassified_df = verdicts(request_reviews).join(
        decisions_df.distinct(), "request_id"
    )
    misclassified_df = misclassified_df.where(col("ml_decision") == is_benign()).select(
        "request_id", "label"
    )
    return (
        clean_payloads(
            with_payload(
                deduplicate_requests(live_requests).join(misclassified_df, "request_id")
            )
        )
        .where(is_long_enough("payload"))
        .groupBy("payload", "label")
        .agg(
            count("*").alias("n_requests"),
            F.min("request_id").alias("first_request_id"),
        )
    )


def count_oov_terms_by_day(requests: DataFrame, words: Vocabulary) -> DataFrame:
    """Count occurrences of out-of-vocabulary word terms in the requests per day."""
    tokens = col("tokens")
    n_terms = col("n_terms")
    n_unknown = col("n_unknown")
    # Reduce each request to two counts before deduplicating, so that no text is shuffled.
    counts_df = (
        with_column_evaluated_once(
            requests, "tokens", tokenize_words(request_payload())
        )
        .withColumn("n_terms", greatest(2 * size(tokens) - 1, lit(0)).cast("long"))
        .withColumn(
            "n_unknown", n_terms - count_in_vocabulary_occurrences(tokens, words)
        )
        .select("request_id", utc_day("ts").alias("day"), n_terms, n_unknown)
    )
    return (
        deduplicate_requests(counts_df)
        .groupBy("day")
        .agg(
            count("*").alias("n_requests"),
            F.sum(n_terms).alias("n_terms"),
            F.sum(n_unknown).alias("n_unknown"),
            safe_divide(F.sum(n_unknown), F.sum(n_terms)).alias("unknown_rate"),
            count_if(2 * n_unknown > n_terms).alias("n_mostly_unknown"),
        )
    )


def compute_daily_latency(live_scores: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles per day and version, and flag a p95 above ``MAX_LATENCY_MS``."""
    valid_df = live_scores.where(is_finite(col("latency_ms")))
    sketch = percentile_approx(
        "latency_ms", list(LATENCY_QUANTILES.values()), LATENCY_SKETCH_ACCURACY
    )
    return (
        valid_df.select(
            "request_id", utc_day("scored_at").alias("day"), VERSION, "latency_ms"
        )
        .distinct()
        .groupBy("day", VERSION)
        .agg(
            count("*").alias("n_requests"),
            *[sketch[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES)],
        )
        .withColumn("too_slow", col("p95_ms") > MAX_LATENCY_MS)
    )
