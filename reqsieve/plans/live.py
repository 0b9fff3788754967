"""Score and monitor live traffic, and retrain the detector on analyst verdicts."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    unix_date,
)

from reqsieve.functions.causes import classify_false_positive
from reqsieve.functions.decisions import BLOCK_THRESHOLD
from reqsieve.functions.labels import LABELS, has_valid_label, is_attack
from reqsieve.functions.times import utc_day
from reqsieve.model.detector import Detector
from reqsieve.model.experiments import report_quality
from reqsieve.model.forest import ForestSettings
from reqsieve.operators import traffic, upserts
from reqsieve.operators.curation import clean_payloads, filter_labelled
from reqsieve.operators.frames import record, spread
from reqsieve.operators.numbering import with_row_id
from reqsieve.operators.suspects import find_allowed_near_blocked
from reqsieve.operators.terms import WORD_RULE, fit_vocabulary
from reqsieve.plans.curation import dedup_payloads
from reqsieve.plans.training import load_or_train_model
from reqsieve.reports import publish_summary
from reqsieve.sources.tables import read_table, read_tables
from reqsieve.storage.releases import Releases
from reqsieve.storage.workspace import materialize

RETRAINING_CUT_OFF = datetime(2025, 3, 22, tzinfo=timezone.utc)


def extract_request_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the detector's input payload from each logged request."""
    requests = traffic.with_payload(read_table(spark, data_dir, "live_requests"))
    return requests.select("request_id", "payload", "body_damaged").distinct()


def score_request_batch(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    threshold: float = BLOCK_THRESHOLD,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score logged requests with a saved detector and return the threat class, confidence and block decision."""
    detector = Detector.load(load_or_train_model(spark, data_dir, model_dir, forest))
    decisions = detector.decide(
        spread(extract_request_payloads(spark, data_dir)), threshold
    )
    probabilities = record({label: col(f"proba_{label}") for label in LABELS}).alias(
        "probabilities"
    )
    return decisions.select(
        "request_id",
        "payload",
        "threat",
        "confidence",
        "allow",
        probabilities,
        "ml_decision",
    )


def probe_foreign_text(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
    out_dir: str | None = None,
) -> DataFrame:
    """Score benign out-of-distribution documents and web pages to discover new false positives."""
    documents, pages = read_tables(spark, data_dir, "documents", "pages")
    texts = documents.selectExpr(
        "'documents' AS origin", "doc_id AS text_id", "text AS payload"
    ).unionByName(
        pages.selectExpr("'pages' AS origin", "page_id AS text_id", "html AS payload")
    )
    decisions = Detector.load(
        load_or_train_model(spark, data_dir, model_dir, forest)
    ).decide(spread(texts))
    fp_group = classify_false_positive(col("cleaned")).alias("fp_group")
    blocked = col("ml_decision").alias("blocked")
    results = materialize(
        decisions.select("origin", "text_id", fp_group, "threat", "confidence", blocked)
    )
    aggregates = count("*").alias("n_texts"), avg(col("blocked").cast("int")).alias(
        "blocked_share"
    )
    group_summary = results.groupBy("origin", "fp_group").agg(*aggregates)
    publish_summary(
        Releases.of_job(spark, "probe_foreign_text", out_dir),
        "blocked foreign texts",
        group_summary,
    )
    return results


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-vocabulary words in live traffic per day; an increase signals a need to retrain."""
    documents = filter_labelled(read_table(spark, data_dir, "payloads"))
    vocabulary = fit_vocabulary(spread(documents), WORD_RULE, documents.count())
    return traffic.count_oov_terms_by_day(
        spread(read_table(spark, data_dir, "live_requests")), vocabulary
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily scoring latency percentiles per deployed version and flag days that are too slow."""
    return traffic.compute_daily_latency(read_table(spark, data_dir, "live_scores"))


def upsert_review_verdicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days_per_delivery: int = 14,
) -> DataFrame:
    """Upsert analyst reviews into the verdicts table in batches of ``days_per_delivery`` days."""
    reviews = read_table(spark, data_dir, "request_reviews")
    releases = Releases.of_job(spark, "upsert_review_verdicts", out_dir)
    ignored_summary = reviews.agg(count_if(~has_valid_label()).alias("ignored"))
    publish_summary(
        releases.nested("ignored"), "reviews without a valid label", ignored_summary
    )
    review_date = utc_day("reviewed_at")
    period_start = review_date - pmod(unix_date(review_date), lit(days_per_delivery))
    return upserts.merge_reviews(releases, reviews, period_start)


def queue_suspected_misses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return requests allowed within 30 minutes of a block for the same client, and queue unreviewed ones for review.

    The report counts how many of the analyst-confirmed false negatives appear in the result.
    """
    requests, scores, reviews = read_tables(
        spark, data_dir, "live_requests", "live_scores", "request_reviews"
    )
    verdicts = traffic.verdicts(reviews).select(
        "request_id", col("label").alias("verdict")
    )
    decisions = traffic.join_request_decisions(
        requests.select("request_id", "client_id", "ts"), scores
    )
    decisions = decisions.select(
        "request_id", "client_id", "ts", "status", "threat", "allow"
    )
    decisions = materialize(decisions.join(verdicts, "request_id", "left"))
    candidates = find_allowed_near_blocked(decisions)
    with Releases.of_job(spark, "queue_suspected_misses", out_dir).publish() as release:
        suspects = release.write_counted(
            "suspects",
            candidates.select(
                *candidates.drop("threat", "allow", "verdict").columns, "verdict"
            ),
            known_misses_listed=count_if(is_attack("verdict")),
        )
        unreviewed = suspects.where(isnull("verdict")).drop("verdict")
        queue = traffic.request_texts(
            unreviewed.join(requests.drop("client_id", "ts"), "request_id")
        )
        release.write_counted(
            "queue", queue.select(*unreviewed.columns, "payload"), queued=count("*")
        )
        n_known_misses = decisions.where(col("allow") & is_attack("verdict")).count()
        release.report["known_misses_not_listed"] = (
            n_known_misses - release.report["known_misses_listed"]
        )
    return suspects


def merge_reviewed_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge payloads that analysts confirmed as misclassified into a stored copy of the corpus."""
    releases = Releases.of_job(spark, "merge_reviewed_errors", out_dir)
    corpus = upserts.open_reviewed_corpus(releases)
    if releases.latest() is None:
        corpus.append(dedup_payloads(spark, data_dir))
    errors = traffic.find_confirmed_errors(
        *read_tables(spark, data_dir, "live_requests", "live_scores", "request_reviews")
    )
    return upserts.merge_errors(corpus, errors)


def retrain_with_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: datetime = RETRAINING_CUT_OFF,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Publish a detector trained on the corpus plus verdicts before ``cut_off``, and evaluate it on later requests."""
    live_requests, reviews = read_tables(
        spark, data_dir, "live_requests", "request_reviews"
    )

    def build_labelled_payloads(
        requests: DataFrame, known_reviews: DataFrame
    ) -> DataFrame:
        # Join first so that requests without a verdict are dropped before the deduplication sort.
        payloads = traffic.request_texts(
            requests.join(traffic.verdicts(known_reviews), "request_id")
        )
        return clean_payloads(payloads).select("request_id", "payload", "label")

    is_before_cut_off = col("ts") < cut_off
    reviewed = build_labelled_payloads(
        live_requests.where(is_before_cut_off),
        reviews.where(col("reviewed_at") < cut_off),
    )
    corpus = dedup_payloads(spark, data_dir).select(
        col("row_id").alias("corpus_id"), "payload", "label"
    )
    train_df = with_row_id(
        corpus.unionByName(reviewed, allowMissingColumns=True),
        ["request_id", "corpus_id"],
    )
    with Releases.of_job(spark, "retrain_with_reviews", out_dir).publish() as release:
        detector = Detector.fit(train_df, forest)
        detector.save(release)
        holdout_scores = detector.predict(
            build_labelled_payloads(live_requests.where(~is_before_cut_off), reviews)
        )
        predictions = release.write(
            "later_requests", holdout_scores.select("request_id", "label", "predicted")
        )
        release.report["quality"] = report_quality(
            "quality on later traffic", predictions
        )
    return predictions
