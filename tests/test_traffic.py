import math
from collections import defaultdict
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit

from reqsieve import plans
from reqsieve.operators import upserts
from reqsieve.plans.curation_sql import FIRST_OCCURRENCES
from reqsieve.plans.live_sql import CURRENT_VERDICTS
from reqsieve.plans.streams_sql import DECISION_LOG
from reqsieve.sources.tables import SCHEMAS, read_table
from reqsieve.storage.incremental import KeyedTable
from reqsieve.storage.releases import Releases
from tests.support import plain
from tests.support.hostile import START
from tests.support.tables import assert_rows_equal, collect_tuples


def test_extracts_request_payloads(spark, data):
    def has_invalid_utf8_body(request):
        body = request.body or b""
        return (
            request.method in ("POST", "PUT", "PATCH")
            and body.decode(errors="ignore").encode() != body
        )

    expected = [
        (row.request_id, plain.request_payload(row), has_invalid_utf8_body(row))
        for row in plain.deduplicate_by_request_id(data.live_requests)
    ]
    assert_rows_equal(plans.extract_request_payloads(spark, data.dir), expected)


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, data):
    latencies_by_key = defaultdict(list)
    for score in plain.deduplicate_by_request_id(data.live_scores):
        if score.latency_ms is not None and math.isfinite(score.latency_ms):
            latencies_by_key[score.scored_at.date(), score.model_version].append(
                score.latency_ms
            )
    rows = collect_tuples(plans.approx_latency_percentiles(spark, data.dir))
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in latencies_by_key.items()],
    )
    for day, version, n, *estimates, exceeds_limit in rows:
        sorted_latencies = sorted(latencies_by_key[day, version])
        assert exceeds_limit == (estimates[1] > 50)
        for q, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n) + 1, n)
            assert (
                sorted_latencies[min_rank - 1]
                <= estimate
                <= sorted_latencies[max_rank - 1]
            )


def test_merge_reviews_is_idempotent_and_order_independent(spark, hostile, out_dir):
    reviews_df = read_table(spark, hostile.dir, "request_reviews")
    period = col("review_id").cast("int") % 3
    for period_id in (2, 0, 2, 1, 0):
        batch_df = reviews_df.where(period == period_id)
        verdicts_df = upserts.merge_reviews(
            Releases(spark, out_dir), batch_df, date_from_unix_date(period)
        )
    assert_rows_equal(verdicts_df, hostile.query(CURRENT_VERDICTS))
    assert Releases(spark, out_dir).latest().number == 3


def test_batches_with_same_period_and_size_are_merged_exactly_once(spark, out_dir):
    reviews = {
        1: (10, "benign"),
        2: (11, "xss"),
        3: (10, "sqli"),
        4: (12, "xss"),
        5: (11, "xss"),
    }
    for review_ids in ([3, 4], [1, 2], [5, 3], [1, 2]):
        rows = [
            (n, reviews[n][0], START + timedelta(minutes=n), reviews[n][1])
            for n in review_ids
        ]
        batch_df = spark.createDataFrame(rows, SCHEMAS["request_reviews"])
        verdicts_df = upserts.merge_reviews(
            Releases(spark, out_dir), batch_df, lit(START.date())
        )
    expected = [
        (10, 3, "sqli", 2, True),
        (11, 5, "xss", 2, False),
        (12, 4, "xss", 1, False),
    ]
    assert_rows_equal(verdicts_df.drop("reviewed_at"), expected)


def test_late_rows_for_merged_month_are_counted_exactly_once_after_crash(
    spark, out_dir, monkeypatch
):
    def merge_batch(*rows: tuple[int, str]):
        batch_df = spark.createDataFrame(
            [(*row, "xss", "s", START) for row in rows], SCHEMAS["payloads"]
        )
        return upserts.merge_collections(Releases(spark, out_dir), batch_df).select(
            "row_id", "payload", "copies"
        )

    assert_rows_equal(merge_batch((5, "known"), (6, "known")), [(5, "known", 2)])
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(
            KeyedTable,
            "upsert",
            mock.Mock(side_effect=[None, OSError("simulated crash")]),
        )
        merge_batch((7, "first"), (8, "second"))
    assert_rows_equal(
        merge_batch((1, "known"), (7, "first")),
        [(5, "known", 3), (7, "first", 1), (8, "second", 1)],
    )


def test_late_reviews_are_upserted_by_next_run(
    spark, hostile, folder, out_dir, reports
):
    reviews = hostile.arrow("request_reviews")
    plans.upsert_review_verdicts(
        spark, folder.add(request_reviews=reviews[:400]).dir, out_dir
    )
    folder.add(request_reviews=reviews[400:])
    for _ in range(2):
        assert_rows_equal(
            plans.upsert_review_verdicts(spark, folder.dir, out_dir),
            hostile.query(CURRENT_VERDICTS),
        )
    assert (
        f"ignored={len(reviews) - len(plain.labelled(hostile.request_reviews))}"
        in reports.text
    )


def test_reviewed_errors_are_merged_into_corpus_exactly_once(spark, data, out_dir):
    verdicts = plain.latest_verdicts(data.request_reviews)
    corpus = plain.deduplicate_payloads(data.payloads)
    allowed_by_id = {
        row[0]: row[-1]
        for row in collect_tuples(data.query(DECISION_LOG))
        if row[4] == "scored"
    }
    errors = defaultdict(list)
    for request in plain.deduplicate_by_request_id(data.live_requests):
        verdict = verdicts.get(request.request_id)
        text = plain.clean(plain.request_payload(request))
        if (
            verdict
            and allowed_by_id.get(request.request_id) == (verdict != "benign")
            and len(text) >= 4
        ):
            errors[text, verdict].append(request.request_id)
    expected = [
        (*pair, len(ids), min(ids), "known" if pair in corpus else "inserted")
        for pair, ids in errors.items()
    ]

    for _ in range(2):
        assert_rows_equal(
            plans.merge_reviewed_errors(spark, data.dir, out_dir), expected
        )

    stored = collect_tuples(
        upserts.open_reviewed_corpus(Releases(spark, out_dir)).read()
    )
    assert len({row[0] for row in stored}) == len(stored)
    assert_rows_equal(
        [row for row in stored if row[3] != upserts.REVIEWED_SOURCE],
        data.query(FIRST_OCCURRENCES),
    )
    assert_rows_equal(
        [row[1:3] for row in stored if row[3] == upserts.REVIEWED_SOURCE],
        set(errors) - set(corpus),
    )
