"""Test that streaming jobs match batch results regardless of micro-batch boundaries and failure points."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from reqsieve import plans
from reqsieve.plans import streams_sql
from reqsieve.storage import files
from reqsieve.storage.workspace import materialize
from reqsieve.streaming.runner import TriggerSettings, StreamJob
from tests.support.hostile import START
from tests.support.tables import assert_rows_equal, collect_tuples

STREAMS = {
    plans.stream_curate_upsert: ("payloads", streams_sql.CURATED_PAIRS),
    plans.stream_decision_log: ("live_requests", streams_sql.DECISION_LOG),
    plans.stream_block_rate: ("live_scores", streams_sql.HOURLY_BLOCK_RATE),
    plans.stream_fpr_monitor: ("request_reviews", streams_sql.DAILY_FALSE_ALARMS),
    plans.stream_attack_bursts: ("live_requests", streams_sql.ATTACK_BURSTS),
}


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_across_micro_batches_and_crashes(
    spark, hostile, folder, out_dir, monkeypatch, job
):
    source_table, sql = STREAMS[job]
    rows = hostile.arrow(source_table)
    trigger = TriggerSettings(files_per_batch=1)
    write_text = files.write_text
    if source_table != "live_scores":
        folder.add(live_scores=hostile.arrow("live_scores"))

    def crash_before_publishing(*_):
        raise OSError("simulated crash")

    def crash_after_publishing(*args):
        write_text(*args)
        crash_before_publishing()

    job(spark, folder.add(**{source_table: rows[:150]}).dir, out_dir, trigger)
    folder.add(**{source_table: rows[150:300]})
    for crash in (crash_before_publishing, crash_after_publishing):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simulated crash"
        ):
            patch.setattr(files, "write_text", crash)
            job(spark, folder.dir, out_dir, trigger)
    folder.add(**{source_table: rows[:0]}).add(**{source_table: rows[300:]})

    assert_rows_equal(job(spark, folder.dir, out_dir, trigger), hostile.query(sql))
    assert_rows_equal(job(spark, folder.dir, out_dir, trigger), hostile.query(sql))


@pytest.mark.parametrize(
    "job",
    [plans.stream_decision_log, plans.stream_fpr_monitor, plans.stream_attack_bursts],
)
def test_late_scores_join_earlier_requests_and_reviews(
    spark, hostile, folder, out_dir, job
):
    (source_table, sql), scores = STREAMS[job], hostile.arrow("live_scores")
    job(
        spark,
        folder.add(
            live_scores=scores[:100], **{source_table: hostile.arrow(source_table)}
        ).dir,
        out_dir,
    )
    assert_rows_equal(
        job(spark, folder.add(live_scores=scores[50:]).dir, out_dir), hostile.query(sql)
    )


def test_request_is_evicted_from_state_once_matched_to_score(spark, folder, out_dir):
    def run_batch(request_ids, score_ids):
        folder.add(live_requests=[{"request_id": n, "ts": START} for n in request_ids])
        folder.add(
            live_scores=[{"request_id": n, "scored_at": START} for n in score_ids]
        )
        log_df = plans.stream_decision_log(spark, folder.dir, out_dir).select(
            "request_id", "status"
        )
        states = (
            spark.read.format("statestore")
            .load(f"{out_dir}/checkpoint")
            .select("value.groupState.*")
            .collect()
        )
        pending_ids = [
            {n for state in states for n in state[side]}
            for side in ("requests", "scores")
        ]
        return sorted(collect_tuples(log_df)), *pending_ids

    low_id = -(1 << 62)
    assert run_batch([1, 2, 2, low_id], [1, 3]) == (
        [(low_id, "unscored"), (1, "error"), (2, "unscored")],
        {2, low_id},
        {3},
    )
    # Duplicates of request 1 and its score are redelivered and must not be buffered in state.
    assert run_batch([1, 3], [2, low_id]) == (
        [(n, "error") for n in (low_id, 1, 2, 3)],
        set(),
        set(),
    )
    assert run_batch([], [1]) == (
        [(n, "error") for n in (low_id, 1, 2, 3)],
        set(),
        set(),
    )


def test_state_buffers_only_latest_review_until_score_arrives(spark, folder, out_dir):
    sqli_score = {
        "scored_at": START,
        "model_version": "v",
        "probabilities": {"sqli": 1.0, "xss": 0.0, "benign": 0.0},
    }

    def make_review(review_id, request_id, label, microseconds=0):
        reviewed_at = START + timedelta(microseconds=microseconds)
        return {
            "review_id": review_id,
            "request_id": request_id,
            "label": label,
            "reviewed_at": reviewed_at,
        }

    def run_batch(reviews, score_ids):
        folder.add(
            request_reviews=reviews,
            live_scores=[sqli_score | {"request_id": n} for n in score_ids],
        )
        counts_df = plans.stream_fpr_monitor(spark, folder.dir, out_dir).select(
            "n_false", "n_attacks"
        )
        states = (
            spark.read.format("statestore")
            .load(f"{out_dir}/checkpoint")
            .select("value.groupState.*")
            .collect()
        )
        return collect_tuples(counts_df), {
            n: review.review_id
            for state in states
            for n, review in state.waiting.items()
        }

    # IDs this large would lose precision and collide if they were ever cast to float.
    large_id = (1 << 62) + 1
    first_batch = [
        make_review(1, 1, "benign"),
        make_review(2, 2, "sqli", 1),
        make_review(large_id, large_id, "xss"),
        make_review(large_id + 1, large_id, "benign"),
    ]
    assert run_batch(first_batch, [1]) == ([(1, 0)], {2: 2, large_id: large_id + 1})
    assert run_batch(
        [make_review(3, 2, "benign"), make_review(4, 2, "unsure", 2)], [1]
    ) == ([(1, 0)], {2: 2, large_id: large_id + 1})
    assert run_batch([], [2, large_id, large_id]) == ([(2, 1)], {})
    assert run_batch([make_review(5, 1, "xss", 1)], [2]) == ([(1, 2)], {})


def test_scratch_tables_are_deleted_after_their_micro_batch(spark, hostile, out_dir):
    existing_df = materialize(spark.range(3))
    batch_files = []
    job = StreamJob(spark, hostile.dir, out_dir)
    job.follow(
        job.stream("fp_advice"),
        lambda _, batch_df: batch_files.extend(materialize(batch_df).inputFiles()),
    )
    assert (
        batch_files
        and not any(files.exists(spark, path) for path in batch_files)
        and existing_df.count() == 3
    )


def test_late_requests_extend_and_merge_bursts(spark, folder, out_dir):
    def to_ts(minute):
        return START + timedelta(minutes=minute)

    def run_batch(*minutes):
        folder.add(
            live_requests=[
                {"request_id": minute, "client_id": 1, "ts": to_ts(minute)}
                for minute in minutes
            ]
        )
        return plans.stream_attack_bursts(spark, folder.dir, out_dir).select(
            "first_ts", "last_ts", "n_sqli"
        )

    sqli_score = {
        "scored_at": START,
        "model_version": "v",
        "probabilities": {"sqli": 1.0, "xss": 0.0, "benign": 0.0},
    }
    folder.add(
        live_scores=[sqli_score | {"request_id": minute} for minute in range(200)]
    )
    assert_rows_equal(
        run_batch(40, 100, 131),
        [
            (to_ts(40), to_ts(40), 1),
            (to_ts(100), to_ts(100), 1),
            (to_ts(131), to_ts(131), 1),
        ],
    )
    assert_rows_equal(
        run_batch(70, 100), [(to_ts(40), to_ts(100), 3), (to_ts(131), to_ts(131), 1)]
    )
    assert_rows_equal(
        run_batch(10, 41), [(to_ts(10), to_ts(100), 5), (to_ts(131), to_ts(131), 1)]
    )
