from datetime import timedelta

import pytest

from reqsieve import plans
from reqsieve.operators.suspects import find_allowed_near_blocked
from reqsieve.operators.traffic import join_request_decisions
from reqsieve.plans.live_sql import ALLOWED_NEAR_BLOCKS
from reqsieve.sources.tables import read_tables
from reqsieve.storage.releases import Releases
from tests.support.hostile import START
from tests.support.plain import LABELS
from tests.support.tables import assert_rows_equal

HALF_HOUR = timedelta(minutes=30)
TICK = timedelta(microseconds=1)


def test_suspected_misses_window_boundaries_ties_and_review_queue(
    spark, folder, out_dir
):
    # Synthetic traffic: request ID -> (client ID, offset from the first blocked request, predicted label).
    traffic = {
        1: (7, -HALF_HOUR - TICK, "benign"),
        2: (7, -HALF_HOUR, None),
        9: (7, 0 * TICK, "sqli"),
        3: (7, 0 * TICK, "benign"),
        4: (7, HALF_HOUR, "benign"),
        8: (7, 2 * HALF_HOUR, "xss"),
        5: (7, 3 * HALF_HOUR + TICK, "benign"),
        6: (8, 0 * TICK, "benign"),
        10: (None, 0 * TICK, "benign"),
        11: (None, 0 * TICK, "sqli"),
    }
    first_blocked_ts = START + timedelta(seconds=17, microseconds=3)
    requests = [
        {
            "request_id": n,
            "client_id": client_id,
            "ts": first_blocked_ts + offset,
            "query": f"q={n}",
        }
        for n, (client_id, offset, _) in traffic.items()
    ]
    one_hot = {
        threat: {label: float(label == threat) for label in LABELS} for threat in LABELS
    }
    scores = [
        {"request_id": n, "scored_at": START, "probabilities": one_hot[t]}
        for n, (*_, t) in traffic.items()
        if t
    ]
    reviews = [
        {"review_id": n, "request_id": n, "reviewed_at": START, "label": "xss"}
        for n in (3, 5, 6, 9)
    ]
    folder.add(
        live_requests=requests * 2, live_scores=scores * 2, request_reviews=reviews
    )

    suspects_df = plans.queue_suspected_misses(spark, folder.dir, out_dir).drop(
        "client_id", "ts"
    )
    expected = [
        (2, "unscored", 3, 1, 1 / 3, 9, "sqli", None),
        (3, "scored", 3, 1, 1 / 3, 9, "sqli", "xss"),
        (4, "scored", 3, 2, 2 / 3, 8, "xss", None),
    ]
    assert_rows_equal(suspects_df, expected)
    release = Releases(spark, out_dir).latest()
    assert_rows_equal(
        release.read("queue").select("request_id", "payload"), [(2, "q=2"), (4, "q=4")]
    )
    assert (
        release.report["known_misses_listed"],
        release.report["known_misses_not_listed"],
    ) == (1, 2)


@pytest.mark.parametrize("slots_per_reach", [1, 4, 1_800])
def test_result_is_independent_of_time_bucket_size(spark, hostile, slots_per_reach):
    decisions_df = join_request_decisions(
        *read_tables(spark, hostile.dir, "live_requests", "live_scores")
    )
    expected = hostile.query(ALLOWED_NEAR_BLOCKS).drop_columns("verdict")
    assert_rows_equal(
        find_allowed_near_blocked(decisions_df, slots_per_reach=slots_per_reach).select(
            expected.column_names
        ),
        expected,
    )
