"""Test boundary values using small synthetic tables with hand-computed expected results."""

from datetime import timedelta

from reqsieve import plans
from reqsieve.storage.releases import Releases
from tests.support.hostile import START
from tests.support.tables import assert_rows_equal

AS_SQLI = (0.8, 0.1, 0.1)
AS_XSS = (0.1, 0.8, 0.1)
AS_BENIGN = (0.1, 0.1, 0.8)


def add_payloads(folder, *rows):
    """Add ``(payload, label[, source])`` rows to ``payloads``, with row IDs starting at 0."""
    records = (dict(zip(("payload", "label", "source"), row)) for row in rows)
    return folder.add(
        payloads=[
            row | {"row_id": n, "collected_at": START} for n, row in enumerate(records)
        ]
    )


def add_scores(
    folder, version, split, probabilities, latency_ms=None, first=0, fold=None
):
    """Add class probabilities to ``eval_scores``, with row IDs starting at ``first``."""
    common_fields = {
        "model_version": version,
        "split": split,
        "latency_ms": latency_ms,
        "fold": fold,
    }
    records = (
        dict(zip(("proba_sqli", "proba_xss", "proba_benign"), row))
        for row in probabilities
    )
    return folder.add(
        eval_scores=[
            common_fields | row | {"row_id": n} for n, row in enumerate(records, first)
        ]
    )


def test_false_positives_are_grouped_by_first_matching_rule(spark, folder):
    groups = {
        "O'Neil will SELECT <b>script</b>=1": "apostrophe_sql_word",
        "it's where I live": "apostrophe_sql_word",
        "O'Neil's selection > script": "html_tag_legit",
        "<script> select": "html_tag_legit",
        "the film Script, union=1": "word_script_legit",
        "credit union rate=3": "sql_word_natural",
        "scripts, reunion and drop: n=٣": "param_numeric",
        "page= 2 select_all": "uncategorized",
        None: "uncategorized",
    }
    add_scores(
        add_payloads(folder, *[(text, "benign") for text in groups]),
        "v2",
        "val",
        [AS_SQLI] * len(groups),
    )
    expected = list(enumerate(groups.values()))
    assert_rows_equal(
        plans.false_positive_report(spark, folder.dir).select("row_id", "fp_group"),
        expected,
    )
    assert_rows_equal(
        plans.top_false_positives(spark, folder.dir, 2).select("rank_no", "row_id"),
        [(1, 0), (2, 1)],
    )


def test_decisions_handle_ties_and_threshold_boundaries(spark, folder):
    decisions = {
        (0.5, 0.25, 0.25): ("sqli", 0.5, False, True, False),
        (0.51, 0.0, 0.49): ("sqli", 0.51, True, False, False),
        (0.7, 0.0, 0.9): ("benign", 0.9, False, True, True),
        (0.0, 0.55, 0.55): ("xss", 0.55, True, False, True),
        (0.54, 0.54, 0.54): ("sqli", 0.54, True, False, False),
        (0.0, 0.4, 0.6): ("benign", 0.6, False, True, False),
        (1.0, float("nan"), 0.0): (None, None, False, True, False),
        (1.01, 0.0, 0.0): (None, None, False, True, False),
    }
    add_scores(
        add_payloads(folder, *[("text", "sqli")] * 5, *[("text", "benign")] * 3),
        "v2",
        "val",
        decisions,
    )
    expected = [(n, "v2", *decision) for n, decision in enumerate(decisions.values())]
    assert_rows_equal(plans.threat_decisions(spark, folder.dir), expected)
    expected_policies = [
        ("likeliest", 3, 0, 0, 0.6, 0.0),
        ("asymmetric_old", 3, 0, 1, 0.6, 1.0),
        ("asymmetric_new", 2, 0, 0, 0.4, 0.0),
    ]
    assert_rows_equal(
        plans.compare_block_policies(spark, folder.dir).drop("model_version"),
        expected_policies,
    )
    missed_df = plans.missed_attacks(spark, folder.dir).select(
        "row_id", "reason", "attack_proba"
    )
    assert_rows_equal(
        missed_df, [(0, "low_confidence", 0.5), (2, "called_benign", 0.7)]
    )


def test_percent_thresholds_handle_floating_point_error(spark, folder):
    add_payloads(
        folder,
        *[
            ("text", label)
            for label in "sqli sqli xss benign benign xss benign".split()
        ],
    )
    val_scores = [
        (0.29, 0.0, 0.71),
        (0.57, 0.0, 0.43),
        (0.9, 0.58, 0.0),
        (0.29, 0.57, 0.14),
        (0.0, 0.0, 1.0),
    ]
    add_scores(folder, "v1", "val", val_scores)
    add_scores(folder, "v1", "test", [(0.56, 1.0, 0.0), (0.57, 0.0, 0.43)], first=5)
    expected = [
        ("sqli", 0, 2, 2, 1.0, 1.0),
        ("sqli", 29, 2, 1, 1.0, 0.5),
        ("sqli", 57, 1, 0, 0.5, 0.0),
        ("sqli", 58, 0, 0, 0.0, 0.0),
        ("xss", 0, 1, 2, 1.0, 1.0),
        ("xss", 29, 1, 1, 1.0, 0.5),
        ("xss", 57, 1, 1, 1.0, 0.5),
        ("xss", 58, 1, 0, 1.0, 0.0),
    ]
    sweep_df = plans.threshold_sweep(spark, folder.dir).drop("model_version")
    assert_rows_equal(sweep_df.where("threshold_pct in (0, 29, 57, 58)"), expected)
    assert_rows_equal(
        plans.tune_thresholds(spark, folder.dir),
        [("v1", 57, 101, 2 / 3, 0.0, 0.0, 1.0)],
    )


def test_cv_summary_and_version_comparison_reflect_one_false_positive(spark, folder):
    add_payloads(folder, *[("a", "sqli"), ("b", "xss"), ("c", "benign")] * 2)
    all_correct = [AS_SQLI, AS_XSS, AS_BENIGN]
    one_false_positive = [AS_SQLI, AS_XSS, AS_SQLI]
    add_scores(folder, "v1", "train", all_correct, fold=1)
    add_scores(folder, "v1", "train", one_false_positive, first=3, fold=2)
    add_scores(folder, "v10", "test", all_correct)
    add_scores(folder, "v2", "test", one_false_positive)
    expected_summary = [
        ("v1", "recall_sqli", 2, 1.0, 0.0, None),
        ("v1", "recall_xss", 2, 1.0, 0.0, None),
        ("v1", "recall_benign", 2, 0.5, 0.5, None),
        ("v1", "f1_macro", 2, 0.7778, 0.2222, None),
        ("v1", "fpr", 2, 0.5, 0.5, None),
    ]
    assert_rows_equal(plans.cv_summary(spark, folder.dir), expected_summary)
    expected_changes = [
        ("v2", "accuracy", "v10", 1.0, 2 / 3, -100 / 3),
        ("v2", "recall_sqli", "v10", 1.0, 1.0, 0.0),
        ("v2", "recall_xss", "v10", 1.0, 1.0, 0.0),
        ("v2", "recall_benign", "v10", 1.0, 0.0, -100.0),
        ("v2", "f1_macro", "v10", 1.0, 5 / 9, -400 / 9),
        ("v2", "fpr", "v10", 0.0, 1.0, 100.0),
    ]
    assert_rows_equal(plans.version_comparison(spark, folder.dir), expected_changes)


def test_acceptance_gate_thresholds_are_inclusive(spark, folder):
    add_payloads(
        folder, *[("a", "sqli")] * 20, *[("b", "xss")] * 20, *[("c", "benign")] * 200
    )
    for version, n_errors, latency_ms in (("exact", 1, 50.0), ("beyond", 2, 50.5)):
        attacks = [AS_XSS] * n_errors + [AS_SQLI] * 20 + [AS_XSS] * (20 - n_errors)
        add_scores(
            folder,
            version,
            "test",
            attacks + [AS_SQLI] * n_errors + [AS_BENIGN] * (200 - n_errors),
            latency_ms,
        )
    expected = [
        ("exact", "recall_sqli", 0.95, 0.95, True, True),
        ("exact", "recall_xss", 0.95, 0.95, True, True),
        ("exact", "fpr", 0.005, 0.005, True, True),
        ("exact", "f1_macro", (38 / 41 + 38 / 40 + 398 / 399) / 3, 0.95, True, True),
        ("exact", "latency_p95_ms", 50.0, 50.0, True, True),
        ("beyond", "recall_sqli", 0.9, 0.95, False, False),
        ("beyond", "recall_xss", 0.9, 0.95, False, False),
        ("beyond", "fpr", 0.01, 0.005, False, False),
        ("beyond", "f1_macro", (36 / 42 + 36 / 40 + 396 / 398) / 3, 0.95, False, False),
        ("beyond", "latency_p95_ms", 50.5, 50.0, False, False),
    ]
    assert_rows_equal(plans.acceptance_gate(spark, folder.dir), expected)


def test_class_with_no_support_has_zero_metrics(spark, folder):
    add_payloads(folder, ("a", "sqli"), ("b", "sqli"), ("c", "sqli"), (None, "benign"))
    add_scores(folder, "v2", "test", [AS_SQLI, AS_SQLI, AS_XSS, AS_SQLI])
    add_scores(folder, "v1", "val", [AS_SQLI, AS_BENIGN, AS_BENIGN, AS_BENIGN])
    expected_matrix = [
        ("v2", "sqli", 2, 1, 0, 3),
        ("v2", "xss", 0, 0, 0, 0),
        ("v2", "benign", 1, 0, 0, 1),
    ]
    assert_rows_equal(plans.confusion_matrix(spark, folder.dir), expected_matrix)
    metrics = {
        "sqli": (2 / 3, 3),
        "xss": (0.0, 0),
        "benign": (0.0, 1),
        "macro avg": (2 / 9, 4),
        "weighted avg": (0.5, 4),
    }
    expected_report = [
        ("v2", item, value, value, value, support, 0.5)
        for item, (value, support) in metrics.items()
    ]
    assert_rows_equal(plans.class_report(spark, folder.dir), expected_report)
    changes_df = plans.prediction_changes(spark, folder.dir).select(
        "payload", "outcome"
    )
    assert_rows_equal(
        changes_df, [("b", "fixed"), ("c", "still_wrong"), ("", "broken")]
    )
    assert_rows_equal(
        plans.false_positives_by_source(spark, folder.dir),
        [("v1", "unknown", 1, 0, 0, 0, 0.0, 0.0)],
    )


def test_curation_reports_account_for_dropped_rows(spark, folder, out_dir):
    add_payloads(
        folder,
        ("a+%20bc", "sqli", None),
        (" a bc​", "sqli", "web"),
        ("a bc", "benign", "web"),
        ("%41%42%43", "sqli", "web"),
        ("A bc", "SQLi", "web"),
        (None, "xss", "web"),
    )
    add_scores(folder, "v2", "train", [AS_SQLI] * 5)
    expected_deduplicated = [
        (0, "a bc", "sqli", "unknown", 2),
        (2, "a bc", "benign", "web", 1),
    ]
    assert_rows_equal(plans.dedup_payloads(spark, folder.dir), expected_deduplicated)
    assert_rows_equal(
        plans.label_conflicts(spark, folder.dir), [("a bc", 2, 0, 1, 2, 0)]
    )
    expected_funnel = [
        ("sqli", "unknown", 1, 0, 0, 1),
        ("sqli", "web", 2, 1, 1, 0),
        ("xss", "web", 1, 1, 0, 0),
    ]
    expected_funnel += [("benign", "web", 1, 0, 0, 1), ("SQLi", "web", 1, 0, 0, 1)]
    assert_rows_equal(plans.curation_funnel(spark, folder.dir), expected_funnel)
    expected_distribution = [
        ("sqli", 0, 3, 75.0, True),
        ("xss", 1, 0, 0.0, True),
        ("benign", 2, 1, 25.0, True),
    ]
    assert_rows_equal(
        plans.label_distribution(spark, folder.dir), expected_distribution
    )
    assert_rows_equal(
        plans.class_weights(spark, folder.dir).drop("label"),
        enumerate([2 / 3, 2 / 3, 2.0, 2 / 3]),
    )
    expected_sizes = [
        ("v2", "train", "sqli", 3, 75.0, 3),
        ("v2", "train", "benign", 1, 25.0, 3),
    ]
    assert_rows_equal(plans.split_sizes(spark, folder.dir), expected_sizes)
    plans.validate_payloads(spark, folder.dir, out_dir)
    expected_rejections = [
        {"outcome": "bad_label", "count": 1},
        {"outcome": "null_payload", "count": 1},
    ]
    assert Releases(spark, out_dir).latest().report["summary"] == expected_rejections


def test_source_distribution_matches_exactly_and_groups_null_as_unknown(spark, folder):
    unknown_rows = [
        ("a", "sqli", None),
        ("a", "xss", "unknown"),
        (None, None, "unknown"),
        ("A", "SQLi", None),
    ]
    add_payloads(
        folder,
        *unknown_rows,
        ("", "benign", ""),
        ("b", "benign", "Web"),
        *[(None, "xss ", "web")] * 2,
    )
    expected = [
        ("unknown", 4, 1, 1, 0, 2, 2, 50.0),
        ("", 1, 0, 0, 1, 0, 1, 12.5),
        ("Web", 1, 0, 0, 1, 0, 1, 12.5),
        ("web", 2, 0, 0, 0, 2, 0, 25.0),
    ]
    assert_rows_equal(plans.source_distribution(spark, folder.dir), expected)


def test_delivery_check_matches_manifest_on_file_id_and_kind(spark, folder):
    manifest = [
        ("csv", "sqli"),
        ("csv", None),
        ("http_log", "xss"),
        ("wordlist", "XSS"),
        ("http_log", "benign"),
    ]
    folder.add(
        source_files=[
            {"file_id": n, "file_name": f"file{n}", "kind": kind, "label": label}
            for n, (kind, label) in enumerate(manifest)
        ],
        csv_files=[
            {"file_id": n, "content": data}
            for n, data in {0: b"", 1: None, 8: None, 9: "é".encode()}.items()
        ],
        http_log_lines=[
            {"file_id": 4, "line_no": n, "line": line}
            for n, line in enumerate(["GET / HTTP/1.1", ""])
        ],
        wordlist_lines=[
            {"file_id": file_id, "line_no": 7, "line": "entry"} for file_id in (2, 3)
        ],
    )
    expected = [
        ("csv", 0, "file0", "sqli", "ok", 0),
        ("csv", 1, "file1", None, "missing", None),
        ("csv", 9, None, None, "unlisted", 2),
        ("http_log", 2, "file2", "xss", "missing", None),
        ("http_log", 4, "file4", "benign", "ok", 2),
        ("wordlist", 2, None, None, "unlisted", 1),
        ("wordlist", 3, "file3", "XSS", "bad_label", 1),
    ]
    assert_rows_equal(plans.check_source_delivery(spark, folder.dir), expected)


def test_false_positive_advice_counts_duplicates_and_allows_missing_advice(
    spark, folder
):
    add_payloads(
        folder,
        *[(text, "benign") for text in ("n=1", "n=1", "n=2", "<b>", "fine")],
        ("n=3", "sqli"),
    )
    add_scores(
        folder,
        "v1",
        "val",
        [AS_SQLI, AS_XSS, (0.5, 0.0, 0.5), AS_XSS, AS_BENIGN, AS_SQLI],
    )
    add_scores(folder, "v2", "val", [AS_BENIGN, (1.5, 0.0, 0.0), AS_BENIGN, AS_XSS])
    add_scores(folder, "v3", "test", [AS_SQLI])
    folder.add(fp_advice=[{"fp_group": "param_numeric", "advice": "Add numbers"}])
    expected = [
        ("v1", "param_numeric", 3, 75.0, "Add numbers"),
        ("v1", "html_tag_legit", 1, 25.0, None),
        ("v2", "html_tag_legit", 1, 100.0, None),
    ]
    assert_rows_equal(plans.false_positive_advice(spark, folder.dir), expected)


def test_drafts_benign_templates_from_false_positives(spark, folder, out_dir):
    texts = [
        "id=7&q=a-b",
        "id=007&q=a-é",
        "id=12%26q=a-b",
        "id=12&q=a-b",
        "n=1",
        "a.b c",
        "a.1 d",
        "((((",
        "w=w 100%",
    ]
    add_scores(
        add_payloads(folder, *[(text, "benign") for text in texts]),
        "v1",
        "val",
        [AS_XSS] * len(texts),
    )
    expected = [
        ("param_numeric", "id=w&q=w-w", "id={int:7:12}&q=a-{word}", 3, 0),
        ("uncategorized", "w.w w", "a.{word} {word}", 2, 5),
        ("uncategorized", "((((", "((((", 1, 7),
        ("uncategorized", "w=w w%", "w=w 100%", 1, 8),
    ]
    assert_rows_equal(
        plans.draft_benign_templates(spark, folder.dir, out_dir), expected
    )
    templates_df = Releases(spark, out_dir).latest().read("payload_templates.parquet")
    assert_rows_equal(
        templates_df,
        [
            (row_id, "benign", group, pattern)
            for group, _, pattern, _, row_id in expected
        ],
    )


def test_hourly_window_includes_last_microsecond_and_excludes_next_hour(spark, folder):
    hour = START.replace(minute=0, second=0, microsecond=0)
    xss_probabilities = {"sqli": 0.0, "xss": 0.6, "benign": 0.4}
    next_hour = hour + timedelta(hours=1)
    scores = [(1, hour, xss_probabilities)] * 2 + [
        (2, next_hour - timedelta.resolution, None),
        (3, next_hour, None),
    ]
    records = (
        dict(zip(("request_id", "scored_at", "probabilities"), row), model_version="v")
        for row in scores
    )
    rates_df = plans.stream_block_rate(spark, folder.add(live_scores=list(records)).dir)
    assert_rows_equal(
        rates_df, [(hour, "v", 2, 1, 0, 1, 0.5), (next_hour, "v", 1, 1, 0, 0, 0.0)]
    )
