"""Check that each job with a SQL equivalent returns the same rows as its reference query."""

import pytest

from reqsieve import plans
from reqsieve.plans import (
    collection_sql,
    curation_sql,
    evaluation_sql,
    live_sql,
    mistakes_sql,
    splits_sql,
    streams_sql,
)
from tests.support.tables import assert_rows_equal

SQL_EQUIVALENTS = {
    plans.check_source_delivery: collection_sql.DELIVERY_STATUS,
    plans.read_wordlists: collection_sql.WORDLIST_ENTRIES,
    plans.validate_payloads: collection_sql.VALIDATION_OUTCOMES,
    plans.clean_payloads: curation_sql.CLEANED_TEXTS,
    plans.dedup_payloads: curation_sql.FIRST_OCCURRENCES,
    plans.curation_funnel: curation_sql.CURATION_FUNNEL,
    plans.label_conflicts: curation_sql.CONFLICTING_LABELS,
    plans.label_distribution: curation_sql.LABEL_BALANCE,
    plans.source_distribution: curation_sql.SOURCE_PROFILE,
    plans.merge_new_collections: curation_sql.MONTHLY_RELEASES,
    plans.class_weights: splits_sql.BALANCED_WEIGHTS,
    plans.split_sizes: splits_sql.SPLIT_SIZES,
    plans.split_history: splits_sql.SPLIT_HISTORY,
    plans.threat_decisions: evaluation_sql.BLOCK_DECISIONS,
    plans.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    plans.class_report: evaluation_sql.CLASS_REPORT,
    plans.cv_summary: evaluation_sql.FOLD_SUMMARY,
    plans.acceptance_gate: evaluation_sql.RELEASE_VERDICTS,
    plans.version_comparison: evaluation_sql.VERSION_DELTAS,
    plans.compare_block_policies: evaluation_sql.POLICY_OUTCOMES,
    plans.threshold_sweep: evaluation_sql.THRESHOLD_CURVES,
    plans.tune_thresholds: evaluation_sql.BEST_THRESHOLD_PAIRS,
    plans.false_positive_report: mistakes_sql.FALSE_POSITIVES,
    plans.top_false_positives: mistakes_sql.MOST_CERTAIN_FALSE_POSITIVES,
    plans.false_positive_advice: mistakes_sql.ADVICE_BY_CAUSE,
    plans.false_positives_by_source: mistakes_sql.RATES_BY_SOURCE,
    plans.missed_attacks: mistakes_sql.UNBLOCKED_ATTACKS,
    plans.prediction_changes: mistakes_sql.CHANGED_PREDICTIONS,
    plans.upsert_review_verdicts: live_sql.CURRENT_VERDICTS,
    plans.queue_suspected_misses: live_sql.ALLOWED_NEAR_BLOCKS,
    plans.stream_curate_upsert: streams_sql.CURATED_PAIRS,
    plans.stream_decision_log: streams_sql.DECISION_LOG,
    plans.stream_block_rate: streams_sql.HOURLY_BLOCK_RATE,
    plans.stream_fpr_monitor: streams_sql.DAILY_FALSE_ALARMS,
    plans.stream_attack_bursts: streams_sql.ATTACK_BURSTS,
}


@pytest.mark.parametrize("job", SQL_EQUIVALENTS)
def test_job_matches_reference_sql(spark, data, job):
    expected = data.query(SQL_EQUIVALENTS[job])
    assert len(expected) > 0
    assert_rows_equal(job(spark, data.dir), expected)
