"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output accept an ``out_dir``; if it is omitted, they write to a new directory under
``spark.checkpoint.dir``.
"""

from reqsieve.plans.augmentation import (
    generate_benign_traffic,
    generate_xss_by_category,
    sample_attacks,
    sqli_variants,
    top_up_benign,
    variant_families,
    wrap_request_context,
    xss_variants,
)
from reqsieve.plans.collection import (
    audit_csv_files,
    cap_wordlist_sample,
    check_source_delivery,
    collect_corpus,
    land_raw_files,
    parse_http_logs,
    read_csv_sources,
    read_wordlists,
    reload_interim_csv,
    validate_payloads,
)
from reqsieve.plans.curation import (
    approx_distinct_payloads,
    clean_payloads,
    curate_corpus,
    curation_funnel,
    decode_until_stable,
    dedup_payloads,
    label_conflicts,
    label_distribution,
    merge_new_collections,
    source_distribution,
)
from reqsieve.plans.evaluation import (
    acceptance_gate,
    class_report,
    compare_block_policies,
    confusion_matrix,
    cv_summary,
    metrics_document,
    threat_decisions,
    threshold_sweep,
    tune_thresholds,
    version_comparison,
)
from reqsieve.plans.features import (
    approx_char_vocabulary,
    attack_token_sequences,
    build_feature_matrix,
    char_ngram_counts,
    char_tfidf,
    char_vocabulary,
    class_marker_terms,
    feature_profile_by_label,
    keyword_hit_rates,
    manual_features,
    matrix_stats,
    scale_manual_features,
    vectorize_requests,
    word_ngram_counts,
    word_tfidf,
    word_vocabulary,
)
from reqsieve.plans.live import (
    approx_latency_percentiles,
    extract_request_payloads,
    merge_reviewed_errors,
    probe_foreign_text,
    queue_suspected_misses,
    retrain_with_reviews,
    score_request_batch,
    upsert_review_verdicts,
    vocabulary_drift,
)
from reqsieve.plans.mistakes import (
    draft_benign_templates,
    false_positive_advice,
    false_positive_cues,
    false_positive_report,
    false_positives_by_source,
    missed_attacks,
    prediction_changes,
    top_false_positives,
)
from reqsieve.plans.splits import (
    class_weights,
    export_dataset,
    oversample_training,
    split_by_family,
    split_grouped,
    split_history,
    split_leakage_audit,
    split_sizes,
    split_stratified,
    stratified_folds,
)
from reqsieve.plans.streams import (
    stream_attack_bursts,
    stream_block_rate,
    stream_collect_files,
    stream_curate_upsert,
    stream_decision_log,
    stream_filter_requests,
    stream_fpr_monitor,
)
from reqsieve.plans.training import (
    analyse_false_positives,
    boosted_ensemble,
    compare_balancing,
    cross_validate_forest,
    enrich_until_gate_passes,
    forest_feature_importance,
    forest_size_tradeoff,
    full_forest_label_audit,
    interpolate_minority_rows,
    run_all_stages,
    train_and_validate,
    variant_robustness,
)

__all__ = [
    "acceptance_gate",
    "analyse_false_positives",
    "approx_char_vocabulary",
    "approx_distinct_payloads",
    "approx_latency_percentiles",
    "attack_token_sequences",
    "audit_csv_files",
    "boosted_ensemble",
    "build_feature_matrix",
    "cap_wordlist_sample",
    "char_ngram_counts",
    "char_tfidf",
    "char_vocabulary",
    "check_source_delivery",
    "class_marker_terms",
    "class_report",
    "class_weights",
    "clean_payloads",
    "collect_corpus",
    "compare_balancing",
    "compare_block_policies",
    "confusion_matrix",
    "cross_validate_forest",
    "curate_corpus",
    "curation_funnel",
    "cv_summary",
    "decode_until_stable",
    "dedup_payloads",
    "draft_benign_templates",
    "enrich_until_gate_passes",
    "export_dataset",
    "extract_request_payloads",
    "false_positive_advice",
    "false_positive_cues",
    "false_positive_report",
    "false_positives_by_source",
    "feature_profile_by_label",
    "forest_feature_importance",
    "forest_size_tradeoff",
    "full_forest_label_audit",
    "generate_benign_traffic",
    "generate_xss_by_category",
    "interpolate_minority_rows",
    "keyword_hit_rates",
    "label_conflicts",
    "label_distribution",
    "land_raw_files",
    "manual_features",
    "matrix_stats",
    "merge_new_collections",
    "merge_reviewed_errors",
    "metrics_document",
    "missed_attacks",
    "oversample_training",
    "parse_http_logs",
    "prediction_changes",
    "probe_foreign_text",
    "queue_suspected_misses",
    "read_csv_sources",
    "read_wordlists",
    "reload_interim_csv",
    "retrain_with_reviews",
    "run_all_stages",
    "sample_attacks",
    "scale_manual_features",
    "score_request_batch",
    "source_distribution",
    "split_by_family",
    "split_grouped",
    "split_history",
    "split_leakage_audit",
    "split_sizes",
    "split_stratified",
    "sqli_variants",
    "stratified_folds",
    "stream_attack_bursts",
    "stream_block_rate",
    "stream_collect_files",
    "stream_curate_upsert",
    "stream_decision_log",
    "stream_filter_requests",
    "stream_fpr_monitor",
    "threat_decisions",
    "threshold_sweep",
    "top_false_positives",
    "top_up_benign",
    "train_and_validate",
    "tune_thresholds",
    "upsert_review_verdicts",
    "validate_payloads",
    "variant_families",
    "variant_robustness",
    "vectorize_requests",
    "version_comparison",
    "vocabulary_drift",
    "word_ngram_counts",
    "word_tfidf",
    "word_vocabulary",
    "wrap_request_context",
    "xss_variants",
]
