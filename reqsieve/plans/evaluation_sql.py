"""DuckDB SQL equivalents of the evaluation jobs, computed by brute force over the scored rows."""

from reqsieve.plans.shared_sql import (
    SHOULD_BLOCK,
    CONFIDENCE,
    PREDICTED_LABEL,
    SCORED_CTE,
    HAS_VALID_SCORE,
    proportion_sql,
)

# Metrics per model version for the test set (fold is null) and for each training fold.
METRICS_CTE = f"""{SCORED_CTE}, classes AS (
    SELECT model_version, split, CASE split WHEN 'train' THEN fold END AS fold, item,
           {proportion_sql("label = item", "predicted = item")} AS "precision",
           {proportion_sql("predicted = item", "label = item")} AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (label = item) AS support, {proportion_sql("label = predicted")} AS accuracy,
           {proportion_sql("predicted <> 'benign'", "label = 'benign'")} AS fpr
    FROM (SELECT *, unnest(['sqli', 'xss', 'benign']) AS item FROM scored)
    WHERE split = 'test' OR split = 'train' AND fold IS NOT NULL GROUP BY 1, 2, 3, 4
), measured AS (
    SELECT model_version, split, fold, 'recall_' || item AS metric, recall AS value FROM classes
    UNION ALL SELECT model_version, split, fold, 'f1_macro', avg(f1) FROM classes GROUP BY ALL
    UNION ALL SELECT DISTINCT model_version, split, fold, 'fpr', fpr FROM classes
    UNION ALL SELECT DISTINCT model_version, split, fold, 'accuracy', accuracy FROM classes
)"""

BLOCK_DECISIONS = f"""
SELECT row_id, model_version, CASE WHEN {HAS_VALID_SCORE} THEN {PREDICTED_LABEL} END AS threat,
       CASE WHEN {HAS_VALID_SCORE} THEN {CONFIDENCE} END AS confidence, {HAS_VALID_SCORE} AND {SHOULD_BLOCK} AS ml_decision,
       NOT ml_decision AS allow, {HAS_VALID_SCORE} AND (proba_sqli >= 0.70 OR proba_xss >= 0.55) AS block_asymmetric
FROM eval_scores
"""

CONFUSION_MATRIX = f"""
WITH {SCORED_CTE}
SELECT model_version, item AS label, count(*) FILTER (own AND predicted = 'sqli') AS pred_sqli,
       count(*) FILTER (own AND predicted = 'xss') AS pred_xss,
       count(*) FILTER (own AND predicted = 'benign') AS pred_benign, count(*) FILTER (own) AS support
FROM (SELECT *, label = item AS own FROM (SELECT *, unnest(['sqli', 'xss', 'benign']) AS item FROM scored))
WHERE split = 'test' GROUP BY model_version, item
"""

CLASS_REPORT = f"""
WITH {METRICS_CTE}, tested AS (SELECT * FROM classes WHERE split = 'test')
SELECT model_version, item, "precision", recall, f1, support, accuracy FROM tested
UNION ALL
SELECT model_version, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM tested GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted avg', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM tested GROUP BY model_version
"""

FOLD_SUMMARY = f"""
WITH {METRICS_CTE}
SELECT model_version, metric, count(fold)::INT AS n_folds, round(avg(value) FILTER (split = 'train'), 4) AS mean,
       round(stddev_pop(value) FILTER (split = 'train'), 4) AS std, max(value) FILTER (split = 'test') AS test_value
FROM measured WHERE metric <> 'accuracy' GROUP BY model_version, metric HAVING n_folds > 0
"""

RELEASE_VERDICTS = f"""
WITH {METRICS_CTE}, judged AS (
    SELECT model_version, metric, value, threshold::DOUBLE AS threshold,
           coalesce(CASE WHEN is_minimum THEN value >= threshold ELSE value <= threshold END, false) AS passed
    FROM (
        SELECT model_version, metric, value FROM measured WHERE split = 'test'
        UNION ALL
        SELECT model_version, 'latency_p95_ms', quantile_cont(latency_ms, 0.95) FILTER (isfinite(latency_ms))
        FROM scored WHERE split = 'test' GROUP BY model_version
    ) JOIN (
        VALUES ('recall_sqli', 0.95, true), ('recall_xss', 0.95, true), ('f1_macro', 0.95, true),
               ('fpr', 0.005, false), ('latency_p95_ms', 50, false)
    ) limits(metric, threshold, is_minimum) USING (metric)
)
SELECT *, bool_and(passed) OVER (PARTITION BY model_version) AS all_pass FROM judged
"""

VERSION_DELTAS = f"""
WITH {METRICS_CTE}, tested AS (SELECT * FROM measured WHERE split = 'test')
SELECT later.model_version, later.metric, earlier.model_version AS previous_version, earlier.value AS old_value,
       later.value AS new_value, 100 * (later.value - earlier.value) AS delta_pp
FROM tested later JOIN tested earlier USING (metric)
WHERE earlier.model_version = (SELECT max(model_version) FROM tested WHERE model_version < later.model_version)
"""

POLICY_OUTCOMES = f"""
WITH {SCORED_CTE}
SELECT model_version, policy, count(*) FILTER (stopped AND label = 'sqli') AS sqli_blocked,
       count(*) FILTER (stopped AND label = 'xss') AS xss_blocked,
       count(*) FILTER (stopped AND label = 'benign') AS benign_blocked,
       {proportion_sql("stopped", "label <> 'benign'")} AS detection_rate, {proportion_sql("stopped", "label = 'benign'")} AS fpr
FROM (
    SELECT *, 'likeliest' AS policy, blocked AS stopped FROM scored
    UNION ALL SELECT *, 'asymmetric_old', proba_sqli >= 0.70 OR proba_xss >= 0.40 FROM scored
    UNION ALL SELECT *, 'asymmetric_new', proba_sqli >= 0.70 OR proba_xss >= 0.55 FROM scored
) WHERE split = 'val' GROUP BY model_version, policy
"""

THRESHOLD_CURVES = f"""
WITH {SCORED_CTE}, trials AS (
    SELECT *, CASE attack_class WHEN 'sqli' THEN proba_sqli ELSE proba_xss END >= threshold_pct / 100 AS flagged
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct
          FROM (SELECT *, unnest(['sqli', 'xss']) AS attack_class FROM scored WHERE split = 'val'))
)
SELECT model_version, attack_class, threshold_pct, count(*) FILTER (flagged AND label = attack_class) AS n_caught,
       count(*) FILTER (flagged AND label = 'benign') AS n_false,
       {proportion_sql("flagged", "label = attack_class")} AS recall, {proportion_sql("flagged", "label = 'benign'")} AS fpr
FROM trials GROUP BY model_version, attack_class, threshold_pct
"""

BEST_THRESHOLD_PAIRS = f"""
WITH {SCORED_CTE}, held_out AS (
    SELECT model_version, split = 'val' AS val, label = 'benign' AS benign, proba_sqli, proba_xss,
           unnest(range(1, 102))::INT AS sqli_pct
    FROM scored WHERE split IN ('val', 'test')
), trials AS (
    SELECT *, proba_sqli >= sqli_pct / 100 OR proba_xss >= xss_pct / 100 AS stopped
    FROM (SELECT *, unnest(range(1, 102))::INT AS xss_pct FROM held_out)
), pairs AS (
    SELECT model_version, sqli_pct, xss_pct,
           {proportion_sql("stopped", "val AND NOT benign")} AS val_detection, {proportion_sql("stopped", "val AND benign")} AS val_fpr,
           {proportion_sql("stopped", "NOT val AND NOT benign")} AS test_detection,
           {proportion_sql("stopped", "NOT val AND benign")} AS test_fpr
    FROM trials GROUP BY model_version, sqli_pct, xss_pct
    HAVING bool_or(val) AND 200 * count(*) FILTER (val AND benign AND stopped) <= count(*) FILTER (val AND benign)
)
SELECT * FROM pairs
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY -val_detection, val_fpr, -sqli_pct, -xss_pct) = 1
"""
