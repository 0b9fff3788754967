"""DuckDB reference queries for the streaming jobs' output tables after all input has been processed."""

from reqsieve.plans.curation_sql import CLEANED_ROWS_CTE
from reqsieve.plans.shared_sql import (
    LIVE_DECISIONS_CTE,
    VERDICTS_CTE,
    proportion_sql,
    to_utc_sql,
)

CURATED_PAIRS = f"""
WITH {CLEANED_ROWS_CTE}
SELECT min(row_id) AS row_id, payload, label, arg_min(source, row_id) AS source, count(*) AS copies,
       min(collected_at) AS first_seen, max(collected_at) AS last_seen
FROM usable_rows GROUP BY payload, label
"""

DECISION_LOG = f"""
WITH {LIVE_DECISIONS_CTE}
SELECT DISTINCT request_id, {to_utc_sql("ts")}::DATE AS day, method, path,
       CASE WHEN threat IS NOT NULL THEN 'scored' WHEN scored_at IS NOT NULL THEN 'error' ELSE 'unscored' END AS status,
       threat, confidence, blocked IS NOT TRUE AS allow
FROM live_requests LEFT JOIN decisions USING (request_id)
"""

HOURLY_BLOCK_RATE = f"""
WITH {LIVE_DECISIONS_CTE}
SELECT date_trunc('hour', {to_utc_sql("scored_at")}) AS hour_start, model_version, count(*) AS n_requests,
       count(*) FILTER (threat IS NULL) AS n_errors, count(*) FILTER (blocked AND threat = 'sqli') AS n_blocked_sqli,
       count(*) FILTER (blocked AND threat = 'xss') AS n_blocked_xss, {proportion_sql("blocked")} AS block_rate
FROM decisions GROUP BY 1, 2
"""

DAILY_FALSE_ALARMS = f"""
WITH {LIVE_DECISIONS_CTE}, {VERDICTS_CTE}
SELECT {to_utc_sql("scored_at")}::DATE AS day, model_version, count(*) FILTER (label = 'benign') AS n_benign,
       count(*) FILTER (label = 'benign' AND blocked) AS n_false, count(*) FILTER (label <> 'benign') AS n_attacks,
       count(*) FILTER (label <> 'benign' AND NOT blocked) AS n_missed,
       {proportion_sql("blocked", "label = 'benign'")} AS fpr, 200 * n_false > n_benign AS alert
FROM verdicts JOIN decisions USING (request_id) WHERE threat IS NOT NULL GROUP BY 1, 2
"""

ATTACK_BURSTS = f"""
WITH {LIVE_DECISIONS_CTE}, blocked_requests AS (
    SELECT DISTINCT request_id, client_id, {to_utc_sql("ts")} AS ts, threat
    FROM live_requests JOIN decisions USING (request_id) WHERE blocked AND client_id IS NOT NULL
), paused AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY client_id ORDER BY ts) + INTERVAL 30 MINUTE AS after_pause
    FROM blocked_requests
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY client_id ORDER BY ts) AS burst_no FROM paused
)
SELECT client_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (threat = 'sqli') AS n_sqli,
       count(*) FILTER (threat = 'xss') AS n_xss
FROM numbered GROUP BY client_id, burst_no
"""
