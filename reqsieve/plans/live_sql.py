"""DuckDB reference queries for the live traffic jobs."""

from reqsieve.plans.shared_sql import LIVE_DECISIONS_CTE, VERDICTS_CTE

CURRENT_VERDICTS = f"WITH {VERDICTS_CTE} SELECT * FROM verdicts"

ALLOWED_NEAR_BLOCKS = f"""
WITH {LIVE_DECISIONS_CTE}, {VERDICTS_CTE}, decided AS (
    SELECT DISTINCT request_id, client_id, ts, epoch_us(ts) AS micros, threat, blocked IS TRUE AS is_blocked,
           CASE WHEN scored_at IS NULL THEN 'unscored' WHEN threat IS NULL THEN 'error' ELSE 'scored' END AS status
    FROM live_requests LEFT JOIN decisions USING (request_id)
), neighbours AS (
    SELECT own.request_id, own.client_id, own.ts, own.status, count(*) OVER request AS n_near,
           count(*) FILTER (other.is_blocked) OVER request AS n_blocked, n_blocked / n_near AS blocked_share,
           other.request_id AS nearest_id, other.threat AS nearest_threat
    FROM decided own JOIN decided other ON own.client_id = other.client_id AND own.request_id <> other.request_id
    WHERE NOT own.is_blocked AND abs(own.micros - other.micros) <= 30 * 60e6
    WINDOW request AS (PARTITION BY own.request_id)
    QUALIFY row_number() OVER (
        PARTITION BY own.request_id ORDER BY other.is_blocked DESC, abs(own.micros - other.micros), other.request_id
    ) = 1
)
SELECT neighbours.*, label AS verdict FROM neighbours LEFT JOIN verdicts USING (request_id) WHERE n_blocked > 0
"""
