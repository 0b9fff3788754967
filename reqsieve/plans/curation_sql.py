"""DuckDB SQL equivalents of the curation jobs."""

from reqsieve.plans.shared_sql import LABELS, clean_text_sql, strip_sql, to_utc_sql

CLEANED_ROWS_CTE = f"""cleaned_rows AS (
    SELECT row_id, coalesce(payload, '') AS stored, {clean_text_sql("coalesce(payload, '')")} AS payload,
           coalesce(label, '') AS label, coalesce(source, 'unknown') AS source, {to_utc_sql("collected_at")} AS collected_at
    FROM payloads
), usable_rows AS (SELECT * FROM cleaned_rows WHERE label IN {LABELS} AND length(payload) >= 4)"""

CLEANED_TEXTS = f"WITH {CLEANED_ROWS_CTE} SELECT row_id, payload AS cleaned, payload <> stored AS changed FROM cleaned_rows"

FIRST_OCCURRENCES = f"""
WITH {CLEANED_ROWS_CTE}
SELECT row_id, payload, label, source, count(*) OVER (PARTITION BY payload, label) AS copies
FROM usable_rows QUALIFY row_id = min(row_id) OVER (PARTITION BY payload, label)
"""

CURATION_FUNNEL = f"""
WITH {CLEANED_ROWS_CTE}, fates AS (
    SELECT label, source, CASE WHEN length(payload) < 4 THEN 'short'
        WHEN row_id > min(row_id) OVER (PARTITION BY payload, label) THEN 'duplicate' ELSE 'kept' END AS fate
    FROM cleaned_rows
)
SELECT label, source, count(*) AS n_in, count(*) FILTER (fate = 'short') AS n_short,
       count(*) FILTER (fate = 'duplicate') AS n_duplicate, count(*) FILTER (fate = 'kept') AS n_kept
FROM fates GROUP BY label, source
"""

CONFLICTING_LABELS = f"""
WITH {CLEANED_ROWS_CTE}
SELECT payload, count(*) FILTER (label = 'sqli') AS n_sqli, count(*) FILTER (label = 'xss') AS n_xss,
       count(*) FILTER (label = 'benign') AS n_benign, count(DISTINCT source) AS n_sources, min(row_id) AS first_row_id
FROM usable_rows GROUP BY payload HAVING count(DISTINCT label) > 1
"""

LABEL_BALANCE = f"""
WITH sizes AS (
    SELECT label, label_num, count(row_id) AS n_rows
    FROM (VALUES ('sqli', 0), ('xss', 1), ('benign', 2)) classes(label, label_num)
    LEFT JOIN (SELECT * FROM payloads WHERE length({strip_sql("payload")}) >= 4) USING (label)
    GROUP BY label, label_num
)
SELECT *, coalesce(100 * n_rows / nullif(sum(n_rows) OVER (), 0), 0) AS pct,
       2 * sum(n_rows) FILTER (label = 'benign') OVER () < sum(n_rows) OVER () AS benign_minority
FROM sizes
"""

SOURCE_PROFILE = f"""
SELECT coalesce(source, 'unknown') AS source, count(*) AS n_rows, count(*) FILTER (label = 'sqli') AS n_sqli,
       count(*) FILTER (label = 'xss') AS n_xss, count(*) FILTER (label = 'benign') AS n_benign,
       count(*) FILTER (label IS NULL OR label NOT IN {LABELS}) AS n_invalid, count(DISTINCT payload) AS n_texts,
       100 * count(*) / sum(count(*)) OVER () AS pct
FROM payloads GROUP BY 1
"""

MONTHLY_RELEASES = f"""
WITH {CLEANED_ROWS_CTE}
SELECT row_id, payload, label, source, date_trunc('month', collected_at)::DATE AS added_in,
       count(*) OVER pair AS copies, max(collected_at) OVER pair AS last_seen
FROM usable_rows WINDOW pair AS (PARTITION BY payload, label)
QUALIFY row_number() OVER (PARTITION BY payload, label ORDER BY added_in, row_id) = 1
"""
