"""DuckDB SQL equivalents of the collection jobs."""

from reqsieve.plans.shared_sql import LABELS, strip_sql

DELIVERY_STATUS = f"""
WITH delivered AS (
    SELECT 'csv' AS kind, file_id, octet_length(content) AS size FROM csv_files WHERE content IS NOT NULL
    UNION ALL SELECT 'http_log', file_id, count(*) FROM http_log_lines GROUP BY file_id
    UNION ALL SELECT 'wordlist', file_id, count(*) FROM wordlist_lines GROUP BY file_id
)
SELECT kind, file_id, file_name, label,
       CASE WHEN s.file_id IS NULL THEN 'unlisted' WHEN d.file_id IS NULL THEN 'missing'
            WHEN label IN {LABELS} THEN 'ok' ELSE 'bad_label' END AS status,
       size
FROM source_files s FULL JOIN delivered d USING (kind, file_id)
"""

WORDLIST_ENTRIES = f"""
SELECT label, payload, 'wordlist_' || label AS source, file_id, line_no,
       count(*) OVER (PARTITION BY label, payload) AS copies
FROM (SELECT *, {strip_sql("line")} AS payload FROM wordlist_lines) JOIN source_files USING (file_id)
WHERE kind = 'wordlist' AND label IN ('sqli', 'xss') AND payload <> '' AND NOT starts_with(payload, '#')
QUALIFY row_number() OVER (PARTITION BY label, payload ORDER BY file_id, line_no) = 1
"""

VALIDATION_OUTCOMES = f"""
SELECT row_id, text AS payload,
       CASE WHEN text IS NULL THEN 'null_payload' WHEN length(text) < 4 THEN 'too_short'
            WHEN label IN {LABELS} THEN 'ok' ELSE 'bad_label' END AS outcome,
       CASE label WHEN 'sqli' THEN 0 WHEN 'xss' THEN 1 WHEN 'benign' THEN 2 END AS label_num
FROM (SELECT *, {strip_sql("payload")} AS text FROM payloads)
"""
