"""DuckDB reference queries for the split reports."""

from reqsieve.plans.shared_sql import LABELS

BALANCED_WEIGHTS = f"""
SELECT row_id, label,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM payloads JOIN eval_scores USING (row_id)
WHERE label IN {LABELS} AND model_version = 'v2' AND split = 'train'
"""

SPLIT_SIZES = f"""
SELECT model_version, split, label, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER part AS pct,
       CASE split WHEN 'train' THEN max(count(*)) OVER part ELSE count(*) END AS n_balanced
FROM payloads JOIN eval_scores USING (row_id) WHERE label IN {LABELS}
GROUP BY model_version, split, label WINDOW part AS (PARTITION BY model_version, split)
"""

SPLIT_HISTORY = f"""
SELECT row_id, label,
       coalesce(string_agg(model_version, ',' ORDER BY model_version) FILTER (split = 'train'), '') AS train_versions,
       coalesce(string_agg(model_version, ',' ORDER BY model_version) FILTER (split = 'val'), '') AS val_versions,
       coalesce(string_agg(model_version, ',' ORDER BY model_version) FILTER (split = 'test'), '') AS test_versions,
       count(*) FILTER (split = 'train') = 0 AS never_trained_on
FROM payloads JOIN eval_scores USING (row_id) WHERE label IN {LABELS} AND split IN ('train', 'val', 'test')
GROUP BY row_id, label
"""
