"""DuckDB reference queries for the error analysis reports."""

from reqsieve.plans.shared_sql import SCORED_CTE


def _has_word(pattern: str) -> str:
    # DuckDB's case-insensitive regex matching doesn't treat the Turkish dotted and dotless letters as i.
    return rf"regexp_matches(translate(payload, 'İı', 'ii'), '(^|[^\pL\pN_])(?i:{pattern})($|[^\pL\pN_])')"


FALSE_POSITIVES_CTE = rf"""{SCORED_CTE}, alarms AS (
    SELECT *, CASE
        WHEN contains(payload, '''') AND {_has_word("select|union|insert|drop|update|delete|where|having|exec")}
            THEN 'apostrophe_sql_word'
        WHEN regexp_matches(payload, '[<>]') THEN 'html_tag_legit'
        WHEN {_has_word("script")} THEN 'word_script_legit'
        WHEN {_has_word("select|union")} THEN 'sql_word_natural'
        WHEN regexp_matches(payload, '=\p{{Nd}}') THEN 'param_numeric'
        ELSE 'uncategorized' END AS fp_group
    FROM scored WHERE split = 'val' AND label = 'benign' AND predicted <> 'benign'
)"""

FALSE_POSITIVES = f"""
WITH {FALSE_POSITIVES_CTE}
SELECT model_version, row_id, payload, 2 AS label, 'benign' AS label_str, (predicted = 'xss')::INT AS predicted,
       alarms.predicted AS predicted_str, proba_benign, proba_sqli, proba_xss, source, fp_group
FROM alarms
"""

MOST_CERTAIN_FALSE_POSITIVES = f"""
WITH {FALSE_POSITIVES_CTE}
SELECT model_version,
       (row_number() OVER (PARTITION BY model_version ORDER BY -greatest(proba_sqli, proba_xss), row_id))::INT
           AS rank_no,
       row_id, left(payload, 60) AS excerpt, predicted, greatest(proba_sqli, proba_xss) AS attack_proba, fp_group
FROM alarms QUALIFY rank_no <= 30
"""

ADVICE_BY_CAUSE = f"""
WITH {FALSE_POSITIVES_CTE}
SELECT model_version, fp_group, count(*) AS n_false,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS pct, advice
FROM alarms LEFT JOIN fp_advice USING (fp_group) GROUP BY model_version, fp_group, advice
"""

RATES_BY_SOURCE = f"""
WITH {SCORED_CTE}, sources AS (
    SELECT model_version, source, count(*) AS n_benign, count(*) FILTER (predicted <> 'benign') AS n_false,
           count(*) FILTER (predicted = 'sqli') AS n_as_sqli, count(*) FILTER (predicted = 'xss') AS n_as_xss
    FROM scored WHERE split = 'val' AND label = 'benign' GROUP BY model_version, source
)
SELECT *, n_false / n_benign AS fpr,
       coalesce(100 * n_false / nullif(sum(n_false) OVER (PARTITION BY model_version), 0), 0) AS pct_of_false
FROM sources
"""

UNBLOCKED_ATTACKS = f"""
WITH {SCORED_CTE}
SELECT model_version, row_id, split, payload, label, source,
       CASE predicted WHEN 'benign' THEN 'called_benign' ELSE 'low_confidence' END AS reason,
       greatest(proba_sqli, proba_xss) AS attack_proba
FROM scored WHERE split IN ('val', 'test') AND label <> 'benign' AND NOT blocked
"""

CHANGED_PREDICTIONS = f"""
WITH {SCORED_CTE}
SELECT row_id, payload, label, earlier.predicted AS old_predicted, later.predicted AS new_predicted,
       CASE label WHEN later.predicted THEN 'fixed' WHEN earlier.predicted THEN 'broken' ELSE 'still_wrong' END
           AS outcome
FROM scored earlier JOIN scored later USING (row_id, payload, label)
WHERE earlier.model_version = 'v1' AND later.model_version = 'v2' AND earlier.predicted <> later.predicted
"""
