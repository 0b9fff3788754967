"""DuckDB SQL fragments shared by the reference queries in the ``*_sql`` modules.

No job runs this SQL. It is an independent implementation that the tests compare job output against.
"""

LABELS = "('sqli', 'xss', 'benign')"
SPACE = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"

HAS_VALID_SCORE = "coalesce(proba_sqli BETWEEN 0 AND 1 AND proba_xss BETWEEN 0 AND 1 AND proba_benign BETWEEN 0 AND 1, false)"
CONFIDENCE = "greatest(proba_sqli, proba_xss, proba_benign)"
PREDICTED_LABEL = f"CASE {CONFIDENCE} WHEN proba_sqli THEN 'sqli' WHEN proba_xss THEN 'xss' ELSE 'benign' END"
SHOULD_BLOCK = f"({PREDICTED_LABEL} <> 'benign' AND {CONFIDENCE} > 0.5)"

SCORED_CTE = f"""scored AS (
    SELECT e.*, label, coalesce(payload, '') AS payload, coalesce(source, 'unknown') AS source,
           {PREDICTED_LABEL} AS predicted, {SHOULD_BLOCK} AS blocked
    FROM eval_scores e JOIN payloads USING (row_id)
    WHERE label IN {LABELS} AND {HAS_VALID_SCORE}
)"""

LIVE_DECISIONS_CTE = f"""decisions AS (
    SELECT DISTINCT request_id, scored_at, model_version, CASE WHEN {HAS_VALID_SCORE} THEN {PREDICTED_LABEL} END AS threat,
           CASE WHEN {HAS_VALID_SCORE} THEN {CONFIDENCE} END AS confidence, {HAS_VALID_SCORE} AND {SHOULD_BLOCK} AS blocked
    FROM (SELECT *, probabilities.sqli AS proba_sqli, probabilities.xss AS proba_xss,
                 probabilities.benign AS proba_benign FROM live_scores)
)"""

VERDICTS_CTE = f"""verdicts AS (
    SELECT request_id, review_id, reviewed_at, label, count(*) OVER request AS n_reviews,
           count(DISTINCT label) OVER request > 1 AS disputed
    FROM request_reviews WHERE label IN {LABELS}
    WINDOW request AS (PARTITION BY request_id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)"""

# Percent-encoded byte sequences that the Unicode standard defines as well-formed UTF-8.
_CONTINUATION_BYTE = "%[89ab][0-9a-f]"
_THREE_BYTE_PREFIX = (
    f"(?:%e0%[ab][0-9a-f]|%ed%[89][0-9a-f]|%e[1-9a-cef]{_CONTINUATION_BYTE})"
)
_FOUR_BYTE_PREFIX = f"(?:%f0%[9ab][0-9a-f]|%f4%8[0-9a-f]|%f[1-3]{_CONTINUATION_BYTE})"
_VALID_UTF8 = f"%[0-7][0-9a-f]|%(?:c[2-9a-f]|d[0-9a-f]){_CONTINUATION_BYTE}|{_THREE_BYTE_PREFIX}{_CONTINUATION_BYTE}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_INVALID_UTF8 = (
    f"{_THREE_BYTE_PREFIX}|{_FOUR_BYTE_PREFIX}(?:{_CONTINUATION_BYTE})?|%[0-9a-f]{{2}}"
)


def strip_sql(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def clean_text_sql(text: str) -> str:
    """Return SQL that URL-decodes once, removes invisible characters, collapses spaces and strips whitespace."""
    tokens = f"regexp_extract_all(replace({text}, '+', ' '), '(?i){_VALID_UTF8}|{_INVALID_UTF8}|%|[^%]+')"
    decoded = f"""array_to_string(list_transform({tokens}, lambda piece: CASE
        WHEN regexp_full_match(piece, '(?i){_VALID_UTF8}') THEN url_decode(piece)
        WHEN regexp_full_match(piece, '(?i){_INVALID_UTF8}') THEN chr(65533) ELSE piece END), '')"""
    visible = rf"regexp_replace({decoded}, '[\x{{200B}}-\x{{200D}}\x{{FEFF}}\x{{AD}}\x{{2060}}]', '', 'g')"
    return strip_sql(f"regexp_replace({visible}, ' +', ' ', 'g')")


def to_utc_sql(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def proportion_sql(condition: str, row_filter: str = "true") -> str:
    """Return a SQL aggregate for the fraction of filtered rows that meet ``condition``, or 0 if there are none."""
    return f"coalesce(avg(({condition})::INT::DOUBLE) FILTER ({row_filter}), 0)"
