"""DuckDB SQL reference implementations of the exact deduplication and quality rule jobs, used in tests."""

from string import ascii_lowercase, ascii_uppercase

from reqsieve.llm.quality_rules import STOP_WORDS

EXACT_COPY_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(normalized) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS normalized
      FROM documents)
WINDOW copies AS (PARTITION BY normalized)
"""

_STOP_WORDS = " ".join(STOP_WORDS.values())

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS content FROM placed
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered
          FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1)
    GROUP BY doc_id
), word_kinds AS (
    SELECT doc_id, sum(length(word)) AS chars, count(*) FILTER (word = previous) AS stutters,
           count(*) FILTER (contains(' {_STOP_WORDS} {_STOP_WORDS.title()} ', ' ' || word || ' ')) AS stops
    FROM (SELECT *, lag(word) OVER (PARTITION BY doc_id ORDER BY place) AS previous FROM placed)
    GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           concat_ws(',',
               CASE WHEN word_chars / greatest(n_words, 1) NOT BETWEEN 3 AND 12 THEN 'mean_word_length' END,
               CASE WHEN 10 * n_symbols > n_words THEN 'symbols_per_word' END,
               CASE WHEN 25 * coalesce(stops, 0) < greatest(n_words, 1) THEN 'stop_word_share' END,
               CASE WHEN 10 * stutters > 3 * n_words THEN 'stutter_share' END,
               CASE WHEN 2 * n_dup_lines > len(lines) THEN 'dup_line_share' END,
               CASE WHEN 10 * len([1 FOR line IN lines IF regexp_matches(line, '^ *[-*•]')]) > 9 * len(lines)
                    THEN 'bullet_line_share' END,
               CASE WHEN 10 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)$')]) > 3 * len(lines)
                    THEN 'ellipsis_line_share' END) AS failed_rules
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN word_kinds USING (doc_id)
)
SELECT * EXCLUDE failed_rules, NOT base_failed AND failed_rules = '' AS kept, failed_rules FROM judged
"""
