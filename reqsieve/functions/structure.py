"""The 15 hand-crafted structural features, shared by training, scoring and export."""

import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, lower, octet_length, replace

from reqsieve.functions.text import (
    DIGIT,
    SPACE,
    WORD,
    WORD_END,
    WORD_START,
    null_to_empty,
)

# Maps each feature to the substring whose non-overlapping occurrences it counts.
COUNTED_SYMBOLS = {
    "feat_apostrophe": "'",
    "feat_dquote": '"',
    "feat_lt": "<",
    "feat_gt": ">",
    "feat_semicolon": ";",
    "feat_paren": "(",
    "feat_percent": "%",
    "feat_dashdash": "--",
    "feat_comment": "/*",
}
# Keywords by attack type, matched as substrings of the lowercased text.
KEYWORDS = {
    "sql": [
        "select",
        "union",
        "insert",
        "drop",
        "update",
        "delete",
        "where",
        "having",
        "exec",
        "xp_",
        "information_schema",
        "sleep",
        "benchmark",
        "cast",
        "convert",
    ],
    "xss": [
        "script",
        "onerror",
        "onload",
        "alert",
        "javascript",
        "iframe",
        "document.",
        "cookie",
        "eval(",
        "src=",
        "href=",
        "onclick",
    ],
}
# Patterns for a tautology (1=1), a script tag and an event handler (onload=). The handler name match
# stops where another could start, so inputs like "ononon..." are scanned in linear time.
FLAG_PATTERNS = {
    "feat_1eq1": f"{DIGIT}={DIGIT}",
    "feat_script_tag": f"<{SPACE}*+(?iu:script)",
    "feat_handler": f"(?i:on){WORD}(?:(?!(?i:on){WORD}){WORD})*+{SPACE}*+=",
}
FEATURE_NAMES = (
    "feat_len",
    *COUNTED_SYMBOLS,
    "feat_sql_kw",
    "feat_xss_kw",
    *FLAG_PATTERNS,
)


def count_occurrences(text: Column, substring: str) -> Column:
    """Count non-overlapping occurrences of an ASCII substring, scanning left to right."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return (
        removed_bytes
        if len(substring) == 1
        else (removed_bytes / len(substring)).cast("int")
    )


def count_keywords(lower_text: Column, keywords: list[str]) -> Column:
    """Count the keywords present in the text, each at most once."""
    return reduce(
        operator.add, (lower_text.contains(keyword).cast("int") for keyword in keywords)
    )


def has_standalone_keyword(lower_text: Column, keyword: str) -> Column:
    """Return true if the keyword occurs at least once without being part of a longer word."""
    end_boundary = WORD_END if keyword[-1].isalpha() else ""
    return lower_text.rlike(WORD_START + re.escape(keyword) + end_boundary)


def extract_structural_features(text: Column) -> list[Column]:
    """Return the integer feature columns in ``FEATURE_NAMES``, treating null text as empty."""
    text = null_to_empty(text)
    lower_text = lower(text)
    features = [
        length(text),
        *(count_occurrences(text, symbol) for symbol in COUNTED_SYMBOLS.values()),
        *(count_keywords(lower_text, keywords) for keywords in KEYWORDS.values()),
        *(text.rlike(pattern).cast("int") for pattern in FLAG_PATTERNS.values()),
    ]
    return [
        feature.alias(name)
        for name, feature in zip(FEATURE_NAMES, features, strict=True)
    ]
