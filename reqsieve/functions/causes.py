"""Heuristics for classifying false positives by likely cause."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from reqsieve.functions.text import DIGIT, WORD_END, WORD_START

# SQL keywords that make ordinary text look like an injection when it also contains an apostrophe.
SQL_KEYWORDS = (
    "select",
    "union",
    "insert",
    "drop",
    "update",
    "delete",
    "where",
    "having",
    "exec",
)


def _has_word(text: Column, *words: str) -> Column:
    return text.rlike(f"{WORD_START}(?iu:{'|'.join(words)}){WORD_END}")


def classify_false_positive(text: Column) -> Column:
    """Return the first matching cause, checking rules from most to least specific."""
    return (
        when(text.contains("'") & _has_word(text, *SQL_KEYWORDS), "apostrophe_sql_word")
        .when(text.contains("<") | text.contains(">"), "html_tag_legit")
        .when(_has_word(text, "script"), "word_script_legit")
        .when(_has_word(text, "select", "union"), "sql_word_natural")
        .when(text.rlike(f"={DIGIT}"), "param_numeric")
        .otherwise("uncategorized")
    )
