"""The three request class labels and their numeric encoding."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, when

# A label's index in LABELS defines both its numeric code and its tie-breaking priority.
SQLI, XSS, BENIGN = LABELS = ("sqli", "xss", "benign")
ATTACK_LABELS = (SQLI, XSS)
UNKNOWN_SOURCE = "unknown"


def has_valid_label(column: str = "label") -> Column:
    """Return true if the column exactly matches one of the three labels; false for null."""
    return col(column).isNotNull() & col(column).isin(*LABELS)


def is_attack(column: str = "label") -> Column:
    """Return true if the column holds one of the two attack labels."""
    return col(column).isin(*ATTACK_LABELS)


def is_benign(column: str = "label") -> Column:
    """Return true if the column holds the benign label."""
    return col(column) == BENIGN


def encode_label(column: str = "label") -> Column:
    """Return the label's numeric code, or null for an invalid label."""
    return coalesce(
        *[when(col(column) == label, code) for code, label in enumerate(LABELS)]
    )


def count_per_label() -> list[Column]:
    """Return the aggregate expressions ``n_sqli``, ``n_xss`` and ``n_benign``."""
    return [count_if(col("label") == label).alias(f"n_{label}") for label in LABELS]


def source_or_unknown() -> Column:
    """Return the ``source`` column with nulls replaced by ``UNKNOWN_SOURCE``."""
    return coalesce("source", lit(UNKNOWN_SOURCE)).alias("source")
