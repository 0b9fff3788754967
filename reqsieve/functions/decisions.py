"""Derive the predicted class and block decision from class probabilities.

The expressions expect the columns ``proba_sqli``, ``proba_xss`` and ``proba_benign``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, when

from reqsieve.functions.labels import BENIGN, LABELS, SQLI, XSS

PROBABILITY_COLUMNS = tuple(f"proba_{label}" for label in LABELS)
BLOCK_THRESHOLD = 0.5
# Previous and current recommended per-class blocking thresholds, as (sqli, xss).
OLD_CLASS_THRESHOLDS = (0.70, 0.40)
CLASS_THRESHOLDS = (0.70, 0.55)


def has_valid_probabilities() -> Column:
    """Return true if all three probabilities are in [0, 1]; false if any is null or NaN."""
    sqli, xss, benign = (
        col(name).isNotNull() & col(name).between(0.0, 1.0)
        for name in PROBABILITY_COLUMNS
    )
    return sqli & xss & benign


def confidence() -> Column:
    """Return the highest class probability."""
    return greatest(*PROBABILITY_COLUMNS)


def attack_probability() -> Column:
    """Return the higher of the two attack class probabilities."""
    return greatest("proba_sqli", "proba_xss")


def predicted_class() -> Column:
    """Return the most probable class, or null if there are no scores. Ties resolve to sqli, then xss."""
    max_proba = confidence()
    return (
        when(col("proba_sqli") == max_proba, SQLI)
        .when(col("proba_xss") == max_proba, XSS)
        .when(col("proba_benign") == max_proba, BENIGN)
    )


def should_block_top_class(threshold: float = BLOCK_THRESHOLD) -> Column:
    """Apply the detector's rule: block if the top class is an attack scoring strictly above the threshold."""
    attack_proba = attack_probability()
    return (attack_proba >= col("proba_benign")) & (attack_proba > threshold)


def should_block_per_class(
    thresholds: tuple[float, float] = CLASS_THRESHOLDS,
) -> Column:
    """Apply per-class thresholds: block if either attack probability meets or exceeds its threshold."""
    sqli_threshold, xss_threshold = thresholds
    return (col("proba_sqli") >= sqli_threshold) | (col("proba_xss") >= xss_threshold)


def decision_columns(threshold: float = BLOCK_THRESHOLD) -> dict[str, Column]:
    """Build the ``threat``, ``confidence``, ``ml_decision`` and ``allow`` expressions for ``withColumns``.

    The filter fails open: if the scores are missing or invalid, ``threat`` is null and the request is allowed.
    """
    is_valid = has_valid_probabilities()
    is_blocked = is_valid & should_block_top_class(threshold)
    return {
        "threat": when(is_valid, predicted_class()),
        "confidence": when(is_valid, confidence()),
        "ml_decision": is_blocked,
        "allow": ~is_blocked,
    }
