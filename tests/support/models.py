"""Pure-Python helpers for evaluating model predictions."""

import math
from collections import Counter, defaultdict

from tests.support import plain


def macro_f1(rows):
    true_positives = Counter(row.label for row in rows if row.label == row.predicted)
    actual_plus_predicted = Counter(
        label for row in rows for label in (row.label, row.predicted)
    )
    return (
        sum(
            2 * true_positives[label] / actual_plus_predicted[label]
            for label in plain.LABELS
        )
        / 3
    )


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[getattr(row, key)].append(row)
    return groups


def probabilities(row):
    return [row.proba_sqli, row.proba_xss, row.proba_benign]


def assert_prediction_is_argmax(rows):
    for row in rows:
        class_probs = probabilities(row)
        assert min(class_probs) >= 0 and math.isclose(sum(class_probs), 1)
        assert row.predicted == plain.LABELS[class_probs.index(max(class_probs))]


def recorded_split_rows(data, split):
    """Return (row_id, label, cleaned text) for the deduplicated rows in the given split of the deployed model."""
    split_row_ids = {
        row.row_id
        for row in data.eval_scores
        if (row.model_version, row.split) == ("v2", split)
    }
    corpus = plain.deduplicate_payloads(plain.labelled(data.payloads))
    return [
        (row.row_id, label, text)
        for (text, label), row in corpus.items()
        if row.row_id in split_row_ids
    ]
