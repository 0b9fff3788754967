"""Mine frequent sequential token patterns per attack class, allowing gaps of any length between tokens.

Patterns grow one token at a time, as in PrefixSpan: a prefix is extended with each token that follows its
earliest match in a document. Only frequent prefixes are extended, and each length takes one count aggregation,
so no text is shuffled. A document is scanned once per frequent prefix it contains, and a document with k distinct
frequent tokens can contain up to k^3 patterns of length three.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat_ws,
    explode,
    lit,
)

from reqsieve.functions.labels import ATTACK_LABELS, BENIGN, count_per_label
from reqsieve.functions.numbers import safe_divide
from reqsieve.functions.tokens import tokenize_words
from reqsieve.operators.frames import (
    collect_at_most,
    explode_records,
    with_column_evaluated_once,
)
from reqsieve.operators.joins import prefilter_by_keys
from reqsieve.operators.sampling import Quota, count_rows_by_label
from reqsieve.storage.workspace import materialize

MIN_SUPPORT = Fraction(2, 100)
MIN_DOCUMENTS = 2
MAX_LENGTH = 3
MAX_FREQUENT_TOKENS = 100_000


def _extend_sequences(matches: DataFrame) -> DataFrame:
    """Extend each matched ``tokens`` prefix with each distinct ``token`` in its suffix, ``rest``."""
    exploded_df = matches.withColumn("token", explode(array_distinct("rest")))
    return exploded_df.withColumn("tokens", concat_ws(" ", "tokens", "token"))


def _filter_by_support(
    matches: DataFrame, label_counts: Quota, min_support: Fraction
) -> DataFrame:
    records = (
        {"label": name, "n_attack": col(f"n_{name}"), "size": label_counts.get(name, 0)}
        for name in ATTACK_LABELS
    )
    n_attack = col("n_attack")
    size = col("size").cast("long")
    return materialize(
        matches.groupBy("tokens")
        .agg(*count_per_label())
        .select("tokens", "n_benign", explode_records(records))
        .where(
            (n_attack >= MIN_DOCUMENTS)
            & (n_attack * min_support.denominator >= size * min_support.numerator)
        )
        .select(
            "label",
            "tokens",
            n_attack,
            "n_benign",
            safe_divide(n_attack, size).alias("attack_share"),
        )
        .withColumn(
            "benign_share", safe_divide("n_benign", lit(label_counts.get(BENIGN, 0)))
        )
    )


def mine_frequent_sequences(
    documents: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Return each attack label's sequences of two or more tokens found in at least ``min_support`` of its documents."""
    label_counts = count_rows_by_label(documents)
    initial_df = documents.withColumn("tokens", lit(None).cast("string"))
    tokens = tokenize_words(col("payload"))
    levels = [
        _filter_by_support(
            _extend_sequences(initial_df.withColumn("rest", tokens)),
            label_counts,
            min_support,
        )
    ]
    frequent_tokens = {
        row.tokens
        for row in collect_at_most(
            levels[0], MAX_FREQUENT_TOKENS, "the list of frequent tokens"
        )
    }
    matches_df = _extend_sequences(
        with_column_evaluated_once(
            initial_df,
            "rest",
            F.filter(tokens, lambda token: token.isin(frequent_tokens)),
        )
    )
    while len(levels) < max_length:
        suffix = F.slice(
            "rest", array_position("rest", col("token")).cast("int") + 1, F.size("rest")
        )
        prefixes_df = prefilter_by_keys(
            matches_df, levels[-1], levels[-1].count(), "tokens"
        )
        matches_df = _extend_sequences(
            with_column_evaluated_once(prefixes_df, "rest", suffix)
        )
        levels.append(_filter_by_support(matches_df, label_counts, min_support))
    return reduce(DataFrame.unionByName, levels[1:])
