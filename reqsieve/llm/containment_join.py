"""Exact containment join of many token sets with a few templates, using prefix filtering (after Xiao et al., 2008).

All sets use one global token order, rarest first. A set containing ``min_overlap`` tokens of a template must then
contain one from its prefix, the first ``size - min_overlap + 1`` tokens. Only prefixes are indexed, so frequent
tokens, which appear in nearly every set, generate no candidates.
"""

import math
from collections.abc import Collection, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    broadcast,
    col,
    explode,
    posexplode,
    sort_array,
    transform,
)

from reqsieve.operators.frames import nested_literal, with_column_evaluated_once

# The prefix index is broadcast. Capping the total number of template tokens keeps it to a few megabytes.
MAX_TEMPLATE_TOKENS = 1_000_000


def _rank_tokens_by_frequency(sets: DataFrame, n_tokens: int) -> list[int]:
    frequency = dict(sets.select(explode("tokens")).groupBy("col").count().collect())
    rarest_first = sorted(range(n_tokens), key=lambda token: frequency.get(token, 0))
    return sorted(range(n_tokens), key=rarest_first.__getitem__)


def _build_prefix_index(templates: list[list[int]], threshold: float) -> list[dict]:
    index = []
    for template_id, tokens in enumerate(templates):
        min_overlap = math.ceil(Fraction(str(threshold)) * len(tokens))
        prefix = tokens[: len(tokens) - min_overlap + 1]
        index += [
            {"token": token, "template": template_id, "needed": min_overlap}
            for token in prefix
        ]
    return index


def containment_join(
    sets: DataFrame, templates: Sequence[Collection[int]], threshold: float
) -> DataFrame:
    """Join each row of ``sets`` to every ``template`` whose ``containment`` in its ``tokens`` meets the threshold.

    Containment is the fraction of a template's tokens present in a set. Token ids are zero-based and unique within
    a set. Tokens in no template are irrelevant and must be removed first. ``sets`` is read twice and never shuffled.
    """
    if (
        not 0 < threshold <= 1
        or not all(templates)
        or not 0 < sum(map(len, templates)) <= MAX_TEMPLATE_TOKENS
    ):
        raise ValueError(
            f"the threshold lies in (0, 1], and templates have 1 to {MAX_TEMPLATE_TOKENS:,} tokens in all"
        )
    ranks = _rank_tokens_by_frequency(sets, max(map(max, templates)) + 1)
    ranked_templates = [
        sorted(ranks[token] for token in tokens) for tokens in templates
    ]
    index = _build_prefix_index(ranked_templates, threshold)
    size = F.size("tokens")
    min_overlap = min(entry["needed"] for entry in index)

    ranked_tokens = sort_array(
        transform("tokens", lambda token: nested_literal(ranks, "array<int>")[token])
    )
    length_filtered = with_column_evaluated_once(
        sets.where(size >= min_overlap), "tokens", ranked_tokens
    )
    prefix = posexplode(F.slice("tokens", 1, size - min_overlap + 1)).alias(
        "position", "token"
    )
    index_df = broadcast(sets.sparkSession.createDataFrame(pa.Table.from_pylist(index)))
    candidates = length_filtered.select("*", prefix).join(index_df, "token")
    position_filtered = candidates.where(size - col("position") >= col("needed"))

    template_tokens = nested_literal(ranked_templates, "array<array<int>>")[
        col("template")
    ]
    overlap = col("common")
    with_overlap = with_column_evaluated_once(
        position_filtered, "common", array_intersect("tokens", template_tokens)
    )
    # A candidate pair appears once per shared prefix token. Deduplicate by keeping only the first.
    matches = with_overlap.where(
        (F.size(overlap) >= col("needed")) & (array_min(overlap) == col("token"))
    )
    containment = (F.size(overlap) / F.size(template_tokens)).alias("containment")
    return matches.select(*sets.drop("tokens").columns, "template", containment)
