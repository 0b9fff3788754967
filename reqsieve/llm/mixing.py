"""Mix sources to target weights by Poisson replication.

A source with ``s`` characters and a target share ``w`` of a mix of ``T`` characters is sampled at the
rate ``w * T / s``. The number of copies of each of its documents is drawn from a Poisson distribution
with that mean, so documents are sampled independently. The draw applies the inverse CDF to a hash of
the document, which makes it deterministic across runs and task retries.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    length,
    lit,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from reqsieve.functions.draws import SEED, Draw
from reqsieve.functions.numbers import safe_divide
from reqsieve.functions.text import null_to_empty
from reqsieve.llm.frames import (
    DOCUMENTS_PER_SALT,
    pack_columns,
    document_key,
    restore_columns,
    stage,
)
from reqsieve.operators.frames import (
    nested_literal,
    replicate_rows,
    with_column_evaluated_once,
)
from reqsieve.operators.joins import join_salted


@dataclass(frozen=True)
class Mixture:
    """The target mixture: each source's share of the characters, and the total size in ``epochs`` of the input.

    ``weights`` need not sum to 1, and unlisted sources get zero weight. If ``weights`` is omitted, a
    source's weight is its size to the power ``exponent``: 1 preserves the input shares, 0 makes them equal.
    """

    weights: Mapping[str, float] | None = None
    exponent: float = 0.5
    epochs: float = 1.0
    seed: int = SEED

    def __post_init__(self):
        if not all(
            0 <= value < math.inf
            for value in (self.epochs, *(self.weights or {}).values())
        ):
            raise ValueError("weights and epochs must be finite and not negative")

    def weight(self, source: Column, size: Column) -> Column:
        """Return the source's unnormalised weight."""
        if self.weights is None:
            return F.pow(size, self.exponent)
        return coalesce(
            try_element_at(
                nested_literal(dict(self.weights), "map<string, double>"), source
            ),
            lit(0.0),
        )


def poisson_table(mean: float) -> dict:
    """Tabulate the Poisson ``cdf`` starting at the count ``lowest``; the truncated tails are below 1e-20."""
    if mean == 0:
        return {"lowest": 0, "cdf": [1.0]}
    half_width = 10 * math.sqrt(mean) + 20
    counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
    log_mass = np.append(0, np.cumsum(np.log(mean / counts[1:])))
    cumulative_mass = np.cumsum(np.exp(log_mass - log_mass.max()))
    return {"lowest": counts[0], "cdf": cumulative_mass / cumulative_mass[-1]}


def compute_sampling_rates(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return ``n_docs``, ``size``, ``target_share`` and the required sampling ``rate`` for each ``source``.

    A document's size is its character count plus one for the end of the document, so empty texts are sampled too.
    """
    size_aggs = count("*").alias("n_docs"), F.sum(
        length(null_to_empty("text")) + 1
    ).alias("size")
    sources = stage(
        docs.groupBy(null_to_empty("source").alias("source")).agg(*size_aggs)
    )
    weight = mixture.weight(col("source"), col("size"))
    total_size, total_weight = sources.agg(
        zeroifnull(F.sum("size")), zeroifnull(F.sum(weight))
    ).first()
    share = safe_divide(weight, lit(total_weight))
    return sources.withColumns(
        {
            "target_share": share,
            "rate": share * mixture.epochs * total_size / col("size"),
        }
    )


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Replicate each row of ``doc_id``, ``text`` and ``source`` by its Poisson count and shuffle the result globally.

    Adds the source's ``rate``, the document's ``n_copies``, the zero-based ``copy_no``, and the
    ``shuffle_key`` by which the result is sorted. A null source is treated as "". Duplicate rows of a
    document get the same count and are each replicated. If all weights are zero, the result is empty.
    """

    @arrow_udf("struct<lowest: long, cdf: array<double>>")
    def build_poisson_tables(means: pa.Array) -> pa.Array:
        return pa.array([poisson_table(mean) for mean in means.to_pylist()])

    rates = stage(
        compute_sampling_rates(docs, mixture).withColumn(
            "poisson", build_poisson_tables("rate")
        )
    )
    rows = pack_columns(
        docs,
        source=null_to_empty("source"),
        draw=Draw.of(document_key(), "mixing", mixture.seed).bits,
    )
    rows = join_salted(rows, rates, ["source"], "n_docs", "draw", DOCUMENTS_PER_SALT)
    uniform = shiftrightunsigned("draw", 11) / float(1 << 53)
    n_copies = col("poisson.lowest") + F.size(
        F.filter("poisson.cdf", lambda cdf_value: cdf_value <= uniform)
    )
    max_rate = rates.agg(zeroifnull(F.max("rate"))).first()[0]
    copies = replicate_rows(
        with_column_evaluated_once(rows, "n_copies", n_copies).drop("poisson"),
        "n_copies",
        "draw",
        max_rate,
    )
    shuffled = copies.withColumn("shuffle_key", xxhash64("draw", "copy_no")).orderBy(
        "shuffle_key"
    )
    return restore_columns(
        shuffled,
        docs,
        **{name: col(name) for name in ("rate", "n_copies", "copy_no", "shuffle_key")}
    )
