"""Term counts, vocabularies and TF-IDF weights over the ``payload`` column."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, inline, log
from pyspark.sql.types import StructType

from reqsieve.operators.batches import slice_batches
from reqsieve.operators.frames import get_top_rows
from reqsieve.operators.ngrams import CHAR_ANALYZER, WORD_ANALYZER, Analyzer


class VocabularyRule(NamedTuple):
    """Keep the ``size`` most frequent terms among those in at least ``min_documents`` documents."""

    analyzer: Analyzer
    size: int
    min_documents: int


WORD_RULE = VocabularyRule(WORD_ANALYZER, size=8_000, min_documents=2)
CHAR_RULE = VocabularyRule(CHAR_ANALYZER, size=12_000, min_documents=3)

SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]
"""The non-zero entries of a batch in COO format: parallel arrays of row, column and value."""


class Vocabulary(NamedTuple):
    """Fitted terms in code point order with their IDF. ``VocabularyRule.size`` bounds the data sent to tasks."""

    analyzer: Analyzer
    terms: pa.Array
    idf: np.ndarray

    def count_known(self, prepared: pa.Array) -> SparseEntries:
        """Count in-vocabulary terms in a batch of texts prepared by the analyzer, ordered by row and then term."""
        return self.analyzer.count_given(prepared, self.terms)[1:]

    def weigh(self, prepared: pa.Array) -> SparseEntries:
        """Compute ``(1 + ln tf) * idf`` for in-vocabulary terms, L2-normalized per row."""
        row_idx, term_idx, count = self.count_known(prepared)
        weight = (1 + np.log(count)) * self.idf[term_idx]
        # Sum in column order so that identical texts get bit-identical weights in any batch.
        return (
            row_idx,
            term_idx,
            weight / np.sqrt(np.bincount(row_idx, weight * weight))[row_idx],
        )


def _prepare_payload(analyzer: Analyzer) -> Column:
    return analyzer.prepare(col("payload")).alias("prepared")


def _expand_rows(
    documents: DataFrame, analyzer: Analyzer, expand_fn: Callable, added_ddl: str
) -> DataFrame:
    """Replace ``payload`` with the ``added_ddl`` columns. ``expand_fn`` yields row indices followed by their values."""
    passthrough_schema = documents.drop("payload").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(added_ddl)])

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for row_idx, *values in expand_fn(batch["prepared"]):
                passthrough_cols = [
                    batch[name].take(row_idx) for name in passthrough_schema.names
                ]
                yield pa.record_batch([*passthrough_cols, *values], names=schema.names)

    return documents.select(
        *passthrough_schema.names, _prepare_payload(analyzer)
    ).mapInArrow(expand_partition, schema)


def term_counts(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return one row per document and distinct ``term``, with its frequency ``tf``. Runs entirely in the JVM."""
    return documents.select(
        *documents.drop("payload").columns, inline(analyzer.counts(col("payload")))
    )


def term_weights(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per document and vocabulary ``term`` it contains, with its TF-IDF ``weight``."""

    def compute_weights(prepared: pa.Array) -> Iterator[tuple]:
        row_idx, term_idx, weight = vocabulary.weigh(prepared)
        yield row_idx, vocabulary.terms.take(term_idx), weight

    return _expand_rows(
        documents, vocabulary.analyzer, compute_weights, "term string, weight double"
    )


def compute_term_statistics(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Compute the total occurrences (``total_count``) and document frequency (``doc_count``) of each ``term``.

    Counts are pre-aggregated per batch and per task, so even the most frequent term is shuffled once per task.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for counts in analyzer.count_terms(batch["prepared"]):
                doc_freq = np.bincount(counts.term)
                yield pa.record_batch(
                    {"term": counts.terms, "total": counts.totals(), "held": doc_freq}
                )

    partial_df = documents.select(_prepare_payload(analyzer)).mapInArrow(
        aggregate_batches, "term string, total long, held long"
    )
    return partial_df.groupBy("term").agg(
        F.sum("total").alias("total_count"), F.sum("held").alias("doc_count")
    )


def select_vocabulary_terms(
    documents: DataFrame, rule: VocabularyRule, n_documents: int
) -> DataFrame:
    """Return statistics and a smoothed ``idf`` for the terms that ``rule`` selects, breaking ties by ascending term."""
    eligible_df = compute_term_statistics(documents, rule.analyzer).where(
        col("doc_count") >= rule.min_documents
    )
    idf = log((n_documents + 1) / (col("doc_count") + 1)) + 1
    return get_top_rows(eligible_df, rule.size, desc("total_count"), "term").withColumn(
        "idf", idf
    )


def fit_vocabulary(
    documents: DataFrame, rule: VocabularyRule, n_documents: int
) -> Vocabulary:
    """Fit a vocabulary of at most ``rule.size`` terms and collect it to the driver."""
    table = (
        select_vocabulary_terms(documents, rule, n_documents)
        .select("term", "idf")
        .toArrow()
        .sort_by("term")
    )
    return Vocabulary(
        rule.analyzer,
        table["term"].cast(pa.string()).combine_chunks(),
        table["idf"].to_numpy(),
    )


def count_in_vocabulary_occurrences(prepared: Column, vocabulary: Vocabulary) -> Column:
    """Count the occurrences of in-vocabulary terms in a prepared text."""

    def count_per_row(texts: pa.Array) -> pa.Array:
        row_idx, _, count = vocabulary.count_known(texts)
        return pa.array(np.bincount(row_idx, count, len(texts)).astype(np.int64))

    @arrow_udf("long")
    def count_known(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [count_per_row(texts) for texts in slice_batches([batch])]
        )

    return count_known(prepared)
