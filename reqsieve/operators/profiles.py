"""Per-class profiling of features, keywords and terms."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lit,
    lower,
    row_number,
    stddev_pop,
    struct,
    when,
)

from reqsieve.functions.labels import LABELS, count_per_label
from reqsieve.functions.structure import (
    FEATURE_NAMES,
    KEYWORDS,
    has_standalone_keyword,
    extract_structural_features,
)
from reqsieve.functions.text import null_to_empty
from reqsieve.operators.batches import slice_batches
from reqsieve.operators.frames import (
    explode_records,
    get_top_rows,
    with_column_evaluated_once,
)
from reqsieve.operators.ngrams import WORD_ANALYZER, Analyzer
from reqsieve.operators.terms import term_counts

TOP_DISCRIMINATIVE_TERMS = 100
FREQUENT_TERM_COUNTERS = 500_000


def profile_features(documents: DataFrame) -> DataFrame:
    """Compute the non-zero count, mean, standard deviation and maximum per label and structural feature."""
    features_df = documents.select(
        "label", *extract_structural_features(col("payload"))
    )
    return (
        features_df.unpivot("label", list(FEATURE_NAMES), "feature", "value")
        .groupBy("label", "feature")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("value") > 0).alias("n_nonzero"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("std"),
            F.max("value").alias("max_value"),
        )
    )


def count_keyword_hits(documents: DataFrame) -> DataFrame:
    """Count matching documents per keyword and label, and how many match only inside longer words."""
    lowered = col("lowered")
    keywords = [
        (family, keyword) for family, members in KEYWORDS.items() for keyword in members
    ]
    # Null if the keyword is absent, otherwise whether it occurs at least once as a standalone word.
    standalone_flags = [
        when(lowered.contains(keyword), has_standalone_keyword(lowered, keyword)).alias(
            f"free_{i}"
        )
        for i, (_, keyword) in enumerate(keywords)
    ]
    records = [
        struct(
            lit(keyword).alias("keyword"),
            lit(family).alias("family"),
            count(f"free_{i}").alias("n_hit"),
            count_if(~col(f"free_{i}")).alias("n_embedded"),
        )
        for i, (family, keyword) in enumerate(keywords)
    ]
    return (
        with_column_evaluated_once(
            documents, "lowered", lower(null_to_empty("payload"))
        )
        .select("label", *standalone_flags)
        .groupBy("label")
        .agg(count("*").alias("n_rows"), array(*records).alias("records"))
        .select("label", "n_rows", inline("records"))
        .selectExpr(
            "keyword",
            "label",
            "family",
            "n_hit",
            "n_embedded",
            "n_hit / n_rows AS hit_rate",
        )
    )


def document_frequency_by_label(documents: DataFrame) -> DataFrame:
    """Compute the document frequency of each word ``term`` per label."""
    return (
        term_counts(documents.select("label", "payload"), WORD_ANALYZER)
        .groupBy("term")
        .agg(*count_per_label())
    )


def rank_by_gap(terms: DataFrame, partition_cols: list[str], top_n: int) -> DataFrame:
    """Add ``gap = n_in / inside - n_out / outside`` and its ``rank_no``, and keep the ``top_n`` terms per group."""
    # Cross-multiply the ratios as decimals, since floating-point error would break exact ties.
    exact_gap = expr(
        "CAST(n_in AS DECIMAL(16)) * outside - CAST(n_out AS DECIMAL(16)) * inside"
    )
    rank_no = row_number().over(
        Window.partitionBy(partition_cols).orderBy(exact_gap.desc(), "term")
    )
    ranked_df = terms.withColumns(
        {"rank_no": rank_no, "gap": expr("n_in / inside - n_out / outside")}
    )
    return ranked_df.where(col("rank_no") <= top_n)


def find_discriminative_terms(
    documents: DataFrame,
    label_counts: dict[str, int],
    top_n: int = TOP_DISCRIMINATIVE_TERMS,
) -> DataFrame:
    """Return each label's word terms whose relative document frequency most exceeds that in the other labels.

    ``label_counts`` maps each label present in the data to its document count.
    """
    n_documents = sum(label_counts.values())
    doc_freq = sum(col(f"n_{label}") for label in LABELS)
    records = (
        {
            "label": label,
            "n_in": col(f"n_{label}"),
            "n_out": doc_freq - col(f"n_{label}"),
            "inside": label_counts.get(label, 0),
            "outside": max(n_documents - label_counts.get(label, 0), 1),
        }
        for label in LABELS
    )
    candidates_df = (
        document_frequency_by_label(documents)
        .select("term", explode_records(records))
        .where(col("n_in") >= 2)
    )
    return rank_by_gap(candidates_df, ["label"], top_n).select(
        "label", "term", "rank_no", "n_in", "n_out", "gap"
    )


def _merge_heavy_hitters(tables: list[pa.Table], counters: int) -> pa.Table:
    """Merge term counts into at most ``counters`` entries, as in the Misra-Gries summary."""
    merged = (
        pa.concat_tables(tables)
        .group_by("term", use_threads=False)
        .aggregate([("n", "sum")])
    )
    terms, counts = merged["term"], merged["n_sum"]
    if len(terms) > counters:
        order = pc.array_sort_indices(counts.combine_chunks(), order="descending")
        top_indices = order[:counters]
        max_evicted_count = counts[order[counters].as_py()]
        terms = terms.take(top_indices)
        counts = pc.subtract(counts.take(top_indices), max_evicted_count)
    return pa.table({"term": terms, "n": counts})


def estimate_frequent_terms(
    documents: DataFrame,
    analyzer: Analyzer,
    top_n: int,
    counters: int = FREQUENT_TERM_COUNTERS,
) -> DataFrame:
    """Return the ``top_n`` terms by ``est_count``, which undercounts by at most total occurrences / ``counters``.

    Each task holds and shuffles a bounded number of counters, regardless of term cardinality.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in slice_batches(batches):
            for counts in analyzer.count_terms(batch["prepared"]):
                pending.append(pa.table({"term": counts.terms, "n": counts.totals()}))
                if sum(map(len, pending)) > 4 * counters:
                    pending = [_merge_heavy_hitters(pending, counters)]
        if pending:
            yield from _merge_heavy_hitters(pending, counters).to_batches()

    estimates_df = (
        documents.select(analyzer.prepare(col("payload")).alias("prepared"))
        .mapInArrow(sketch_partition, "term string, n long")
        .groupBy("term")
        .agg(greatest(F.sum("n"), lit(1)).alias("est_count"))
    )
    return get_top_rows(estimates_df, top_n, desc("est_count"), "term")
