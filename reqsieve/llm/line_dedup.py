"""Remove lines that duplicate an earlier line in the corpus, exactly or within a small edit distance.

Near duplicates are found with a deletion-neighbourhood join: each line emits all its variants within the edit
bound as hashed join keys, is paired with the earliest line for each key, and the edit distance of those
candidate pairs is verified. Two steps keep that join small without losing a pair. Exact duplicates are removed
first, and lines that share no segment with any other cannot match, so they are pruned before variant generation.

Lines with the same key are aggregated, never self-joined. Hot keys are salted, and so are lines that many
others are verified against. A line that appears in a third of all documents, with or without a varying
word, therefore costs the same as any other line.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from reqsieve.llm.arrays import enumerate_runs
from reqsieve.llm.deletion_keys import EditBound
from reqsieve.llm.frames import (
    DOC_KEY_TYPE,
    pack_columns,
    document_key,
    restore_columns,
    stage,
    sanitize_text,
    join_with_texts,
)
from reqsieve.operators.batches import slice_batches
from reqsieve.operators.frames import evaluate_once
from reqsieve.operators.joins import join_group_aggregates, join_salted

LINE_SCHEMA = f"place struct<doc: {DOC_KEY_TYPE}, line_no: int>, digest binary, segments array<long>"


def _fingerprint_lines(texts: DataFrame, bound: EditBound) -> DataFrame:
    """Return the position (``place``), 128-bit ``digest`` and ``segments`` of each non-blank line."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            doc_lines = pc.split_pattern(batch["text"], "\n")
            row_indices, line_no = enumerate_runs(doc_lines.value_lengths().to_numpy())
            positions = pa.StructArray.from_arrays(
                [batch["doc"].take(row_indices), line_no.astype("int32")],
                ["doc", "line_no"],
            )
            lines = pc.utf8_trim_whitespace(doc_lines.flatten())
            digests = pa.array(
                [
                    xxh3_128_digest(line)
                    for line in lines.cast(pa.binary()).to_numpy(False)
                ]
            )
            fingerprints = pa.record_batch(
                {
                    "place": positions,
                    "digest": digests,
                    "segments": bound.segment_keys(lines),
                }
            )
            yield fingerprints.filter(pc.not_equal(lines, ""))

    return texts.mapInArrow(fingerprint_batches, LINE_SCHEMA)


def _find_candidate_lines(distinct_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each ``line`` that shares a segment with another, with its ``place`` and ``rank`` in corpus order."""
    segments = distinct_lines.select(
        "place", explode(array_distinct("segments")).alias("segment")
    )
    shared_segments = stage(segments.groupBy("segment").count().where("count > 1"))
    positions = (
        join_group_aggregates(segments, shared_segments, ["segment"], "count", "place")
        .select("place")
        .distinct()
    )
    ranked = stage(
        positions.orderBy("place").select(
            "place.*", monotonically_increasing_id().alias("rank")
        )
    )
    positions_by_doc = ranked.groupBy("doc").agg(
        collect_list(struct("line_no", "rank")).alias("wanted")
    )

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda candidate: candidate.withField("line", lines[candidate["line_no"]]),
        )

    candidates = join_with_texts(positions_by_doc, texts).select(
        "doc", inline(evaluate_once(split("text", "\n"), attach_line_text))
    )
    return candidates.select(struct("doc", "line_no").alias("place"), "rank", "line")


def _find_near_duplicate_lines(candidates: DataFrame, bound: EditBound) -> DataFrame:
    """Return the ``place`` of each candidate line that is within the edit bound of an earlier one."""

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for line_indices, keys in bound.variant_keys(
                pc.utf8_trim_whitespace(batch["line"])
            ):
                yield pa.record_batch(
                    {"key": keys, "rank": batch["rank"].take(line_indices)}
                )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines, other_lines = (
                pc.utf8_trim_whitespace(batch[name])
                for name in ("line", "earlier_line")
            )
            yield batch.select(["place"]).filter(bound.holds(lines, other_lines))

    variants = candidates.select("rank", "line").mapInArrow(
        emit_variants, "key long, rank long"
    )
    key_stats = variants.groupBy("key").agg(
        F.min("rank").alias("earlier"), count("*").alias("n")
    )
    shared_keys = stage(key_stats.where("n > 1"))
    matched = join_group_aggregates(variants, shared_keys, ["key"], "n", "rank")
    pairs = matched.where("earlier < rank").select("rank", "earlier").distinct()
    earlier_lines = candidates.select("rank", "line").toDF("earlier", "earlier_line")
    reference_lines = stage(
        shared_keys.groupBy("earlier")
        .agg(F.sum("n").alias("n"))
        .join(earlier_lines, "earlier")
    )
    line_pairs = join_group_aggregates(
        pairs.join(candidates, "rank"), reference_lines, ["earlier"], "n", "rank"
    )
    return line_pairs.mapInArrow(verify_pairs, candidates.select("place").schema)


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
    return array_join(transform(remaining, lambda line_no: lines[line_no]), "\n")


def dedup_lines(docs: DataFrame, bound: EditBound = EditBound()) -> DataFrame:
    """Remove duplicate lines from rows of ``doc_id`` and ``text``, adding ``n_exact_lines`` and ``n_near_lines``.

    Lines are split on ``\\n`` and trimmed before comparison. A line is removed if it is an exact or near duplicate
    of any earlier line, even one that is itself removed. Lines are ordered by ``doc_id`` (nulls first) and line
    number; different texts with the same id are ordered by hash. Blank lines are always kept. A text that is null
    or loses all its lines becomes empty. Duplicate rows of a document count once and get the same result.
    """
    texts = docs.select(document_key().alias("doc"), sanitize_text().alias("text"))
    lines = stage(_fingerprint_lines(texts, bound))
    digest_aggs = (
        F.min("place").alias("place"),
        count("*").alias("copies"),
        first("segments").alias("segments"),
    )
    distinct_lines = stage(lines.groupBy("digest").agg(*digest_aggs))
    duplicate_digests = distinct_lines.where("copies > 1").select(
        "digest", "copies", col("place").alias("first_place")
    )
    exact_duplicates = join_salted(
        lines.drop("segments"), duplicate_digests, ["digest"], "copies", "place"
    ).where("place != first_place")
    near_duplicates = _find_near_duplicate_lines(
        stage(_find_candidate_lines(distinct_lines, texts)), bound
    )

    duplicates = exact_duplicates.select("place.*", lit(True).alias("is_exact")).union(
        near_duplicates.select("place.*", lit(False))
    )
    kinds = {"exact": col("is_exact"), "near": ~col("is_exact")}
    line_no_aggs = [
        collect_set(when(is_kind, col("line_no"))).alias(kind)
        for kind, is_kind in kinds.items()
    ]
    joined = pack_columns(docs, doc=document_key(), text=sanitize_text()).join(
        stage(duplicates.groupBy("doc").agg(*line_no_aggs)), "doc", "left"
    )
    deduped_text = evaluate_once(
        split("text", "\n"), lambda doc_lines: _remove_lines(doc_lines, concat(*kinds))
    )
    counts = {
        f"n_{kind}_lines": zeroifnull(array_size(kind)).cast("long") for kind in kinds
    }
    return restore_columns(
        joined,
        docs,
        text=when(isnull("exact"), col("text")).otherwise(deduped_text),
        **counts,
    )
