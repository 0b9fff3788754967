"""Incremental upserts into the stored corpus and verdict tables."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, when

from reqsieve.functions.times import utc_month
from reqsieve.operators.curation import keep_first_occurrence, filter_usable
from reqsieve.operators.frames import collect_at_most
from reqsieve.operators.joins import prefilter_by_keys
from reqsieve.operators.numbering import with_row_id
from reqsieve.operators.traffic import latest_review, verdicts
from reqsieve.storage.incremental import (
    STORED,
    AppendLog,
    KeyedTable,
    id_range_bucket_expr,
)
from reqsieve.storage.releases import Releases
from reqsieve.storage.workspace import materialize

DEDUP_KEY = ("payload", "label")
CORPUS_SCHEMA = "row_id long, payload string, label string, source string"
VERDICT_SCHEMA = "request_id long, review_id long, reviewed_at timestamp, label string"
REVIEWED_SOURCE = "reviewed_live_traffic"
MAX_INCREMENTAL_BATCHES = 100_000


def _iter_incremental_batches(
    releases: Releases, df: DataFrame, id_column: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield unprocessed rows as one batch per ``period``, oldest first, each with a unique batch id.

    A write-ahead log tracks the ids of all ingested rows. Each batch is logged with its rows before it is
    yielded, and the latest entry is always replayed, so a failure between the two steps loses no data.
    """
    batch_log = AppendLog(
        releases.nested("ledger"),
        f"{id_column} long",
        [id_column],
        bucket_by=id_range_bucket_expr(id_column),
    )

    def read_latest_batch() -> tuple[str, DataFrame]:
        entry = batch_log.releases.latest()
        return f"entry-{entry.number}", entry.spark.read.schema(df.schema).parquet(
            entry.path("changes")
        )

    if batch_log.releases.latest():
        yield read_latest_batch()
        new_ids_df = materialize(
            df.select(id_column).join(batch_log.matching(df), id_column, "left_anti")
        )
        df = prefilter_by_keys(df, new_ids_df, new_ids_df.count(), id_column).join(
            new_ids_df, id_column, "left_semi"
        )
    df = materialize(df, "period")
    for (period,) in sorted(
        collect_at_most(
            df.select("period").distinct(), MAX_INCREMENTAL_BATCHES, "deliveries"
        )
    ):
        batch_log.append(df.where(col("period") == period))
        yield read_latest_batch()


def merge_collections(releases: Releases, payloads: DataFrame) -> DataFrame:
    """Upsert new raw rows into the stored corpus, one UTC month at a time, keeping published ids stable."""
    corpus = KeyedTable(
        releases,
        f"{CORPUS_SCHEMA}, added_in date, copies long, last_seen timestamp",
        DEDUP_KEY,
    )
    preserved_cols = [
        max_by(name, STORED).alias(name) for name in ("row_id", "source", "added_in")
    ]
    merge_exprs = [
        *preserved_cols,
        F.sum("copies").alias("copies"),
        F.max("last_seen").alias("last_seen"),
    ]
    for batch_id, batch_df in _iter_incremental_batches(
        releases, payloads.withColumn("period", utc_month("collected_at")), "row_id"
    ):
        deduped_df = keep_first_occurrence(
            filter_usable(batch_df),
            added_in=F.min("period"),
            last_seen=F.max("collected_at"),
        )
        corpus.upsert(batch_id, deduped_df, merge_exprs)
    return corpus.read()


def merge_reviews(
    releases: Releases, request_reviews: DataFrame, period: Column
) -> DataFrame:
    """Upsert new reviews, one ``period`` at a time, into a stored table of each request's current verdict.

    The result is independent of batching and arrival order: each review counts once, and the verdict comes
    from the latest review by event time.
    """
    schema = f"{VERDICT_SCHEMA}, n_reviews long, disputed boolean"
    table = KeyedTable(
        releases, schema, ["request_id"], bucket_by=id_range_bucket_expr("request_id")
    )
    merge_exprs = [
        *map(latest_review, ("review_id", "reviewed_at", "label")),
        F.sum("n_reviews").alias("n_reviews"),
        (F.max("disputed") | (F.min("label") != F.max("label"))).alias("disputed"),
    ]
    for batch_id, batch_df in _iter_incremental_batches(
        releases, request_reviews.withColumn("period", period), "review_id"
    ):
        table.upsert(batch_id, verdicts(batch_df), merge_exprs)
    return table.read()


def open_reviewed_corpus(releases: Releases) -> AppendLog:
    """Open the deduplicated, append-only reviewed corpus."""
    return AppendLog(releases, f"{CORPUS_SCHEMA}, copies long", DEDUP_KEY)


def merge_errors(corpus: AppendLog, errors: DataFrame) -> DataFrame:
    """Append the confirmed errors missing from the corpus and return all errors with their ``action``.

    New rows get ids above the current maximum, ordered by ``first_request_id``. The merge is idempotent: a
    (payload, label) pair inserted by an earlier merge is still reported as inserted, and isn't added again.
    """
    existing_df = corpus.read()
    action = when(col("source") != REVIEWED_SOURCE, "known").otherwise("inserted")
    actions_df = materialize(
        errors.join(
            existing_df.select(*DEDUP_KEY, "source"), list(DEDUP_KEY), "left"
        ).withColumn("action", action)
    )
    next_id = coalesce(existing_df.agg(F.max("row_id") + 1).scalar(), lit(0))
    inserts_df = with_row_id(
        actions_df.where(isnull("source")), ["first_request_id"]
    ).select(
        (col("row_id") + next_id).alias("row_id"),
        *DEDUP_KEY,
        lit(REVIEWED_SOURCE).alias("source"),
        col("n_requests").alias("copies"),
    )
    corpus.append(inserts_df)
    return actions_df.drop("source")
