"""Stage 2: clean and deduplicate the corpus, then augment it with variants of sampled attacks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from reqsieve.functions.draws import SEED
from reqsieve.functions.labels import LABELS, has_valid_label
from reqsieve.functions.text import is_long_enough
from reqsieve.operators.curation import (
    clean_payloads,
    keep_first_occurrence,
    with_defaults,
)
from reqsieve.operators.sampling import ATTACK_SAMPLE_SHARE, attack_sample_condition
from reqsieve.operators.variants import with_variants
from reqsieve.storage.buckets import Buckets
from reqsieve.storage.releases import Release


@dataclass(frozen=True)
class CurateSettings:
    """The fraction of attacks to generate variants for, and the sampling seed."""

    variant_share: float = ATTACK_SAMPLE_SHARE
    seed: int = SEED


def _label_totals(suffix: str, row_count: Column) -> dict[str, Column]:
    conditions = {label: col("label") == label for label in LABELS} | {
        "other_label": ~has_valid_label()
    }
    return {
        f"{name}_{suffix}": F.sum(when(condition, row_count))
        for name, condition in conditions.items()
    }


def _row_id() -> Column:
    return col("origin_id") * 10 + col("variant_no")


def curate(
    release: Release,
    payloads_df: DataFrame,
    settings: CurateSettings = CurateSettings(),
    buckets: Buckets | None = None,
) -> DataFrame:
    """Write ``corpus`` (origin_id, variant_no, payload, label, source, drawn).

    Variants are not cleaned again, because their encodings must be preserved. If ``buckets`` is given, the corpus
    also includes the ``row_id`` used by ``read_curated_corpus`` as its bucket key.
    """
    copies = col("copies")
    meets_min_length = is_long_enough("payload")
    deduped_df = release.write_counted(
        "distinct_texts",
        keep_first_occurrence(clean_payloads(with_defaults(payloads_df))),
        rows_in=F.sum(copies),
        **_label_totals("before", copies),
        removed_short=F.sum(when(~meets_min_length, copies)),
        removed_duplicates=F.sum(when(meets_min_length, copies - 1)),
    ).where(meets_min_length)
    deduped_df = deduped_df.withColumn(
        "drawn",
        attack_sample_condition(deduped_df, settings.variant_share, settings.seed),
    )
    # Originals have the lowest variant number, so they take precedence over identical variants.
    first_occurrence = F.min(
        struct("variant_no", col("row_id").alias("origin_id"), "source", "drawn")
    ).alias("first")
    curated_df = (
        with_variants(deduped_df, only_where=col("drawn"))
        .groupBy("payload", "label")
        .agg(first_occurrence, count("*").alias("spellings"))
        .select(
            "first.origin_id",
            "first.variant_no",
            "payload",
            "label",
            "first.source",
            "first.drawn",
            "spellings",
        )
    )
    return release.write_counted(
        "corpus",
        curated_df.withColumn("row_id", _row_id()) if buckets else curated_df,
        buckets=buckets,
        removed_duplicate_variants=F.sum(col("spellings") - 1),
        variants=count_if(col("variant_no") > 0),
        **_label_totals("after", lit(1)),
        rows_out=count("*"),
    ).drop("spellings")


def read_curated_corpus(release: Release) -> DataFrame:
    """Read the curated corpus with a unique ``row_id``: the origin ID followed by the variant digit."""
    corpus_df = release.read("corpus")
    row_id = "row_id" if "row_id" in corpus_df.columns else _row_id().alias("row_id")
    return corpus_df.select(row_id, "payload", "label", "source")
