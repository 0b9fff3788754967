"""Validate, clean, deduplicate and profile a labelled corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    min_by,
    when,
)

from reqsieve.functions.labels import (
    LABELS,
    count_per_label,
    has_valid_label,
    encode_label,
    source_or_unknown,
)
from reqsieve.functions.numbers import percentage
from reqsieve.functions.text import clean_text, is_long_enough, null_to_empty, strip
from reqsieve.operators.frames import explode_records, with_column_evaluated_once

# 2**15 registers give a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15


def validate(payloads: DataFrame) -> DataFrame:
    """Strip each payload and add its ``label_num`` and validation ``outcome``."""
    outcome = (
        when(col("payload").isNull(), "null_payload")
        .when(~is_long_enough("payload"), "too_short")
        .when(has_valid_label(), "ok")
        .otherwise("bad_label")
    )
    stripped = with_column_evaluated_once(payloads, "payload", strip("payload"))
    return stripped.withColumns({"outcome": outcome, "label_num": encode_label()})


def filter_labelled(payloads: DataFrame) -> DataFrame:
    """Keep rows with one of the three valid labels, leaving payloads unchanged."""
    return payloads.where(has_valid_label())


def clean_payloads(df: DataFrame) -> DataFrame:
    """Replace ``payload`` with its cleaned text, converting nulls to empty strings."""
    return with_column_evaluated_once(
        df, "payload", clean_text(null_to_empty("payload"))
    )


def filter_usable(payloads: DataFrame) -> DataFrame:
    """Clean labelled payloads, keep those that meet the minimum length, and default missing sources to unknown."""
    return (
        clean_payloads(filter_labelled(payloads))
        .where(is_long_enough("payload"))
        .withColumn("source", source_or_unknown())
    )


def first_occurrence_aggregates() -> list[Column]:
    """Return aggregate expressions for the lowest ``row_id`` and that row's ``source``."""
    return [F.min("row_id").alias("row_id"), min_by("source", "row_id").alias("source")]


def keep_first_occurrence(df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the first row per payload and label, with its occurrence count (``copies``) and any extra aggregates.

    Uses an aggregation rather than a window so that frequent payloads are combined map-side before the shuffle.
    """
    aliased_aggs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    deduplicated = df.groupBy("payload", "label").agg(
        *first_occurrence_aggregates(), count("*").alias("copies"), *aliased_aggs
    )
    return deduplicated.select(
        "row_id", "payload", "label", "source", "copies", *extra_aggs
    )


def deduplicate(payloads: DataFrame) -> DataFrame:
    """Apply ``filter_usable`` and keep the first row for each cleaned payload and label."""
    return keep_first_occurrence(filter_usable(payloads))


def with_defaults(payloads: DataFrame) -> DataFrame:
    """Default missing payloads and labels to empty strings, and missing sources to unknown."""
    defaults = {
        "payload": null_to_empty("payload"),
        "label": null_to_empty("label"),
        "source": source_or_unknown(),
    }
    return payloads.withColumns(defaults)


def compute_curation_funnel(payloads: DataFrame) -> DataFrame:
    """Count input, too-short, duplicate and retained rows per label and source."""
    df = with_defaults(payloads)
    # Group short payloads by source too, since they are counted per source rather than deduplicated.
    short_source = when(~is_long_enough("payload"), col("source")).alias("short_in")
    is_short = col("short_in").isNotNull()
    groups = (
        clean_payloads(df)
        .groupBy("payload", "label", short_source)
        .agg(*first_occurrence_aggregates(), count("*").alias("copies"))
    )
    outcome_counts = groups.select(
        "label",
        "source",
        when(is_short, col("copies")).alias("n_short"),
        (~is_short).cast("long").alias("n_kept"),
    )
    totals = (
        df.select("label", "source", lit(1).alias("n_in"))
        .unionByName(outcome_counts, allowMissingColumns=True)
        .fillna(0)
        .groupBy("label", "source")
        .agg(*[F.sum(name).alias(name) for name in ("n_in", "n_short", "n_kept")])
    )
    return totals.selectExpr(
        "label",
        "source",
        "n_in",
        "n_short",
        "n_in - n_short - n_kept AS n_duplicate",
        "n_kept",
    )


def find_conflicting_labels(payloads: DataFrame) -> DataFrame:
    """Return cleaned payloads that have more than one label, with row counts per label."""
    n_labels = sum((col(f"n_{label}") > 0).cast("int") for label in LABELS)
    return (
        filter_usable(payloads)
        .groupBy("payload")
        .agg(
            *count_per_label(),
            count_distinct("source").alias("n_sources"),
            F.min("row_id").alias("first_row_id"),
        )
        .where(n_labels > 1)
    )


def compute_label_balance(df: DataFrame) -> DataFrame:
    """Return exactly three rows: each label's count and percentage, and whether benign rows are the minority."""
    records = (
        {"label": label, "label_num": label_num, "n_rows": col(f"n_{label}")}
        for label_num, label in enumerate(LABELS)
    )
    counts = df.agg(*count_per_label()).select("*", explode_records(records))
    n_attacks = col("n_sqli") + col("n_xss")
    n_benign = col("n_benign")
    pct = percentage(col("n_rows"), n_attacks + n_benign).alias("pct")
    return counts.select(
        "label",
        "label_num",
        "n_rows",
        pct,
        (n_benign < n_attacks).alias("benign_minority"),
    )


def profile_sources(payloads: DataFrame) -> DataFrame:
    """Return each source's row counts by label, distinct raw payload count and percentage of the corpus."""
    source_stats = payloads.groupBy(source_or_unknown()).agg(
        count("*").alias("n_rows"),
        *count_per_label(),
        count_if(~has_valid_label()).alias("n_invalid"),
        count_distinct("payload").alias("n_texts"),
    )
    return source_stats.withColumn(
        "pct", percentage(col("n_rows"), payloads.groupBy().count().scalar())
    )


def estimate_distinct(payloads: DataFrame) -> DataFrame:
    """Estimate the number of distinct usable payloads per source and per label with HyperLogLog.

    Only sketches are shuffled. Each label's sketch is the union of its per-source sketches.
    """
    # The sketch skips empty values, but usable payloads are never empty.
    sketches = (
        filter_usable(payloads)
        .groupBy("label", "source")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("payload", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    scopes = explode_records(
        [{"scope": "source", "source": col("source")}, {"scope": "label", "source": ""}]
    )
    estimate = least(hll_sketch_estimate(hll_union_agg("sketch")), F.sum("n_rows"))
    return (
        sketches.select("label", "n_rows", "sketch", scopes)
        .groupBy("scope", "label", "source")
        .agg(F.sum("n_rows").alias("n_rows"), estimate.alias("est_distinct"))
    )
