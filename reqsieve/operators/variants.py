"""Generate obfuscated variants of attack payloads and detect variants already present in a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    min_by,
    posexplode,
    when,
)

from reqsieve.functions.labels import source_or_unknown
from reqsieve.functions.variants import generate_variants
from reqsieve.operators.components import connected_components
from reqsieve.operators.curation import clean_payloads
from reqsieve.operators.frames import explode_records
from reqsieve.operators.joins import join_salted
from reqsieve.operators.sampling import TEST, TRAIN, VAL
from reqsieve.storage.workspace import materialize

VARIANT_SUFFIX = "_obfuscated"


def with_variants(df: DataFrame, only_where: Column | None = None) -> DataFrame:
    """Return each row as ``variant_no`` 0, plus its obfuscated variants that differ from the original.

    ``only_where`` restricts which attack rows are expanded. If there is a ``source`` column,
    ``VARIANT_SUFFIX`` is appended to it for variant rows.
    """
    payload = col("payload")
    is_original = col("variant_no") == 0
    label = col("label") if only_where is None else when(only_where, col("label"))
    candidates = concat(
        array(payload), coalesce(generate_variants(payload, label), array())
    )
    expanded = (
        df.select("*", posexplode(candidates).alias("variant_no", "spelling"))
        .where(is_original | (col("spelling") != payload))
        .withColumn("payload", col("spelling"))
        .drop("spelling")
    )
    if "source" not in df.columns:
        return expanded
    variant_source = concat(source_or_unknown(), lit(VARIANT_SUFFIX))
    return expanded.withColumn(
        "source", when(is_original, col("source")).otherwise(variant_source)
    )


def variants_of(df: DataFrame) -> DataFrame:
    """Return only the obfuscated variants of each row, numbered from 1."""
    return with_variants(df).where(col("variant_no") > 0)


def distinct_texts(df: DataFrame) -> DataFrame:
    """Deduplicate non-null payloads per label, returning the lowest ``row_id`` and the row count as ``copies``."""
    grouped = df.where(col("payload").isNotNull()).groupBy("payload", "label")
    return grouped.agg(F.min("row_id").alias("row_id"), count("*").alias("copies"))


def _build_variant_edges(nodes: DataFrame) -> DataFrame:
    variants = variants_of(nodes).select("payload", "label", col("node").alias("a"))
    return variants.join(nodes, ["payload", "label"]).select(
        "a", col("node").alias("b")
    )


def _build_cleaned_text_edges(nodes: DataFrame) -> DataFrame:
    """Build an edge from each node to the lowest node with the same cleaned payload, regardless of label."""
    cleaned = clean_payloads(nodes).select("payload", col("node").alias("a"))
    min_nodes = materialize(
        cleaned.groupBy("payload")
        .agg(F.min("a").alias("b"), count("*").alias("n"))
        .where("n > 1")
    )
    return (
        join_salted(cleaned, min_nodes, ["payload"], size="n", row_key="a")
        .where("a != b")
        .select("a", "b")
    )


def cluster_near_duplicates(df: DataFrame, once_cleaned: bool = False) -> DataFrame:
    """Assign each row with a non-null payload to a family: a connected component of duplicates and variants.

    With ``once_cleaned``, payloads that are equal after cleaning are also linked, even across labels. A family
    takes its id and ``family_label`` from the row with the lowest ``row_id``. Exact duplicates share one node,
    and a node has at most nine outgoing edges, so the graph is linear in the number of distinct payloads.
    """
    df = df.select("row_id", "payload", "label")
    nodes = materialize(distinct_texts(df).withColumnRenamed("row_id", "node"))
    edges = (
        _build_variant_edges(nodes).union(_build_cleaned_text_edges(nodes))
        if once_cleaned
        else _build_variant_edges(nodes)
    )
    members = materialize(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    family_stats = members.groupBy("component").agg(
        F.min("node").alias("family_id"),
        min_by("label", "node").alias("family_label"),
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_texts"),
    )
    assigned = join_salted(
        df, members, ["payload", "label"], size="copies", row_key="row_id"
    )
    enriched = join_salted(
        assigned, family_stats, ["component"], size="n_rows", row_key="row_id"
    )
    return enriched.select(
        "row_id", "label", "family_id", "n_rows", "n_texts", "family_label"
    )


def measure_split_leakage(df: DataFrame) -> DataFrame:
    """Count held-out rows with an exact or near duplicate in training, per model version, split and label.

    Training and held-out rows are matched by aggregating on the payload and then on the cleaned
    payload. Avoiding a join prevents row explosion when a payload is heavily duplicated on both sides.
    """
    group_keys = ["model_version", "label"]
    held_out = (VAL, TEST)
    is_train = col("split") == TRAIN
    is_variant = col("variant_no") > 0
    in_train = col("trained")
    in_variants = col("respelled")
    by_text = (
        with_variants(
            df.where(col("payload").isNotNull()).select(
                *group_keys, "split", "payload"
            ),
            is_train,
        )
        .groupBy("payload", *group_keys)
        .agg(
            F.max(is_train & ~is_variant).alias("trained"),
            F.max(is_variant).alias("respelled"),
            *[count_if(col("split") == split).alias(split) for split in held_out],
        )
        .where(in_train | (col(VAL) + col(TEST) > 0))
    )
    match_kinds = {
        "same": in_train,
        "variant": ~in_train & in_variants,
        "other": ~in_train & ~in_variants,
    }
    counts = [
        F.sum(col(split) * condition.cast("long")).alias(f"{split}_{kind}")
        for split in held_out
        for kind, condition in match_kinds.items()
    ]
    by_cleaned_text = (
        clean_payloads(by_text)
        .groupBy("payload", *group_keys)
        .agg(F.max(in_train).alias("trained"), *counts)
    )
    per_split = (
        {"split": split} | {kind: col(f"{split}_{kind}") for kind in match_kinds}
        for split in held_out
    )
    return (
        by_cleaned_text.select(*group_keys, in_train, explode_records(per_split))
        .groupBy("model_version", "split", "label")
        .agg(
            F.sum(col("same") + col("variant") + col("other")).alias("n_rows"),
            F.sum("same").alias("n_same"),
            F.sum("variant").alias("n_variant"),
            F.sum(col("other") * in_train.cast("long")).alias("n_cleaned"),
            F.sum(col("other") * (~in_train).cast("long")).alias("n_unseen"),
        )
        .where(col("n_rows") > 0)
    )
