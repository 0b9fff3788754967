"""Augment the training data with synthetic rows and obfuscated attack variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from reqsieve.functions.draws import SEED, Draw
from reqsieve.functions.labels import SQLI, XSS, is_attack
from reqsieve.functions.requests import sample_context, embed_in_context
from reqsieve.operators.frames import spread
from reqsieve.operators.sampling import (
    ATTACK_SAMPLE_SHARE,
    benign_shortfall,
    attack_sample_condition,
    count_rows_by_label,
)
from reqsieve.operators.variants import cluster_near_duplicates, variants_of
from reqsieve.reports import publish_summary
from reqsieve.sources.synthetic import (
    BENIGN_ROWS,
    TEMPLATE_TABLES,
    XSS_ROWS,
    load_templates,
)
from reqsieve.sources.tables import read_table
from reqsieve.storage.releases import Releases


def _read_texts_with_label(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return read_table(spark, data_dir, "payloads").where(
        (col("label") == label) & col("payload").isNotNull()
    )


def generate_benign_traffic(
    spark: SparkSession, data_dir: str, n_rows: int = BENIGN_ROWS, seed: int = SEED
) -> DataFrame:
    """Generate benign requests containing quotes, tags and SQL keywords to reduce false positives."""
    return load_templates(spark, data_dir).generate_benign(n_rows, seed)


def generate_xss_by_category(
    spark: SparkSession,
    data_dir: str,
    n_rows: int = XSS_ROWS,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Generate XSS training payloads, evenly distributed across the template categories."""
    generated = load_templates(spark, data_dir).generate_xss(n_rows, seed)
    releases = Releases.of_job(spark, "generate_xss_by_category", out_dir)
    publish_summary(
        releases, "generated rows per category", generated.groupBy("source").count()
    )
    return generated


def top_up_benign(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate the additional benign rows needed to match the number of attack rows.

    The release is itself a data directory, containing the augmented corpus and the templates used.
    """
    payloads = read_table(spark, data_dir, "payloads")
    counts = count_rows_by_label(payloads)
    shortfall = benign_shortfall(counts)
    generated = load_templates(spark, data_dir).generate_benign(
        shortfall, seed, f"top-up at {sum(counts.values())}"
    )
    row_id = payloads.agg(F.max("row_id")).scalar() + col("gen_id") + 1
    new_rows = generated.withColumns(
        {"row_id": row_id, "collected_at": current_timestamp()}
    )
    with Releases.of_job(spark, "top_up_benign", out_dir).publish() as release:
        release.write(
            "payloads.parquet", payloads.unionByName(new_rows.select(payloads.columns))
        )
        for name in TEMPLATE_TABLES:
            release.write(f"{name}.parquet", read_table(spark, data_dir, name))
        release.report["added_rows"] = shortfall
    return generated


def wrap_request_context(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Randomly embed each XSS payload in a query string, form or path, or leave it unchanged."""
    draw = Draw.of(col("row_id"), "request context", seed)
    df = _read_texts_with_label(spark, data_dir, XSS).withColumn(
        "context", sample_context(draw)
    )
    return df.select(
        "row_id",
        "context",
        embed_in_context(col("payload"), col("context"), draw).alias("payload"),
    )


def sample_attacks(
    spark: SparkSession,
    data_dir: str,
    share: float = ATTACK_SAMPLE_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Deterministically sample an exact fraction of the attack rows."""
    payloads = read_table(spark, data_dir, "payloads")
    return payloads.where(attack_sample_condition(payloads, share, seed)).select(
        "row_id", "payload", "label", "source"
    )


def _build_variants(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    variants = variants_of(spread(_read_texts_with_label(spark, data_dir, label)))
    return variants.select("row_id", "variant_no", "payload", "source")


def sqli_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Obfuscate each SQL injection payload by varying case, whitespace, encoding and trailing comments."""
    return _build_variants(spark, data_dir, SQLI)


def xss_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Obfuscate each XSS payload by varying case, escaping, tags and decoy markup."""
    return _build_variants(spark, data_dir, XSS)


def variant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster attack rows that are variants of one another so they can be assigned to the same split."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "payloads").where(is_attack())
    ).drop("family_label")
