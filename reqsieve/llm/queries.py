"""Jobs that run each operator on a data directory with its production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from reqsieve.llm.chat_digest import digest_conversations
from reqsieve.llm.chat_format import ChatTemplate, format_conversations, text_parts
from reqsieve.llm.clustering import cluster_vectors, quantize
from reqsieve.llm.conversation_repair import repair_conversations, build_repair_report
from reqsieve.llm.exact_dedup import mark_exact_duplicates, normalized_bytes
from reqsieve.llm.frames import stage
from reqsieve.llm.jaccard_join import assign_similarity_classes
from reqsieve.llm.language_id import (
    TextModel,
    content_text,
    declared_language,
    identify_languages,
)
from reqsieve.llm.license_scan import scan_licenses
from reqsieve.llm.line_dedup import dedup_lines
from reqsieve.llm.mixing import mix_sources
from reqsieve.llm.page_differencing import extract_main_text
from reqsieve.llm.piece_codec import tokenize
from reqsieve.llm.piece_model import PieceModel, read_model_file, read_piece_model
from reqsieve.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from reqsieve.llm.token_counts import count_pieces
from reqsieve.llm.toxicity import ToxicityModel
from reqsieve.llm.urls import extract_host
from reqsieve.operators.batches import limit_arrow_batch_size
from reqsieve.operators.frames import nested_literal, spread
from reqsieve.storage import files

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<double>",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS``, raising ``MissingInputError`` with its name if it is missing."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.require(spark, f"{data_dir}/{name}.parquet", f"table {name}")
    )


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``piece_model_path``."""
    return read_piece_model(piece_model_path(tokenizer_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    extracted = extract_main_text(spread(read_table(spark, data_dir, "pages")))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id",
        "url",
        "text",
        n_chars,
        "nearest_page_id",
        "n_shared_lines",
        "n_marked_lines",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", sha2(normalized_bytes(), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    scored = ToxicityModel.fit(docs, labels.where(~held_out)).score(spread(docs))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page using a text model trained on the documents.

    Each row has either a ``doc_id`` or a ``page_id``. A document's source is used as its host, and its ``lang`` is
    only a training label, never an input to inference.
    """
    docs, pages = (
        spread(read_table(spark, data_dir, name)) for name in ("documents", "pages")
    )
    model = TextModel.fit(docs)
    html_columns = content_text("html").alias("text"), declared_language("html").alias(
        "declared"
    )
    with limit_arrow_batch_size(spark):
        texts = docs.select("doc_id", "text", col("source").alias("host")).unionByName(
            stage(
                pages.select(
                    "page_id", *html_columns, extract_host(col("url")).alias("host")
                )
            ),
            allowMissingColumns=True,
        )
        scored = stage(
            texts.withColumn("logs", model.log_likelihoods("text")).drop("text")
        )
    identified = identify_languages(
        scored, model, col("logs"), col("declared"), col("host")
    )
    return identified.select(
        "doc_id",
        "page_id",
        "language",
        "confidence",
        "text_language",
        "declared",
        "kept",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, and count the documents similar to it."""
    return assign_similarity_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, ``kept`` flag and failed quality rules."""
    evaluated = apply_quality_rules(spread(read_table(spark, data_dir, "documents")))
    failed_rules = concat_ws(",", "failed_rules").alias("failed_rules")
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", failed_rules
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return tokenize(
        spread(read_table(spark, data_dir, "documents")),
        load_piece_model(tokenizer_dir),
    ).select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that match an earlier line exactly or differ from it by one word."""
    return dedup_lines(read_table(spark, data_dir, "documents")).withColumn(
        "n_chars", length("text").cast("long")
    )


def format_text_turns(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format turns that each have a single ``text`` and count their SentencePiece tokens."""
    model = read_model_file(piece_model_path(tokenizer_dir))
    template = ChatTemplate(count_tokens=lambda text: count_pieces(text, model))
    return format_conversations(turns.withColumn("parts", text_parts("text")), template)


def chat_format(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format conversations as training text, with loss masks and token counts."""
    return format_text_turns(
        read_table(spark, data_dir, "conversations"), tokenizer_dir
    )


def chat_round_trip(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format turns that each have a single ``text``, then parse the output back and compute its digests."""
    return digest_conversations(format_text_turns(turns, tokenizer_dir))


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's cluster, squared distance, cluster and total inertia, and centroid digest."""
    centroids, assignments = cluster_vectors(
        quantize(spread(read_table(spark, data_dir, "embeddings")))
    )
    inertia = dict(assignments.groupBy("cluster").agg(F.sum("distance")).collect())
    cluster_stats = [
        {"inertia": inertia.get(i), "centroid": ",".join(map(str, centroid))}
        for i, centroid in enumerate(centroids)
    ]
    cluster = nested_literal(
        cluster_stats, "array<struct<inertia: long, centroid: string>>"
    )[col("cluster")]
    return assignments.select(
        "*",
        cluster["inertia"].alias("cluster_inertia"),
        lit(sum(inertia.values())).cast("long").alias("inertia"),
        sha2(cluster["centroid"], 256).alias("centroid_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license phrase matches (the base labels) and license notices."""
    return scan_licenses(spread(read_table(spark, data_dir, "documents"))).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def conversation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's validation errors and the minimum-cost edits that repair it."""
    return build_repair_report(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )
