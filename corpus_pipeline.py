"""Convert a table of documents into shuffled token IDs for language model training.

Each stage takes the session, the previous stage's output, and the data directory. Every stage but the last
returns exactly the columns of ``documents``. All stages accept empty input and process texts of any length
without truncation.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
)

from reqsieve.llm.frames import stage
from reqsieve.llm.language_id import UNDETERMINED, TextModel, identify_languages
from reqsieve.llm.line_dedup import dedup_lines
from reqsieve.llm.mixing import mix_sources
from reqsieve.llm.near_copies import remove_near_duplicates
from reqsieve.llm.piece_codec import tokenize
from reqsieve.llm.queries import load_piece_model, read_table
from reqsieve.storage import files

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are unlikely to be in any of the corpus's labelled languages.

    Null and empty texts are dropped, and a null ``lang`` is filled with the predicted language. A null source does
    not affect the prediction, and duplicate rows are kept or dropped together. If no document has a ``lang`` to
    train on, language filtering is skipped with a warning.
    """
    model = TextModel.fit(docs)
    if model.languages == (UNDETERMINED,):
        logging.getLogger("reqsieve").warning(
            "no document is tagged with a language, so none is rejected for its own"
        )
        return docs.select(COLUMNS).where(col("text") != "")
    identified_df = identify_languages(
        docs.select(COLUMNS), model, model.log_likelihoods("text"), host=col("source")
    )
    return (
        identified_df.where("kept")
        .withColumn("lang", coalesce("lang", "language"))
        .select(COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then drop null and whitespace-only documents.

    ``n_chars`` is recomputed. Exact duplicate rows keep their lines and are deduplicated by the next stage.
    """
    deduped_df = dedup_lines(docs.select(COLUMNS)).where(col("text").rlike(r"(?U)\S"))
    return deduped_df.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Null and empty texts form one cluster.

    Line deduplication reduces a near-duplicate to just the lines that differ. Documents that lost lines are
    therefore also compared using their original text from the ``documents`` table, if it exists.
    """
    originals_df = (
        read_table(spark, sf_dir, "documents")
        if files.exists(spark, f"{sf_dir}/documents.parquet")
        else None
    )
    return remove_near_duplicates(docs.select(COLUMNS), originals_df)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size.

    A document may be sampled several times or not at all. Copies keep the same ``doc_id``, and nulls are preserved.
    """
    return mix_sources(docs.select(COLUMNS)).select(COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ``ids`` and flag whether they decode back to the original.

    Null and empty texts produce no tokens. ``position`` increases monotonically in row order, with gaps, so
    readers can restore the order of the shuffled epoch.
    """
    round_trips = (col("decoded") == coalesce("text", lit(""))).alias("round_trips")
    encoded_df = tokenize(
        docs.select(*COLUMNS, monotonically_increasing_id().alias("position")),
        load_piece_model(),
    )
    return encoded_df.select(
        "doc_id", "lang", "source", "ids", "n_tokens", round_trips, "position"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_to_target_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
