"""Attack word lists with one payload per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct

from reqsieve.functions.draws import SEED, Draw
from reqsieve.functions.labels import XSS, is_attack
from reqsieve.functions.text import strip
from reqsieve.operators.frames import get_top_rows, with_column_evaluated_once
from reqsieve.sources.delivery import WORDLIST, get_listed_files

MAX_XSS_PAYLOADS = 20_000


def read_entries(source_files: DataFrame, wordlist_lines: DataFrame) -> DataFrame:
    """Return the distinct payloads of each attack class, with their first occurrence and number of ``copies``."""
    payload = col("payload")
    labels = (
        get_listed_files(source_files, WORDLIST)
        .where(is_attack())
        .select("file_id", "label")
    )
    source = concat(lit("wordlist_"), "label").alias("source")
    return (
        with_column_evaluated_once(
            wordlist_lines.join(labels, "file_id"), "payload", strip("line")
        )
        .where((payload != "") & ~payload.startswith("#"))
        .groupBy("payload", "label")
        .agg(
            F.min(struct("file_id", "line_no")).alias("first"),
            count("*").alias("copies"),
        )
        .select("label", "payload", source, "first.file_id", "first.line_no", "copies")
    )


def cap_xss_entries(
    entries: DataFrame, limit: int = MAX_XSS_PAYLOADS, seed: int = SEED
) -> DataFrame:
    """Uniformly downsample XSS entries to at most ``limit`` so they don't dominate the corpus."""
    is_xss = col("label") == XSS
    sampled_xss = get_top_rows(
        entries.where(is_xss),
        limit,
        Draw.of(col("payload"), "wordlist", seed).bits,
        "payload",
    )
    return sampled_xss.unionByName(entries.where(~is_xss))
