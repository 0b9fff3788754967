"""Parse and checksum formatted conversations to verify that the chat template round-trips exactly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    size,
    transform,
)

from reqsieve.llm.chat_format import extract_loss_texts, parse_turns
from reqsieve.llm.segments import merge_segments


def digest_conversations(segments_df: DataFrame) -> DataFrame:
    """Return each conversation's totals and SHA-256 digests of its turns and the text selected by its loss mask.

    Each turn is hashed as its role and its text, both followed by a newline.
    """
    formatted = col("formatted")
    parsed_cols = {
        "turns": parse_turns(formatted),
        "learnt": array_join(extract_loss_texts(formatted, col("loss_spans")), ""),
    }
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    hash_inputs = {
        "turns_sha256": array_join(serialized_turns, ""),
        "loss_sha256": col("learnt"),
    }
    counts = {
        "n_turns": size("turns"),
        "loss_chars": length("learnt"),
        "formatted_chars": length(formatted),
        "n_attachments": size("attachments"),
        "n_tokens": col("n_tokens"),
    }
    parsed_df = segments_df.withColumns(parsed_cols).withColumns(
        hash_inputs | {name: counts[name].cast("long") for name in counts}
    )
    return merge_segments(parsed_df, list(counts), list(hash_inputs)).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        *list(counts)[2:]
    )
