"""Reconstruct requests from captured HTTP traffic, in parallel even within one large file.

A *block* is a blank line plus the lines up to the next one. Headers end only at a blank line, so a
block starts at most one request. The only state carried between blocks is the ``awaited`` flag:
whether a body is expected. If set, the block's first content line is that body, whatever it contains.

Files are split into chunks of consecutive line numbers. Windows are partitioned by chunk; the state
carried over from earlier chunks is computed from one summary row per chunk and joined back.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    shiftright,
    split_part,
    struct,
    when,
)

from reqsieve.functions.text import SPACE, null_to_empty, strip
from reqsieve.sources.delivery import HTTP_LOG, get_listed_files
from reqsieve.storage.workspace import materialize

HTTP_METHODS = ("GET", "POST", "PUT", "DELETE", "PATCH", "HEAD", "OPTIONS")
CHUNK_BITS = 17

_REQUEST_LINE = rf"\A(?:{'|'.join(HTTP_METHODS)}) "
_LENGTH_HEADER = r"\A(?i)content-length:"
_POSITIVE_LENGTH_HEADER = rf"{_LENGTH_HEADER}{SPACE}*+\+?0*+[1-9][0-9]*+\z"
_CHUNK_KEY = ["file_id", "chunk"]


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _ordered_chunk_window() -> WindowSpec:
    return Window.partitionBy("file_id").orderBy("chunk")


def _assign_blocks(lines: DataFrame, chunk_bits: int) -> DataFrame:
    """Add ``block``, the number of the latest blank line, and ``leads``, which flags the line right after it."""
    chunk = shiftright("line_no", chunk_bits).alias("chunk")
    lines = lines.select("file_id", "line_no", strip("line").alias("text"), chunk)
    blank_line_no = when(col("text") == "", col("line_no"))
    preceding_window = _preceding_rows_window(_ordered_chunk_window())
    boundary_state = lines.groupBy(_CHUNK_KEY).agg(
        F.max(F.max(blank_line_no)).over(preceding_window).alias("blank_before"),
        F.max(F.max("line_no")).over(preceding_window).alias("line_before"),
    )
    line_window = Window.partitionBy(_CHUNK_KEY).orderBy("line_no")
    running_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_line = coalesce(lag("line_no").over(line_window), "line_before")
    return (
        lines.join(boundary_state, _CHUNK_KEY)
        .withColumns(
            {
                "block": coalesce(
                    F.max(blank_line_no).over(running_window), "blank_before"
                ),
                "previous": previous_line,
            }
        )
        .withColumn("leads", coalesce(col("previous") == col("block"), lit(False)))
    )


def _summarise_blocks(lines: DataFrame, chunk_bits: int) -> DataFrame:
    """Return one row per block, with its request for each initial state and its effect on the ``awaited`` flag."""
    text = col("text")
    line_no = col("line_no")
    is_first_line = col("leads")
    target = split_part(text, lit(" "), lit(2)).alias("target")
    relevant_lines = lines.select(
        "file_id",
        "block",
        "line_no",
        "leads",
        when(is_first_line, text).alias("lead"),
        when(text.rlike(_REQUEST_LINE), struct(line_no, target)).alias("request"),
        when(text.rlike(_LENGTH_HEADER), text.rlike(_POSITIVE_LENGTH_HEADER)).alias(
            "positive"
        ),
    ).where("leads OR line_no = block OR request IS NOT NULL OR positive IS NOT NULL")
    last_length_line = F.max(when(col("positive").isNotNull(), line_no))
    blocks = relevant_lines.groupBy("file_id", "block").agg(
        F.min(line_no).alias("first_line"),
        null_to_empty(F.max("lead")).alias("lead"),
        F.min("request").alias("if_idle"),
        F.min(when(~is_first_line, col("request"))).alias("if_awaited"),
        when(
            F.max(when(col("positive"), line_no)) == last_length_line, last_length_line
        ).alias("announced_at"),
    )
    # Consuming a block's first line as the previous body can remove its own body, but never add one.
    # So a block either sets the flag to a constant or toggles it.
    has_body_if_idle = _has_body(col("if_idle"))
    has_body_if_awaited = _has_body(col("if_awaited"))
    return blocks.withColumns(
        {
            "chunk": shiftright("first_line", chunk_bits),
            "sets": when(
                has_body_if_idle == has_body_if_awaited, has_body_if_idle.cast("long")
            ),
            "flips": (has_body_if_idle != has_body_if_awaited).cast("long"),
        }
    )


def _has_body(request: Column) -> Column:
    return coalesce(col("announced_at") > request["line_no"], lit(False))


def _propagate_body_state(
    transitions: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add ``awaited``, the flag before each transition: its last set value plus later toggles, modulo 2."""
    preceding_window = _preceding_rows_window(window)
    last_anchor = coalesce(
        last("anchor", ignorenulls=True).over(preceding_window), initial_state
    )
    return (
        transitions.withColumn(
            "flips_before", coalesce(F.sum("flips").over(preceding_window), lit(0))
        )
        .withColumn("anchor", col("sets") - col("flips_before"))
        .withColumn("awaited", (last_anchor + col("flips_before")) % 2)
    )


def parse_requests(lines: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Return ``file_id, line_no, payload`` per request; the payload is its target followed by its body."""
    blocks = materialize(
        _summarise_blocks(_assign_blocks(lines, chunk_bits), chunk_bits)
    )
    block_window = Window.partitionBy(_CHUNK_KEY).orderBy("first_line")
    # A whole chunk is also a state transition: it may set the flag, then toggles it zero or more times.
    last_anchor = max_by("anchor", when(col("anchor").isNotNull(), col("first_line")))
    chunks = (
        _propagate_body_state(blocks, block_window, lit(0))
        .groupBy(_CHUNK_KEY)
        .agg(
            last_anchor.alias("sets"),
            F.sum("flips").alias("flips"),
            min_by("lead", "first_line").alias("lead"),
        )
    )
    boundary_state = _propagate_body_state(
        chunks, _ordered_chunk_window(), lit(0)
    ).select(
        *_CHUNK_KEY,
        col("awaited").alias("on_entry"),
        lead("lead").over(_ordered_chunk_window()).alias("lead_after"),
    )
    request = when(col("awaited") == 1, col("if_awaited")).otherwise(col("if_idle"))
    body = when(_has_body(request), col("next_lead"))
    return (
        _propagate_body_state(
            blocks.join(boundary_state, _CHUNK_KEY), block_window, col("on_entry")
        )
        .withColumn(
            "next_lead", coalesce(lead("lead").over(block_window), "lead_after")
        )
        .where(request.isNotNull())
        .select(
            "file_id",
            request["line_no"].alias("line_no"),
            strip(concat_ws(" ", request["target"], body)).alias("payload"),
        )
    )


def read_requests(source_files: DataFrame, http_log_lines: DataFrame) -> DataFrame:
    """Return the requests in the listed logs, with each file's ``label`` and its name as ``source``."""
    labels = get_listed_files(source_files, HTTP_LOG).select(
        "file_id", "label", col("file_name").alias("source")
    )
    return parse_requests(http_log_lines).join(labels, "file_id")
