"""Split a CSV file for parallel parsing, allowing for quoted line breaks and an unknown encoding.

The task that reads a file only splits its bytes into *chunks*. Each chunk is then validated and summarised
independently, once per possible initial parser state. A prefix scan over a file's small summaries resolves the
actual state, which gives the offset of each chunk's first record and the number of preceding records. The file is
then split again at those offsets into *runs* of complete records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    element_at,
    encode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    right,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from reqsieve.functions.text import is_utf8
from reqsieve.operators.frames import (
    evaluate_once,
    explode_records,
    record,
    with_column_evaluated_once,
)
from reqsieve.sources import csv_syntax as syntax
from reqsieve.sources.csv_syntax import BYTEWISE_ENCODING, LATIN1, UTF8
from reqsieve.storage.workspace import materialize

CHUNK_BYTES = 4 << 20
RUN_KEY = ["file_id", "records_before"]

# Parser states, each with a two-character, single-record prefix that puts the parser in that state. The position
# after a closing quote counts as FIELD_START: in both cases, only a quote character enters quoted mode.
BETWEEN_RECORDS, FIELD_START, IN_BARE_FIELD, IN_QUOTES = range(4)
PARSER_STATE_PREFIXES = ("x\n", "x,", "xx", '"x')


def _split_into_chunks(files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per file and ``chunk_no`` with the chunk's ``content``; ``is_whole`` flags single-chunk files.

    Each boundary moves past up to three continuation bytes, so it never splits a UTF-8 character.
    A file is therefore valid UTF-8 if and only if all its chunks are.
    """

    def split_content(content: Column) -> Column:
        size = octet_length(content).cast("long")

        def start_offset(chunk_no: Column) -> Column:
            boundary = least(chunk_no * chunk_bytes, size).cast("int")
            continuation = regexp_extract(
                decode(substring(content, boundary + 1, 3), BYTEWISE_ENCODING),
                r"\A[\x80-\xBF]*",
                0,
            )
            return when(chunk_no == 0, 0).otherwise(boundary + length(continuation))

        last_chunk_no = floor(greatest(size - 1, lit(0)) / chunk_bytes)
        chunk_numbers = sequence(lit(0).cast("long"), last_chunk_no)
        return transform(
            chunk_numbers,
            lambda i: substring(
                content, start_offset(i) + 1, start_offset(i + 1) - start_offset(i)
            ),
        )

    flagged_files = files.withColumn(
        "is_whole", zeroifnull(octet_length("content")) <= chunk_bytes
    )
    chunks = posexplode(evaluate_once(col("content"), split_content)).alias(
        "chunk_no", "content"
    )
    return flagged_files.select(*flagged_files.drop("content").columns, chunks)


def _summarise_chunk(text: Column) -> Column:
    """Return a state-prefixed chunk's final ``state``, the ``n_records`` starting in it and the first's ``offset``."""

    def summarise_records(records: Column) -> Column:
        last_record = element_at(records, -1)
        state = (
            when(~syntax.has_closed_quotes(last_record), IN_QUOTES)
            .when(text.endswith("\n") | text.endswith("\r"), BETWEEN_RECORDS)
            .when(
                syntax.has_closed_quotes(concat(last_record, lit('"'))), IN_BARE_FIELD
            )
            .otherwise(FIELD_START)
        )
        offset = syntax.second_record_offset(text) - len(PARSER_STATE_PREFIXES[0])
        return record(
            {"state": state, "n_records": F.size(records) - 1, "offset": offset}
        )

    return evaluate_once(syntax.extract_records(text), summarise_records)


def _candidate_chunk_summaries() -> Column:
    """Return a chunk's summary for each possible initial parser state.

    The first chunk always starts between records, so it gets one summary per encoding instead: UTF-8, where a byte
    order mark is skipped like empty lines, and Latin-1, where the same bytes are ordinary characters.
    """

    def build_candidates(text: Column) -> Column:
        without_bom = regexp_replace(text, r"\A\xEF\xBB\xBF", "\n\n\n")
        by_encoding = [
            concat(lit(PARSER_STATE_PREFIXES[BETWEEN_RECORDS]), variant)
            for variant in (without_bom, text)
        ]
        by_state = [concat(lit(prefix), text) for prefix in PARSER_STATE_PREFIXES]
        return when(col("chunk_no") == 0, array(*by_encoding)).otherwise(
            array(*by_state)
        )

    return transform(
        evaluate_once(decode("content", BYTEWISE_ENCODING), build_candidates),
        _summarise_chunk,
    )


def _resolve_chunk_states(chunks: DataFrame) -> DataFrame:
    """Select each chunk's actual summary and add ``records_before`` and the file's ``encoding`` and ``is_closed``.

    Bytes before the chunk's offset belong to the run whose ``records_before`` equals ``open_run``.
    """

    def get_summary(chunk: Column, index: Column) -> Column:
        return chunk["outlines"][index.cast("int")]

    def append_next_state(states: Column, chunk: Column) -> Column:
        return concat(
            states, get_summary(chunk, right(states, lit(1)))["state"].cast("string")
        )

    candidates = struct(
        "chunk_no", _candidate_chunk_summaries().alias("outlines")
    ).alias("chunk")
    files = (
        chunks.select("file_id", candidates, is_utf8(col("content")).alias("is_utf8"))
        .groupBy("file_id")
        .agg(
            sort_array(collect_list("chunk")).alias("chunks"),
            bool_and("is_utf8").alias("is_utf8"),
        )
        .withColumn(
            "cases",
            aggregate(
                "chunks", when(col("is_utf8"), "0").otherwise("1"), append_next_state
            ),
        )
    )
    summaries = transform(
        "chunks", lambda chunk, i: get_summary(chunk, substring("cases", i + 1, 1))
    )
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("chunk_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = when(col("n_records") > 0, col("records_before"))
    return (
        files.select(
            "file_id",
            when(col("is_utf8"), UTF8).otherwise(LATIN1).alias("encoding"),
            (~col("cases").endswith(str(IN_QUOTES))).alias("is_closed"),
            posexplode(summaries).alias("chunk_no", "outline"),
        )
        .select(
            "file_id",
            "chunk_no",
            "encoding",
            "is_closed",
            "outline.n_records",
            "outline.offset",
        )
        .withColumn(
            "records_before", zeroifnull(F.sum("n_records").over(preceding_window))
        )
        .withColumn("open_run", zeroifnull(F.max(run_start).over(preceding_window)))
    )


def _split_at_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Return materialized runs of multi-chunk files, with each file's ``encoding``, ``is_closed`` and ``header``."""
    content = col("content")
    offset = col("offset")
    piece_no = 2 * col("chunk_no")
    head = {
        "piece_no": piece_no,
        "records_before": col("open_run"),
        "bytes": substring(content, 1, offset),
    }
    tail = {
        "piece_no": piece_no + 1,
        "records_before": col("records_before"),
        "bytes": substr(content, offset + 1),
    }
    file_columns = [
        *chunks.drop("chunk_no", "content").columns,
        "encoding",
        "is_closed",
    ]
    pieces = chunks.join(_resolve_chunk_states(chunks), ["file_id", "chunk_no"]).select(
        *file_columns, explode_records([head, tail])
    )
    sorted_pieces = sort_array(
        collect_list(
            struct("piece_no", decode("bytes", BYTEWISE_ENCODING).alias("text"))
        )
    )
    run_content = encode(
        array_join(sorted_pieces["text"], ""), BYTEWISE_ENCODING
    ).alias("content")
    runs = (
        pieces.where(length("bytes") > 0)
        .repartition(*RUN_KEY)
        .groupBy(*file_columns, "records_before")
        .agg(run_content)
    )
    runs = materialize(
        runs.withColumn("is_first", col("records_before") == 0), "is_first"
    )
    header = syntax.extract_first_record(
        syntax.decode_content(content, col("encoding"), col("is_first"))
    ).alias("header")
    # Joining the full runs on file_id alone would shuffle all of a file's runs back into one partition.
    headers = runs.select(RUN_KEY).join(
        runs.where("is_first").select("file_id", header), "file_id"
    )
    return runs.drop("is_first").join(headers, RUN_KEY)


def split_into_record_runs(
    files: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Split files (``file_id``, ``content``) into one row per run of ``records``, in a single scan.

    Each run has ``records_before``, which is 0 for exactly one run per file, and the file's ``encoding``, ``header``
    record and ``is_closed`` flag. A run is about ``chunk_bytes`` long, or more if a record exceeds that. A file that
    fits in one chunk becomes a single run and isn't shuffled. Null content gives null for all values derived from it.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk holds at least one byte")
    content = col("content")
    records = col("records")
    encoding = col("encoding")
    chunks = materialize(_split_into_chunks(files, chunk_bytes), "is_whole")
    detected_encoding = when(is_utf8(content), UTF8).when(content.isNotNull(), LATIN1)
    known_columns = {
        "records_before": lit(0).cast("long"),
        "encoding": detected_encoding,
    }
    null_columns = {
        "header": lit(None).cast("string"),
        "is_closed": lit(None).cast("boolean"),
    }
    runs = (
        chunks.where("is_whole")
        .drop("is_whole", "chunk_no")
        .withColumns(known_columns | null_columns)
    )
    if not (
        large_file_chunks := chunks.where("NOT is_whole").drop("is_whole")
    ).isEmpty():
        runs = runs.unionByName(
            _split_at_record_boundaries(
                large_file_chunks.repartition("file_id", "chunk_no")
            )
        )
    text = syntax.decode_content(content, encoding, col("records_before") == 0)
    # An unclosed quote extends to the end of the file, so it can only be in the last record.
    fallbacks = {
        "header": get(records, 0),
        "is_closed": syntax.has_closed_quotes(try_element_at(records, lit(-1))),
    }
    parsed_runs = with_column_evaluated_once(
        runs, "records", syntax.extract_records(text)
    ).drop("content")
    return parsed_runs.withColumns(
        {name: coalesce(name, value) for name, value in fallbacks.items()}
    )
