from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from reqsieve.llm import queries, queries_sql
from reqsieve.llm.arrays import HASH_BASE
from reqsieve.llm.exact_dedup import FingerprintSettings, mark_exact_duplicates
from reqsieve.llm.frames import document_key
from tests.llm.support import (
    create_df,
    edge_case_documents,
    add_clashing_columns,
    check_and_drop_clashing_columns,
)
from tests.support.tables import assert_rows_equal


def brute_force(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        groups[(text or "").encode().lower()].append((doc_id, text))
    return [
        (*row, group[0][0], len(group), n == 0)
        for group in groups.values()
        for n, row in enumerate(group)
    ]


@pytest.mark.parametrize("chunk_bytes", [3, 1 << 16])
def test_chunked_fingerprint_matches_polynomial_hash_of_full_text(spark, chunk_bytes):
    settings = FingerprintSettings(chunk_bytes)
    rows = [(0, ""), (1, "abc"), (2, "Größe 😀" * 20), (2, "Größe 😀" * 20)]
    texts = create_df(spark, rows).select(
        document_key().alias("doc"), col("text").cast("binary").alias("data")
    )
    expected = {
        (
            doc_id,
            len(data),
            sum(byte * HASH_BASE**n for n, byte in enumerate(data)) % settings.modulus,
        )
        for doc_id, text in rows
        for data in [text.encode().lower()]
    }
    assert_rows_equal(
        settings.fingerprints(texts).select("doc.doc_id", "fingerprint.*"), expected
    )


def test_handles_edge_cases_and_large_duplicates(spark):
    large_text = "Many chunks. " * 30_000
    texts = [
        "Éclair",
        "éclair",
        "ÉCLAIR",
        large_text,
        large_text.upper(),
        large_text[:-1] + "!",
        "a\x00",
        "a",
        *["hot"] * 1_500,
    ]
    rows = [*enumerate(texts, -3), *edge_case_documents()]
    docs = add_clashing_columns(create_df(spark, rows), "keep_id")
    assert_rows_equal(
        check_and_drop_clashing_columns(mark_exact_duplicates(docs)), brute_force(rows)
    )
    assert mark_exact_duplicates(docs.limit(0)).isEmpty()


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    rows = [(n, f"same start {n % 5}") for n in range(12)]
    assert_rows_equal(
        mark_exact_duplicates(
            create_df(spark, rows), FingerprintSettings(chunk_bytes=4, modulus=2)
        ),
        brute_force(rows),
    )


def test_job_matches_reference_sql(spark, sample):
    assert_rows_equal(
        queries.exact_dedup(spark, sample.dir),
        sample.query(queries_sql.EXACT_COPY_GROUPS),
    )
