import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col, create_map, lit, spark_partition_id

from reqsieve.llm import queries
from reqsieve.llm.frames import DOCUMENTS_PER_SALT
from reqsieve.llm.language_id import (
    N_BUCKETS,
    FusionSettings,
    TextModel,
    declared_language,
    identify_languages,
)
from reqsieve.llm.urls import extract_domain, extract_host, extract_path, extract_tld
from reqsieve.operators.batches import BATCH_BYTES_SETTING, SLICE_BYTES
from tests.llm.support import (
    create_df,
    edge_case_documents,
    generate_text,
    add_clashing_columns,
    check_and_drop_clashing_columns,
)
from tests.support.tables import collect_records, collect_tuples


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 200, language), language)
        for language in ("de", "en")
        for _ in range(10)
    ]
    return TextModel.fit(
        create_df(
            spark, [*rows, (None, "fr"), ("untagged", None)], "text string, lang string"
        )
    )


def test_extracts_url_parts_and_declared_language(spark):
    rows = [
        (
            "https://me@News.Example.co.uk:8/a/b?c=1#top",
            '<!doctype html><HTML class="x" LANG="en-GB">',
        ),
        ("example.de", "<html xml:lang=de>"),
        ("http://192.0.2.1/", '<html><p lang="fr">'),
        (None, None),
    ]
    url = col("url")
    parts = (
        extract_host(url),
        extract_path(url),
        extract_domain(extract_host(url)),
        extract_tld(extract_host(url)),
        declared_language("html"),
    )
    assert [
        tuple(row)
        for row in create_df(spark, rows, "url string, html string")
        .select(*parts)
        .collect()
    ] == [
        ("news.example.co.uk", "/a/b?c=1", "example.co.uk", "uk", "en"),
        ("example.de", None, "example.de", "de", "de"),
        ("192.0.2.1", "/", None, None, None),
        (None,) * 5,
    ]


def test_likelihoods_and_declared_language_prior_match_reference_bayes(spark):
    def extract_trigrams(text: str) -> list[str]:
        return [
            f" {word} "[start : start + 3]
            for word in text.lower().split()
            for start in range(len(word))
        ]

    def normalize(weights) -> np.ndarray:
        return np.array(weights) / np.sum(weights)

    def log_likelihood(text: str, trigram_counts: Counter) -> float:
        return sum(
            math.log(
                0.9 * trigram_counts[gram] / trigram_counts.total() * N_BUCKETS + 0.1
            )
            / 3
            for gram in extract_trigrams(text)
        )

    corpus = {"de": "der hund und die hand", "en": "the hand and the band"}
    fitted_model = TextModel.fit(
        create_df(spark, list(corpus.items()), "lang string, text string")
    )
    declared = {"Hand": "en", "hand hund": "en", "and und": "de", "xyz": "de"}
    log_likelihoods = {
        text: [
            *(
                log_likelihood(text, Counter(extract_trigrams(c)))
                for c in corpus.values()
            ),
            0,
        ]
        for text in declared
    }
    text_probs = {text: normalize(np.exp(log_likelihoods[text])) for text in declared}
    corpus_prior = normalize(sum(text_probs.values()) + 1)

    df = create_df(spark, list(declared.items()), "text string, tag string")
    df = df.withColumn("own", fitted_model.log_likelihoods("text"))
    for row in collect_records(
        identify_languages(df, fitted_model, col("own"), col("tag"))
    ):
        tag_prior = normalize(
            corpus_prior
            * [20 if language == row.tag else 1 for language in fitted_model.languages]
        )
        same_tag_counts = sum(
            text_probs[text]
            for text in declared
            if declared[text] == row.tag and text != row.text
        )
        posterior = normalize(
            np.exp(log_likelihoods[row.text]) * (same_tag_counts + 10 * tag_prior)
        )
        assert row.own == pytest.approx(log_likelihoods[row.text], rel=1e-5)
        assert row.language == fitted_model.languages[posterior.argmax()]
        assert row.confidence == pytest.approx(posterior.max(), rel=1e-4)


def test_context_priors_resolve_ambiguous_text(spark, model):
    german = [30.0, 0.0, 0.0]
    english = [0.0, 30.0, 0.0]
    ambiguous = [9.0, 9.0, 0.0]
    background_rows = [(german, None, "www.blatt.com", "de")] * 41 + [
        (english, None, "www.paper.com", "en")
    ] * 40
    cases = [
        (ambiguous, None, "www.paper.com", "en"),
        (ambiguous, None, "new.paper.com", "en"),
        (ambiguous, None, "new.blatt.com", "de"),
        (ambiguous, None, "unseen.uk", "en"),
        (ambiguous, "en", None, "en"),
        (ambiguous, None, None, "de"),
        (english, "de", "www.blatt.com", "en"),
        (german, None, "www.paper.com", "de"),
    ]
    df = create_df(
        spark,
        background_rows + cases,
        "logs array<double>, declared string, host string, expected string",
    )
    result = collect_records(
        identify_languages(df, model, col("logs"), col("declared"), col("host"))
    )
    assert [row.language for row in result] == [row.expected for row in result]
    assert {row.text_language for row in result if row.logs == ambiguous} == {"de"}

    def normalize(weights) -> np.ndarray:
        return np.array(weights) / np.sum(weights)

    host_probs = [
        (host or "", normalize(np.exp(log_likelihoods)))
        for log_likelihoods, _, host, _ in background_rows + cases
    ]
    prior = normalize(sum(probs for _, probs in host_probs) + 1)
    for suffix in (".com", ".paper.com", "new.paper.com"):
        leave_one_out_counts = sum(
            probs for host, probs in host_probs if host.endswith(suffix)
        ) - normalize(np.exp(ambiguous))
        prior = normalize(leave_one_out_counts + FusionSettings().prior_rows * prior)
    (subdomain_row,) = (row for row in result if row.host == "new.paper.com")
    assert subdomain_row.confidence == pytest.approx(
        normalize(prior * np.exp(ambiguous)).max()
    )


def test_rejects_undetermined_and_unaccepted_languages(spark, model):
    rng = random.Random(2)
    rows = [
        *edge_case_documents(),
        (1, generate_text(rng, 3, "de")),
        (2, "Совсем другой язык"),
        (3, "12 + 34"),
    ]
    docs = add_clashing_columns(create_df(spark, rows), "language")
    log_likelihoods = model.log_likelihoods("text")
    result = check_and_drop_clashing_columns(
        identify_languages(
            docs, model, log_likelihoods, fusion=FusionSettings(accepted=("en",))
        )
    ).to_pylist()
    assert len(result) == len(rows)
    for row in result:
        is_english = len((row["text"] or "").split()) >= 30
        assert row["language"] == (
            "en" if is_english else "de" if row["doc_id"] == 1 else "und"
        )
        assert row["kept"] == is_english
    assert identify_languages(docs.limit(0), model, log_likelihoods).isEmpty()


def test_duplicates_on_skewed_host_are_spread_across_partitions(spark, model):
    session = spark.newSession()
    n_copies = 8 * DOCUMENTS_PER_SALT
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    duplicates_df = session.range(n_copies).withColumn(
        "headers", create_map(lit("server"), lit("any"))
    )
    result = identify_languages(
        duplicates_df, model, lit([30.0, 0.0, 0.0]), host=lit("www.blatt.com")
    )
    partition_sizes = Counter(
        collect_tuples(
            result.where("kept and language = 'de'").select(spark_partition_id())
        )
    )
    assert (
        partition_sizes.total() == n_copies
        and max(partition_sizes.values()) < n_copies / 2
    )


def test_held_out_accuracy_on_sample(spark, sample):
    docs = queries.read_table(spark, sample.dir, "documents").dropna()
    model = TextModel.fit(docs.where("doc_id % 2 = 0"))
    result = identify_languages(
        docs.where("doc_id % 2 = 1"), model, model.log_likelihoods("text")
    )
    assert (
        np.mean(
            [row.kept and row.language == row.lang for row in collect_records(result)]
        )
        >= 0.97
    )


def test_job_covers_documents_and_pages(spark, sample):
    result = collect_records(queries.language_id(spark, sample.dir))
    pages = [row for row in result if row.doc_id is None]
    assert (len(result) - len(pages), len(pages)) == (
        len(sample.documents),
        len(sample.pages),
    )
    assert (
        np.mean([row.language == row.declared for row in pages if row.declared]) >= 0.97
    )


def test_page_udf_batch_size_is_bounded(spark, folder, monkeypatch):
    @arrow_udf("string")
    def check_batch_size(pages: pa.Array) -> pa.Array:
        if pages.nbytes > 1.5 * SLICE_BYTES:
            raise MemoryError(f"a batch of {pages.nbytes} bytes")
        return pages

    monkeypatch.setattr(queries, "content_text", check_batch_size)
    monkeypatch.setattr(queries, "spread", lambda df: df)
    text = generate_text(random.Random(1), 10_000, "en")
    original_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING)
    pages = [
        {"page_id": n, "url": "http://a.example/", "html": text}
        for n in range(3 * SLICE_BYTES // len(text))
    ]
    documents = [{"doc_id": 1, "text": text, "lang": "en", "source": "a"}]
    folder.add(
        pages=pa.Table.from_pylist(pages), documents=pa.Table.from_pylist(documents)
    )
    assert Counter(
        row.language for row in collect_records(queries.language_id(spark, folder.dir))
    ) == {"en": len(pages) + 1}
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_batch_bytes
