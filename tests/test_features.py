import json
import random
import re
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reqsieve import plans
from reqsieve.functions.structure import FEATURE_NAMES, KEYWORDS
from reqsieve.operators import frames, ngrams
from reqsieve.operators.batches import slice_batches
from reqsieve.operators.curation import filter_labelled
from reqsieve.operators.profiles import estimate_frequent_terms
from reqsieve.operators.terms import WORD_RULE, Vocabulary
from reqsieve.plans.mistakes_sql import FALSE_POSITIVES
from reqsieve.sources.tables import read_table
from reqsieve.storage.releases import Releases
from tests.support import hostile as hostile_rows
from tests.support import plain
from tests.support.tables import assert_rows_equal, collect_tuples


@pytest.fixture(scope="session")
def documents(data):
    return plain.labelled(data.payloads)


@pytest.fixture(scope="session")
def space(documents):
    return plain.FeatureSpace([row.payload for row in documents])


def vocabulary_rows(vocabulary):
    columns = (
        vocabulary.numbers,
        vocabulary.totals,
        vocabulary.documents,
        vocabulary.idf,
    )
    return [
        (term, *(column[term] for column in columns)) for term in vocabulary.numbers
    ]


def test_manual_features_for_known_texts(spark, folder):
    # Synthetic texts containing every keyword; the first two keywords appear twice.
    sql = "SELECT union select union insert drop update delete where having exec xp_ information_schema sleep benchmark"
    xss = '<script onerror onload =alert javascript iframe document.cookie eval(src="href=" onclick>;'
    folder.add(
        payloads=[
            {"row_id": 1, "payload": f"{sql} cast convert'1=1-----/*/*%"},
            {"row_id": 2, "payload": xss},
        ]
    )
    expected = [
        (1, len(sql) + 27, 1, 0, 0, 0, 0, 0, 1, 2, 2, 15, 0, 1, 0, 0),
        (2, len(xss), 0, 2, 1, 1, 1, 1, 0, 0, 0, 0, 12, 0, 1, 1),
    ]
    assert_rows_equal(plans.manual_features(spark, folder.dir), expected)


def test_manual_features(spark, data, folder):
    texts = hostile_rows.generate_texts(random.Random(1), 20_000)
    fuzzed = [{"row_id": -n, "payload": text} for n, text in enumerate(texts, 99)]
    folder.add(payloads=data.arrow("payloads")).add(payloads=fuzzed)
    expected = [(row.row_id, *plain.features(row.payload)) for row in folder.payloads]
    assert_rows_equal(plans.manual_features(spark, folder.dir), expected)


def test_scales_features_and_saves_scale_factors(spark, data, documents, out_dir):
    values = {row.row_id: plain.features(row.payload) for row in documents}
    scales = [max(column) or 1 for column in zip(*values.values())]
    expected = [
        (row_id, *[value / scale for value, scale in zip(row, scales)])
        for row_id, row in values.items()
    ]
    assert_rows_equal(plans.scale_manual_features(spark, data.dir, out_dir), expected)
    scales_path = Path(Releases(spark, out_dir).latest().path("scales.json"))
    assert json.loads(scales_path.read_text()) == dict(zip(FEATURE_NAMES, scales))


def test_feature_profile(spark, data, documents):
    expected = []
    for label in plain.LABELS:
        columns = zip(
            *[plain.features(row.payload) for row in documents if row.label == label]
        )
        for name, values in zip(FEATURE_NAMES, columns):
            moments = statistics.fmean(values), statistics.pstdev(values)
            expected.append(
                (
                    label,
                    name,
                    len(values),
                    sum(map(bool, values)),
                    *moments,
                    max(values),
                )
            )
    assert_rows_equal(plans.feature_profile_by_label(spark, data.dir), expected)


def test_keyword_hits(spark, data, documents):
    expected = []
    for label in plain.LABELS:
        texts = [(row.payload or "").lower() for row in documents if row.label == label]
        for family, keywords in KEYWORDS.items():
            for keyword in keywords:
                whole_word_pattern = re.compile(
                    r"(?<!\w)" + re.escape(keyword) + r"(?!\w)" * keyword[-1].isalpha()
                )
                hits = [text for text in texts if keyword in text]
                n_embedded = sum(not whole_word_pattern.search(text) for text in hits)
                expected.append(
                    (
                        keyword,
                        label,
                        family,
                        len(hits),
                        n_embedded,
                        len(hits) / len(texts),
                    )
                )
    assert_rows_equal(plans.keyword_hit_rates(spark, data.dir), expected)


@pytest.mark.parametrize(
    ("job", "terms_of"),
    [
        (plans.word_ngram_counts, plain.word_terms),
        (plans.char_ngram_counts, plain.char_terms),
    ],
)
def test_term_counts(spark, data, job, terms_of):
    expected = [
        (row.row_id, *count)
        for row in data.payloads
        for count in terms_of(row.payload).items()
    ]
    assert Counter(collect_tuples(job(spark, data.dir))) == Counter(expected)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.text("ab😀\0", min_size=1, max_size=7), max_size=4)),
    st.integers(1, 200),
)
def test_weights_are_bitwise_identical_across_batch_sizes(rows, slice_bytes):
    def compute_row_weights(batch):
        row_indices, term_indices, values = vocabulary.weigh(batch)
        return [
            dict(zip(term_indices[row_indices == n], values[row_indices == n]))
            for n in range(len(batch))
        ]

    texts = [" ".join(["", *tokens, ""]) for tokens in rows]
    expected = plain.Vocabulary(texts, plain.char_terms, 50, 1)
    batch = pa.array(texts, pa.string())
    vocabulary = Vocabulary(
        ngrams.CHAR_ANALYZER,
        pa.array(list(expected.idf), pa.string()),
        np.array([*expected.idf.values()]),
    )
    sliced = [
        weights
        for chunk in slice_batches([batch], slice_bytes)
        for weights in compute_row_weights(chunk)
    ]
    assert sliced == compute_row_weights(batch)
    for weights, text in zip(sliced, texts, strict=True):
        assert weights == pytest.approx(
            {expected.numbers[term]: w for term, w in expected.weights(text).items()}
        )


def test_vocabularies(spark, data, space):
    assert_rows_equal(
        plans.word_vocabulary(spark, data.dir), vocabulary_rows(space.words)
    )
    assert_rows_equal(
        plans.char_vocabulary(spark, data.dir), vocabulary_rows(space.chars)
    )


@pytest.mark.parametrize("merged_partitions", [2, 256])
def test_vocabulary_at_size_limit_breaks_ties_by_code_point(
    spark, hostile, monkeypatch, merged_partitions
):
    monkeypatch.setattr(frames, "MAX_MERGED_PARTITIONS", merged_partitions)
    texts = [row.payload for row in plain.labelled(hostile.payloads)]
    expected = vocabulary_rows(plain.Vocabulary(texts, plain.word_terms, 300, 2))
    assert_rows_equal(
        plans.word_vocabulary(spark, hostile.dir, WORD_RULE._replace(size=300)),
        expected,
    )


@pytest.mark.parametrize(
    ("job", "block"), [(plans.word_tfidf, "words"), (plans.char_tfidf, "chars")]
)
def test_tfidf_weights(spark, data, documents, space, job, block):
    vocabulary = getattr(space, block)
    expected = [
        (row.row_id, *weight)
        for row in documents
        for weight in vocabulary.weights(row.payload).items()
    ]
    assert_rows_equal(job(spark, data.dir), expected)


def test_builds_feature_matrix_and_vectorizes_unseen_requests(
    spark, data, documents, space, out_dir
):
    rows = [
        (
            r.row_id,
            r.label,
            plain.LABELS.index(r.label),
            space.width,
            *space.digest(r.payload),
        )
        for r in documents
    ]
    assert_rows_equal(plans.build_feature_matrix(spark, data.dir, out_dir), rows)
    report = Releases(spark, out_dir).latest().report
    assert report["shape"] == [len(documents), space.width]
    assert report["invalid_label"] == len(data.payloads) - len(documents)
    assert report["nonzero_cells"] == sum(len(row[4]) for row in rows)

    requests = [
        (row.request_id, *space.digest(plain.request_payload(row)))
        for row in plain.deduplicate_by_request_id(data.live_requests)
    ]
    assert_rows_equal(
        plans.vectorize_requests(spark, data.dir, model_dir=out_dir), requests
    )
    assert_rows_equal(plans.vectorize_requests(spark, data.dir), requests)


def test_corpus_without_terms_retains_manual_feature_columns(spark, folder):
    folder.add(
        payloads=[{"row_id": 1, "payload": None, "label": "xss"}],
        live_requests=[{"request_id": 1, "query": "a''b"}],
    )
    assert_rows_equal(
        plans.build_feature_matrix(spark, folder.dir), [(1, "xss", 1, 15, [], 0.0)]
    )
    assert_rows_equal(plans.vectorize_requests(spark, folder.dir), [(1, [0, 1], 6.0)])


def test_matrix_stats(spark, data, documents, space):
    texts = [row.payload for row in documents]
    blocks = {
        "word": (
            len(space.words.idf),
            sum(len(space.words.weights(text)) for text in texts),
        ),
        "char": (
            len(space.chars.idf),
            sum(len(space.chars.weights(text)) for text in texts),
        ),
        "manual": (
            15,
            sum(value > 0 for text in texts for value in plain.features(text)),
        ),
    }
    blocks["all"] = tuple(map(sum, zip(*blocks.values())))
    expected = [
        (block, len(texts), width, n, 100 * n / (len(texts) * width))
        for block, (width, n) in blocks.items()
    ]
    assert_rows_equal(plans.matrix_stats(spark, data.dir), expected)


def test_marker_terms(spark, data, documents, space):
    expected = []
    for label in plain.LABELS:
        texts = [row.payload for row in documents if row.label == label]
        gaps = []
        for term, n_in in Counter(
            term for text in texts for term in plain.word_terms(text)
        ).items():
            n_out = space.words.documents[term] - n_in
            if n_in >= 2:
                gap = Fraction(n_in, len(texts)) - Fraction(
                    n_out, len(documents) - len(texts)
                )
                gaps.append((-gap, term, n_in, n_out))
        ranked = enumerate(sorted(gaps)[:100], 1)
        expected += [
            (label, term, rank, n_in, n_out, float(-gap))
            for rank, (gap, term, n_in, n_out) in ranked
        ]
    assert_rows_equal(plans.class_marker_terms(spark, data.dir), expected)


def test_false_positive_cues(spark, data, documents):
    label_counts = Counter(row.label for row in documents)
    doc_counts = Counter(
        (row.label, term) for row in documents for term in plain.word_terms(row.payload)
    )

    def doc_rate(label, term):
        return Fraction(doc_counts[label, term], label_counts[label])

    expected = []
    for version, row_id, text, _, _, _, predicted, *_ in collect_tuples(
        data.query(FALSE_POSITIVES)
    ):
        ranked = enumerate(
            sorted(
                (doc_rate("benign", t) - doc_rate(predicted, t), t)
                for t in plain.word_terms(text)
            )[:3],
            1,
        )
        expected += [
            (version, row_id, predicted, rank, term, float(-gap))
            for rank, (gap, term) in ranked
            if gap < 0
        ]
    assert_rows_equal(plans.false_positive_cues(spark, data.dir), expected)


def assert_frequent_terms(estimates, totals, top_k, n_counters):
    estimates, error_bound = dict(collect_tuples(estimates)), -(
        -totals.total() // n_counters
    )
    assert len(estimates) == min(top_k, len(totals))
    assert all(
        term in totals and abs(count - totals[term]) <= error_bound
        for term, count in estimates.items()
    )
    max_excluded_count = max(
        (count for term, count in totals.items() if term not in estimates), default=0
    )
    assert (
        max_excluded_count <= min(totals[term] for term in estimates) + 2 * error_bound
    )


def test_frequent_term_estimates_are_within_error_bound(spark, data, space):
    assert_frequent_terms(
        plans.approx_char_vocabulary(spark, data.dir),
        space.chars.totals,
        12_000,
        500_000,
    )
    df = filter_labelled(read_table(spark, data.dir, "payloads")).repartition(3)
    assert_frequent_terms(
        estimate_frequent_terms(df, ngrams.CHAR_ANALYZER, 100, counters=1_000),
        space.chars.totals,
        100,
        1_000,
    )


def test_vocabulary_drift(spark, data, space):
    stats_by_day = {}
    for request in plain.deduplicate_by_request_id(data.live_requests):
        counts = plain.word_terms(plain.request_payload(request))
        n_oov = sum(tf for term, tf in counts.items() if term not in space.words.idf)
        stats_by_day.setdefault(request.ts.date(), []).append(
            (1, counts.total(), n_oov, 2 * n_oov > counts.total())
        )
    totals = {
        day: list(map(sum, zip(*request_stats)))
        for day, request_stats in stats_by_day.items()
    }
    expected = [
        (day, n, terms, oov, oov / terms, mostly_oov)
        for day, (n, terms, oov, mostly_oov) in totals.items()
    ]
    assert_rows_equal(plans.vocabulary_drift(spark, data.dir), expected)


def test_token_sequences_match_brute_force(spark, folder):
    rng = random.Random(4)
    words = ["select", "from", "where", "(", "a", *(f"rare{n}" for n in range(25))]
    labels = ["sqli"] * 150 + ["xss"] * 30 + ["benign"] * 50
    texts = [
        (f"{' '.join(rng.choices(words, k=rng.randrange(9)))} Row{n}", label)
        for n, label in enumerate(labels)
    ]
    folder.add(
        payloads=[
            {"row_id": n, "payload": text, "label": label}
            for n, (text, label) in enumerate(texts * 2)
        ]
    )
    support = Counter(
        (label, " ".join(tokens))
        for text, label in texts
        for tokens in {*combinations(text.split(), 2), *combinations(text.split(), 3)}
    )
    expected = [
        (
            label,
            tokens,
            n,
            support["benign", tokens],
            n / labels.count(label),
            support["benign", tokens] / 50,
        )
        for (label, tokens), n in support.items()
        if label != "benign" and n >= {"sqli": 3, "xss": 2}[label]
    ]
    assert {len(row[1].split()) for row in expected} == {2, 3}
    assert_rows_equal(plans.attack_token_sequences(spark, folder.dir), expected)
