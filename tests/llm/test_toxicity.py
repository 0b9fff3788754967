import math
import random
import re
import zlib
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reqsieve.llm import queries, string_kernel
from reqsieve.llm.sentences import split_sentences
from reqsieve.llm.string_kernel import Landmarks, SubsequenceKernel
from reqsieve.llm.toxicity import SentenceClassifier, ToxicityModel
from tests.llm.support import (
    create_df,
    edge_case_documents,
    generate_text,
    add_clashing_columns,
    check_and_drop_clashing_columns,
)
from tests.support.tables import collect_records, collect_tuples

KERNEL = SubsequenceKernel()
LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ["blockbrain", "muckface", "grumpkin"]


@cache
def vector(word: str) -> dict:
    weights, padded = Counter(), f" {word} "
    for i, j, k in combinations(range(len(padded)), 3):
        weights[padded[i], padded[j], padded[k]] += KERNEL.decay ** (k - i - 2) * (
            k - i < KERNEL.max_span
        )
    return {
        subsequence: weight / math.hypot(*weights.values())
        for subsequence, weight in weights.items()
    }


def similarity(a: str, b: str) -> float:
    return (
        sum(
            weight * vector(b).get(subsequence, 0)
            for subsequence, weight in vector(a).items()
        )
        ** KERNEL.degree
    )


@pytest.mark.parametrize("letters_per_pass", [3, string_kernel.LETTERS_PER_PASS])
def test_kernel_matches_gapped_subsequence_cosine_similarity(
    monkeypatch, letters_per_pass
):
    monkeypatch.setattr(string_kernel, "LETTERS_PER_PASS", letters_per_pass)
    landmarks = Landmarks([*INSULTS, "aaaa", "é"])
    words = ["blockxbrain", "muck", "", "aaaaaaa", "é", "漢😀"]
    expected = [
        [similarity(word, landmark) for landmark in landmarks.words] for word in words
    ]
    assert np.allclose(landmarks.similarities(words), expected, atol=1e-6)
    word_embeddings, landmark_embeddings = (
        landmarks.project(pa.array(batch), landmarks.nystroem_map())
        for batch in (words, landmarks.words)
    )
    assert np.allclose(word_embeddings @ landmark_embeddings.T, expected, atol=1e-5)


def test_splits_sentences_into_sets_of_deobfuscated_words():
    sentences = split_sentences(
        pa.array(
            ["You m.u.c.k!! So so\nG r u m p y one", "", "x" * 70, "ab " * 40 + "cd"]
        )
    )
    expected = [
        {"you", "muck"},
        {"so"},
        {"grumpy", "one"},
        {""},
        {"x" * 70},
        {"ab", "cd"},
    ]
    assert [set(words) for words in sentences.as_lists().to_pylist()] == expected
    assert sentences.offsets.tolist() == [0, 3, 4, 5, 6]


def test_scores_match_brute_force(spark):
    weights = [2.0, 1.5, -0.5]
    bias = -0.7
    slopes = (1.0, 2.0, -0.3)
    intercept = 0.2

    def compute_margin(sentence: str) -> float:
        words = {re.sub("[^a-z]", "", word) for word in sentence.split()}
        return bias + sum(
            w * similarity(word, insult)
            for word in words
            for w, insult in zip(weights, INSULTS)
        )

    def compute_score(text: str | None) -> float:
        margins = np.array(
            [
                compute_margin(sentence)
                for sentence in re.split(r"\n|(?<=[.!?]) ", (text or "").lower())
            ]
        )
        features = (
            margins.max().clip(-1, 1),
            math.log1p(margins.clip(0).sum()),
            math.log(len(margins)),
        )
        return 1 / (1 + math.exp(-intercept - np.dot(slopes, features)))

    rng = random.Random(2)
    words = [
        *INSULTS,
        "Muck-face!",
        "blockxbrain.",
        "so\nwell",
        *["grump", "the", "face"] * 9,
    ]
    texts = [
        None,
        *(" ".join(rng.choices(words, k=rng.randrange(90))) for _ in range(40)),
    ]
    model = ToxicityModel(
        SentenceClassifier(Landmarks(INSULTS), np.float32(weights), bias),
        slopes,
        intercept,
    )
    scored = collect_records(model.score(create_df(spark, list(enumerate(texts)))))
    assert [row.score for row in scored] == pytest.approx(
        [compute_score(row.text) for row in scored], abs=1e-5
    )


def test_flags_obfuscated_insults_but_not_edge_case_rows(spark):
    rng = random.Random(1)

    def generate_document(*insults: str, n_sentences: int = 6) -> str:
        sentences = [generate_text(rng, 8) for _ in range(n_sentences)] + [
            f"{generate_text(rng, 5)} {word}" for word in insults
        ]
        return ". ".join(sentences)

    toxic = [
        (
            n,
            generate_document(
                *rng.sample(INSULTS, 1 + n % 2), n_sentences=rng.randint(1, 30)
            ),
        )
        for n in range(40)
    ]
    clean = [
        (n, generate_document(n_sentences=rng.randint(1, 30))) for n in range(40, 120)
    ]
    labels = [
        *((n, int(n < 40)) for n in range(120)),
        (0, 1),
        (None, 1),
        (9_000, 1),
        (9_001, None),
        (-1, 1),
    ]
    model = ToxicityModel.fit(
        create_df(spark, toxic + clean + edge_case_documents()),
        create_df(spark, labels, LABEL_SCHEMA),
    )
    obfuscated_insults = [
        "MUCKFACE!!",
        "blockxbrain",
        "grummpkin",
        "m.u.c.k.f.a.c.e",
        "g r u m p k i n",
        "bl*ckbrain",
    ]
    obfuscated_insults += ["-" * padding + "blockbrain" for padding in (50, 59, 5_000)]
    toxic_test_texts = [
        generate_document(word, word) for word in obfuscated_insults
    ] + [generate_document(*INSULTS, n_sentences=3_000)]
    rows = [
        *enumerate(toxic_test_texts),
        (100, generate_document()),
        *edge_case_documents(),
    ]
    scored = check_and_drop_clashing_columns(
        model.score(add_clashing_columns(create_df(spark, rows), "score"))
    )
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scored["score"].to_pylist()
    )
    assert [
        n
        for n, flagged in collect_tuples(scored.select(["doc_id", "predicted"]))
        if flagged
    ] == list(range(len(toxic_test_texts)))
    assert model.score(create_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(1, 1)], 0.5), ([(2, 0), (2, 1)], 1 / 3)]
)
def test_score_is_constant_without_training_text_for_both_classes(spark, labels, score):
    docs = create_df(spark, [(1, "some words"), (2, None)])
    scored = ToxicityModel.fit(docs, create_df(spark, labels, LABEL_SCHEMA)).score(docs)
    assert [row.score for row in collect_records(scored)] == pytest.approx(
        [score, score], abs=1e-5
    )


def test_held_out_accuracy_on_sample(spark, sample):
    labels_by_id = dict(
        collect_tuples(sample.arrow("labels").select(["doc_id", "toxic"]))
    )
    scored = collect_records(queries.toxicity(spark, sample.dir))
    assert len(scored) == len(sample.documents)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    clean_scores, toxic_scores = (
        np.array(
            [
                r.score
                for r in scored
                if r.held_out and labels_by_id.get(r.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.95
    assert (toxic_scores >= 0.3).mean() >= 0.7 and (clean_scores >= 0.3).mean() <= 0.05
