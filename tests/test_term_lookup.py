"""Test that vocabulary lookup matches counting all terms and then filtering to the vocabulary."""

import numpy as np
import pyarrow as pa
import pytest

from reqsieve.operators import ngrams
from reqsieve.operators.terms import Vocabulary


def generate_pieces(n_rows):
    rng = np.random.default_rng(1)
    token_lengths = (rng.integers(1, 7, rng.integers(6)) for _ in range(n_rows))
    return [
        ["".join(rng.choice(list("aab<é😀"), length)) for length in lengths]
        for lengths in token_lengths
    ]


@pytest.mark.parametrize("max_listed_keys", [0, 1 << 22])
@pytest.mark.parametrize(
    "kept", [slice(0), slice(1), slice(None, None, 3), slice(None)]
)
@pytest.mark.parametrize(
    "analyzer",
    [ngrams.WORD_ANALYZER, ngrams.CHAR_ANALYZER],
    ids=["words", "characters"],
)
def test_counts_vocabulary_terms_without_materializing_unknown_terms(
    analyzer, kept, max_listed_keys, monkeypatch
):
    monkeypatch.setattr(ngrams, "MAX_LISTED_KEYS", max_listed_keys)
    rows = generate_pieces(300)
    documents = pa.array(
        rows
        if analyzer is ngrams.WORD_ANALYZER
        else [" ".join(["", *tokens, ""]) for tokens in rows]
    )[7:]
    all_counts = [
        (row, counts.terms[term].as_py(), tf)
        for counts in analyzer.count_terms(documents)
        for row, term, tf in zip(*counts[1:])
    ]
    term_ids = {
        term: term_id
        for term_id, term in enumerate(
            sorted({term for _, term, _ in all_counts})[kept]
        )
    }
    vocabulary = Vocabulary(
        analyzer._replace(count_terms=None),
        pa.array(term_ids, pa.string()),
        np.ones(len(term_ids)),
    )
    expected = sorted(
        (row, term_ids[term], tf) for row, term, tf in all_counts if term in term_ids
    )
    assert list(zip(*vocabulary.count_known(documents))) == expected
