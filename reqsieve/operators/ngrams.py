"""Count word and character n-grams per row without a shuffle, using either Spark built-ins or Arrow.

When per-row terms are the output, built-in functions sort each row's n-grams and run-length encode them. When counts
are only aggregated over the corpus or looked up in a vocabulary, counting runs on Arrow batches. That path encodes
n-grams as integers and builds strings only for the distinct n-grams of a batch.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    concat,
    get,
    lit,
    sort_array,
    transform,
    when,
)

from reqsieve.functions.tokens import (
    CHAR_NGRAM_SIZES,
    char_ngrams,
    pad_words,
    word_ngrams,
    tokenize_words,
)
from reqsieve.operators.frames import evaluate_once, record

# Key spaces up to this size use an array lookup; larger ones use a hash table.
MAX_LISTED_KEYS = 1 << 22


class TermCounts(NamedTuple):
    """Sparse term frequencies for a batch: row ``row[i]`` contains ``terms[term[i]]`` exactly ``tf[i]`` times."""

    terms: pa.Array
    row: np.ndarray
    term: np.ndarray
    tf: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total count of each of ``terms`` across the batch."""
        return np.bincount(self.term, self.tf).astype(np.int64)


def _count_occurrences(occurrences: Column) -> Column:
    """Return a ``struct<term, tf>`` for each distinct element of an array."""

    def run_length_encode(terms: Column) -> Column:
        def encode_runs(end_indices: Column) -> Column:
            def encode_run(end_idx: Column, run_idx: Column) -> Column:
                return record(
                    {
                        "term": terms[end_idx],
                        "tf": end_idx
                        - coalesce(get(end_indices, run_idx - 1), lit(-1)),
                    }
                )

            return transform(end_indices, encode_run)

        run_ends = transform(
            terms, lambda term, idx: when(~term.eqNullSafe(get(terms, idx + 1)), idx)
        )
        return evaluate_once(array_compact(run_ends), encode_runs)

    return evaluate_once(sort_array(occurrences), run_length_encode)


class Analyzer(NamedTuple):
    """A term extraction strategy: a Spark preprocessing expression, its output's ``grams`` by size, and Arrow counters.

    ``count_terms`` counts all terms in a batch, and ``count_given`` counts only those in a given vocabulary.
    """

    name: str
    prepare: Callable[[Column], Column]
    grams: Callable[[Column], list[Column]]
    count_terms: Callable[[pa.Array], Iterator[TermCounts]]
    count_given: Callable[[pa.Array, pa.Array], TermCounts]

    def counts(self, text: Column) -> Column:
        """Return an array of ``struct<term, tf>`` for the distinct terms of a text, using only built-in functions."""
        return evaluate_once(
            self.prepare(text),
            lambda prepared: concat(*map(_count_occurrences, self.grams(prepared))),
        )


def _count_ngrams(
    alphabet: pa.Array,
    symbol_ids: np.ndarray,
    row_lengths: pa.Array,
    ngram_sizes: range,
    separator: str,
    is_boundary: np.ndarray | bool = False,
) -> Iterator[TermCounts]:
    """Yield per-row n-gram counts for each size, given the rows as flattened indices into ``alphabet``.

    Each n-gram's ID comes from factorising the pair of its prefix ID and last symbol. Boundary symbols
    may start or end an n-gram but cannot appear inside one.
    """
    row_indices = np.repeat(np.arange(len(row_lengths)), row_lengths)
    has_next = np.diff(row_indices, append=-1) == 0
    is_interior = has_next & np.logical_not(is_boundary)
    end_indices = np.arange(len(symbol_ids))
    ngram_ids = symbol_ids
    terms = alphabet
    for size in range(1, ngram_sizes.stop):
        if size > 1:
            can_extend = (has_next if size == 2 else is_interior)[end_indices]
            end_indices = end_indices[can_extend] + 1
            ngram_ids, unique_pairs = pd.factorize(
                ngram_ids[can_extend] * len(alphabet) + symbol_ids[end_indices]
            )
            prefix_ids, last_symbol_ids = np.divmod(unique_pairs, len(alphabet))
            terms = pc.binary_join_element_wise(
                terms.take(prefix_ids), alphabet.take(last_symbol_ids), separator
            )
        if size in ngram_sizes:
            row_term_keys, counts = np.unique(
                row_indices[end_indices] << 32 | ngram_ids, return_counts=True
            )
            yield TermCounts(
                terms, row_term_keys >> 32, row_term_keys & 0xFFFFFFFF, counts
            )


def _count_word_terms(tokens: pa.Array) -> Iterator[TermCounts]:
    encoded = tokens.flatten().cast(pa.string()).dictionary_encode()
    symbol_ids = encoded.indices.to_numpy().astype(np.int64)
    return _count_ngrams(
        encoded.dictionary, symbol_ids, pc.list_value_length(tokens), range(1, 3), " "
    )


def _code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(
        "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )


def _count_char_terms(texts: pa.Array) -> Iterator[TermCounts]:
    code_points = _code_points(texts)
    symbol_ids, unique_code_points = pd.factorize(code_points)
    alphabet = pa.array(map(chr, unique_code_points), pa.string())
    return _count_ngrams(
        alphabet,
        symbol_ids,
        pc.utf8_length(texts),
        CHAR_NGRAM_SIZES,
        "",
        code_points == ord(" "),
    )


def _find_indices(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(values, pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def _count_vocabulary_ngrams(
    terms: pa.Array,
    term_symbol_ids: np.ndarray,
    term_lengths: pa.Array,
    symbol_ids: np.ndarray,
    row_lengths: pa.Array,
) -> TermCounts:
    """Count the n-grams that match a vocabulary term, sorted by row and then by term.

    Symbol IDs are flattened, with -1 for out-of-vocabulary symbols. An n-gram is extended only while it is
    a prefix of some term, and is identified by that prefix's ID.
    """
    n_symbols = term_symbol_ids.max(initial=0) + 2
    term_sizes = term_lengths.to_numpy()
    row_indices = np.repeat(np.arange(len(row_lengths)), row_lengths.to_numpy() + 1)
    # End each row with an out-of-vocabulary sentinel so that matches can't span rows.
    symbol_ids = np.insert(symbol_ids + 1, np.cumsum(row_lengths.to_numpy()), 0)
    term_symbol_ids = term_symbol_ids + 1
    term_ids = np.arange(len(terms))
    term_offsets = np.cumsum(term_sizes) - term_sizes
    prefix_ids = np.zeros(len(terms), np.int64)
    end_indices = np.arange(len(symbol_ids))
    ngram_ids = 0
    matches = [np.empty(0, np.int64)]
    for size in range(1, term_sizes.max(initial=0) + 1):
        n_keys = (prefix_ids.max() + 1) * n_symbols
        is_active = term_sizes[term_ids] >= size
        term_ids = term_ids[is_active]
        prefix_ids, prefix_keys = pd.factorize(
            prefix_ids[is_active] * n_symbols
            + term_symbol_ids[term_offsets[term_ids] + size - 1]
        )
        ngram_ids = _find_key_indices(
            ngram_ids * n_symbols + symbol_ids[end_indices], prefix_keys, n_keys
        )
        match_indices = np.flatnonzero(ngram_ids >= 0)
        end_indices = end_indices[match_indices] + 1
        ngram_ids = ngram_ids[match_indices].astype(np.int64)
        prefix_to_term = np.full(len(prefix_keys), -1)
        is_complete = term_sizes[term_ids] == size
        prefix_to_term[prefix_ids[is_complete]] = term_ids[is_complete]
        if is_complete.any():
            row_term_keys = row_indices[end_indices] << 32 | prefix_to_term[ngram_ids]
            matches.append(row_term_keys[row_term_keys >= 0])
    row_term_keys, counts = np.unique(np.concatenate(matches), return_counts=True)
    return TermCounts(terms, row_term_keys >> 32, row_term_keys & 0xFFFFFFFF, counts)


def _find_key_indices(
    query_keys: np.ndarray, keys: np.ndarray, n_keys: int
) -> np.ndarray:
    """Look up indices like ``_find_indices``, specialised for distinct integer keys below ``n_keys``."""
    if n_keys > MAX_LISTED_KEYS:
        return _find_indices(query_keys, keys)
    lookup_table = np.full(n_keys, -1, np.min_scalar_type(-len(keys)))
    lookup_table[keys] = np.arange(len(keys))
    return lookup_table[query_keys]


def _count_vocabulary_word_terms(tokens: pa.Array, terms: pa.Array) -> TermCounts:
    term_tokens = pc.split_pattern(terms, " ")
    alphabet = term_tokens.flatten().unique()
    term_symbol_ids, symbol_ids = (
        _find_indices(rows.flatten().cast(alphabet.type), alphabet)
        for rows in (term_tokens, tokens)
    )
    return _count_vocabulary_ngrams(
        terms,
        term_symbol_ids,
        term_tokens.value_lengths(),
        symbol_ids,
        tokens.value_lengths(),
    )


def _count_vocabulary_char_terms(texts: pa.Array, terms: pa.Array) -> TermCounts:
    term_symbol_ids, alphabet = pd.factorize(_code_points(terms))
    lookup_table = np.full(alphabet.max(initial=0) + 2, -1)
    lookup_table[alphabet] = np.arange(len(alphabet))
    symbol_ids = lookup_table.take(_code_points(texts), mode="clip")
    return _count_vocabulary_ngrams(
        terms, term_symbol_ids, pc.utf8_length(terms), symbol_ids, pc.utf8_length(texts)
    )


WORD_ANALYZER = Analyzer(
    "word", tokenize_words, word_ngrams, _count_word_terms, _count_vocabulary_word_terms
)
"""Word unigrams and bigrams."""

CHAR_ANALYZER = Analyzer(
    "char", pad_words, char_ngrams, _count_char_terms, _count_vocabulary_char_terms
)
"""Character n-grams of 3 to 5 code points within each space-padded word."""
