"""Compute MinHash signatures and exact Jaccard similarities from the word shingles of a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reqsieve.llm.arrays import (
    RangeHashes,
    distinct,
    enumerate_runs,
    dictionary_encode,
    mix_bits,
    split_words,
)

SHINGLE_WORDS = 5
# Count intersections in blocks of this many shingles to bound the size of each matrix multiplication.
SHINGLES_PER_PRODUCT = 4096


def _extract_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return lowercased words and each shingle's text id, start and stop. A text below the shingle size is one shingle."""
    words, offsets = split_words(pc.utf8_lower(texts))
    text_ids, positions = enumerate_runs(
        np.maximum(np.diff(offsets) - shingle_size + 1, 1)
    )
    start = offsets[text_ids] + positions
    return (
        words,
        text_ids,
        start,
        np.minimum(start + shingle_size, offsets[text_ids + 1]),
    )


def compute_minhash_signatures(
    texts: pa.Array, n_hashes: int, seed: int, shingle_size: int = SHINGLE_WORDS
) -> np.ndarray:
    """Return one signature per text. Two signatures match at each position with probability equal to the Jaccard similarity."""
    words, text_ids, start, stop = _extract_shingles(texts, shingle_size)
    hashes = RangeHashes.of_words(words)(start, stop).astype(np.uint32)
    shingle_offsets = np.searchsorted(text_ids, np.arange(len(texts)))
    permuted = np.empty_like(hashes)
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=n_hashes, dtype=np.uint32)
        | 1
    )
    min_hashes = [
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), shingle_offsets
        )
        for multiplier in multipliers
    ]
    return mix_bits(np.stack(min_hashes, axis=1).astype(np.uint64))


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (shingle id, text id) pairs. Shingles are dictionary-encoded, not hashed."""
    words, text_ids, start, stop = _extract_shingles(texts, shingle_size)
    word_ids = dictionary_encode(words)[0] + 1
    shingle_ids = 0
    n_texts = len(texts)
    for offset in range(shingle_size):
        next_word_ids = np.where(
            start + offset < stop, word_ids.take(start + offset, mode="clip"), 0
        )
        shingle_ids, _ = dictionary_encode(
            shingle_ids * (len(words) + 1) + next_word_ids
        )
    return np.divmod(distinct(shingle_ids * n_texts + text_ids), n_texts)


def similarity_to_majority(
    texts: pa.Array, votes: np.ndarray, shingle_size: int = SHINGLE_WORDS
) -> np.ndarray:
    """Return each text's exact Jaccard similarity to the set of shingles found in a majority of the voting texts."""
    shingle_ids, text_ids = _build_shingle_sets(texts, shingle_size)
    is_majority = 2 * np.bincount(shingle_ids, votes[text_ids]) > votes.sum()
    intersections = np.bincount(text_ids, is_majority[shingle_ids])
    return intersections / (np.bincount(text_ids) + is_majority.sum() - intersections)


def jaccard_matrix(texts: pa.Array, shingle_size: int = SHINGLE_WORDS) -> np.ndarray:
    """Return the exact pairwise Jaccard similarities of the texts' shingle sets."""
    (shingle_ids, text_ids), n_texts = _build_shingle_sets(texts, shingle_size), len(
        texts
    )
    sizes = np.bincount(text_ids)
    is_shared = np.bincount(shingle_ids) > 1
    column = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    text_ids = text_ids[is_shared[shingle_ids]]
    intersections = np.zeros((n_texts, n_texts))
    n_columns = is_shared.sum()
    for block_start in range(0, n_columns, SHINGLES_PER_PRODUCT):
        block = slice(
            *np.searchsorted(column, [block_start, block_start + SHINGLES_PER_PRODUCT])
        )
        incidence = np.zeros(
            (n_texts, min(n_columns - block_start, SHINGLES_PER_PRODUCT)), np.float32
        )
        incidence[text_ids[block], column[block] - block_start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)
