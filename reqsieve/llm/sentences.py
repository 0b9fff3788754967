"""Split a batch of texts into sentences, each represented as a set of normalized, deobfuscated words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reqsieve.llm.arrays import distinct, dictionary_encode, sizes_to_offsets

# Minimum number of consecutive single letters to merge into one word, e.g. "w o r d".
SPELT_OUT_LETTERS = 4


class Sentences(NamedTuple):
    """Sentence ``sentence[i]`` contains ``vocabulary[word[i]]``; text ``t`` starts at sentence ``offsets[t]``."""

    vocabulary: pa.Array
    sentence: np.ndarray
    word: np.ndarray
    offsets: np.ndarray

    def as_lists(self) -> pa.ListArray:
        """Return one list of words per sentence."""
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(self.sentence)),
            self.vocabulary.take(self.word),
        )


def _merge_single_letter_runs(
    word_ids: np.ndarray, vocabulary: pa.Array, is_line_start: np.ndarray
) -> pa.Array:
    """Remap runs of single letters in place to the id of the word they spell, and return the extended vocabulary."""
    is_single = (pc.utf8_length(vocabulary).to_numpy() == 1)[word_ids]
    continues_run = is_single[1:] & is_single[:-1] & ~is_line_start[1:]
    first, last = (
        np.flatnonzero(np.diff(continues_run, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    is_long_run = last - first + 1 >= SPELT_OUT_LETTERS
    merged_words = []
    for run_first, run_last in zip(first[is_long_run], last[is_long_run]):
        run = slice(run_first, run_last + 1)
        merged_words.append("".join(vocabulary.take(word_ids[run]).to_pylist()))
        word_ids[run] = len(vocabulary) + len(merged_words) - 1
    return pa.concat_arrays([vocabulary, pa.array(merged_words, vocabulary.type)])


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at newlines and after tokens ending in ``.``, ``!`` or ``?``, reducing words to lowercase letters.

    Every text has at least one sentence, and every sentence at least one (possibly empty) word. Neither is truncated.
    """
    lines = pc.split_pattern(pc.utf8_lower(texts), "\n")
    tokens = pc.utf8_split_whitespace(lines.flatten())
    token_ids, unique_tokens = dictionary_encode(tokens.flatten())
    token_to_word, vocabulary = dictionary_encode(
        pc.replace_substring_regex(unique_tokens, r"[^\pL\pM]+", "")
    )
    word_ids = token_to_word[token_ids]
    line_offsets = sizes_to_offsets(tokens.value_lengths().to_numpy())
    is_start = np.zeros(len(token_ids), bool)
    is_start[line_offsets[:-1]] = True
    vocabulary = _merge_single_letter_runs(word_ids, vocabulary, is_start)
    is_start[1:] |= pc.match_substring_regex(unique_tokens, "[.!?]$").to_numpy(False)[
        token_ids[:-1]
    ]
    sentence_ids = np.cumsum(is_start) - 1
    offsets = np.append(sentence_ids, sentence_ids[-1] + 1)[
        line_offsets[sizes_to_offsets(lines.value_lengths().to_numpy())]
    ]
    packed_pairs = distinct(sentence_ids << 32 | word_ids)
    return Sentences(vocabulary, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, offsets)
