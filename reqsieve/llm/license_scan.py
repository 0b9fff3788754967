"""Detect license notices in documents, even if they are partly reworded, rewrapped or embedded in comments.

Each text is split into blocks twice as long as the longest template, with 50% overlap, so any notice fits entirely
within one block. Tokens are word bigrams, and an exact containment join finds every block that contains enough of a
template's tokens. Texts are read once and never shuffled: only the positions of license mentions and the template
tokens in each block are staged.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reqsieve.llm.arrays import distinct, enumerate_runs, sizes_to_offsets, utf8_bytes
from reqsieve.llm.containment_join import containment_join
from reqsieve.llm.frames import stage, sanitize_text
from reqsieve.llm.license_texts import PHRASES, TEMPLATES
from reqsieve.operators.batches import slice_batches
from reqsieve.operators.frames import nested_literal, record

# Normalization table that lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps other bytes to 0.
WORD_BYTES = np.frombuffer(
    bytes(byte * (byte >= 128 or chr(byte).isalnum()) for byte in range(256)).lower(),
    np.uint8,
)
SCAN_RESULT_TYPE = (
    "struct<n_words: long, mentions: array<struct<start: long, phrase: long>>, "
    "blocks: array<struct<start: long, tokens: array<int>>>>"
)


@dataclass(frozen=True)
class LicenseScanSettings:
    """The (label, text) pairs to search for, and the fraction of a template's tokens that a block must contain.

    A document that contains one of the ``phrases`` scores at least ``mention_score``.
    """

    templates: Sequence[tuple[str, str]] = TEMPLATES
    phrases: Sequence[tuple[str, str]] = PHRASES
    threshold: float = 0.8
    mention_score: float = 0.5


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offset into it."""
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    normalized = WORD_BYTES[data]
    in_word = normalized > 0
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(stops - starts)),
        pa.py_buffer(normalized[in_word]),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ), np.searchsorted(starts, offsets)


def _group_by_text(
    offsets: np.ndarray, word_indices: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group records into one list per text by their ``word_indices``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(word_indices, offsets),
        pa.StructArray.from_arrays(fields.values(), fields),
    )


class _LicenseMatcher:
    """Extracts phrase mentions and per-block template tokens from texts."""

    def __init__(self, settings: LicenseScanSettings):
        words, offsets = _split_words(
            pa.array([text for _, text in (*settings.phrases, *settings.templates)])
        )
        self.vocabulary = words.unique()
        word_ids = self._numbered(words)
        patterns = [word_ids[start:stop] for start, stop in pairwise(offsets)]
        self.phrases = patterns[: len(settings.phrases)]
        templates = patterns[len(settings.phrases) :]
        if min(map(len, templates), default=0) < 2 or not all(map(len, self.phrases)):
            raise ValueError(
                "a scan needs templates, each of two words or more, and a phrase needs a word"
            )
        template_bigrams = [
            self._pair(template[:-1], template[1:]) for template in templates
        ]
        self.pairs = distinct(np.concatenate(template_bigrams))
        self.stride = max(map(len, templates))
        self.templates = [
            set(np.searchsorted(self.pairs, bigrams).tolist())
            for bigrams in template_bigrams
        ]

    def read(self, texts: pa.Array) -> pa.StructArray:
        """Scan the texts and return one ``SCAN_RESULT_TYPE`` struct for each."""
        words, offsets = _split_words(texts)
        word_ids, (text_indices, positions) = self._numbered(words), enumerate_runs(
            np.diff(offsets)
        )
        words_left = np.diff(offsets)[text_indices] - positions
        mention_starts, phrase_ids = self._mentions(word_ids, words_left)
        block_starts, tokens = self._blocks(word_ids, words_left, positions)
        mentions = _group_by_text(
            offsets, mention_starts, start=positions[mention_starts], phrase=phrase_ids
        )
        blocks = _group_by_text(
            offsets, block_starts, start=positions[block_starts], tokens=tokens
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), mentions, blocks], ["n_words", "mentions", "blocks"]
        )

    def _numbered(self, words: pa.Array) -> np.ndarray:
        return (
            pc.index_in(words, self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * len(self.vocabulary) + second

    def _mentions(
        self, word_ids: np.ndarray, words_left: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        mention_keys = [np.empty(0, np.int64)]
        for phrase_id, phrase in enumerate(self.phrases):
            starts = np.flatnonzero(
                (word_ids == phrase[0]) & (words_left >= len(phrase))
            )
            for offset in range(1, len(phrase)):
                starts = starts[word_ids[starts + offset] == phrase[offset]]
            mention_keys.append(starts << 32 | phrase_id)
        return np.divmod(np.sort(np.concatenate(mention_keys)), 1 << 32)

    def _blocks(
        self, word_ids: np.ndarray, words_left: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        starts = np.flatnonzero(
            (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & (words_left[:-1] > 1)
        )
        tokens = (
            pc.index_in(
                self._pair(word_ids[starts], word_ids[starts + 1]), pa.array(self.pairs)
            )
            .fill_null(-1)
            .to_numpy()
        )
        starts = starts[tokens >= 0]
        tokens = tokens[tokens >= 0]
        block_keys = (starts - positions[starts] % self.stride) << 32 | tokens
        prev_block_keys = block_keys[positions[starts] >= self.stride] - (
            self.stride << 32
        )
        block_starts, tokens = np.divmod(
            distinct(np.append(block_keys, prev_block_keys)), 1 << 32
        )
        block_starts, sizes = np.unique(block_starts, return_counts=True)
        return block_starts, pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), tokens.astype(np.int32)
        )


def _lookup_label(patterns: Sequence[tuple[str, str]], index: Column) -> Column:
    return nested_literal([label for label, _ in patterns], "array<string>")[index]


def scan_licenses(
    docs: DataFrame, settings: LicenseScanSettings = LicenseScanSettings()
) -> DataFrame:
    """Scan each row's ``text`` for licenses and return its ``doc_id``, ``n_words`` and the columns below.

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching is case-insensitive for ASCII letters
    only, and word positions are zero-based.

    - ``mentions``: the ``start`` and ``label`` of every exact phrase match, ordered by position.
    - ``matches``: the ``start``, ``label`` and ``containment`` of every block that matches a template, ordered by
      position. The threshold is inclusive, and a notice that falls in two blocks is reported for both.
    - ``labels``: the sorted distinct labels of both.
    - ``score``: the highest containment or mention score, or 0 if there is neither.

    Null and empty texts have no words and no labels. Rows are scanned independently, so null ids and duplicates get
    their own results. Other columns are neither read nor returned.
    """
    matcher = _LicenseMatcher(settings)

    @arrow_udf(SCAN_RESULT_TYPE)
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(matcher.read, slice_batches(batches))

    scanned_df = docs.select(
        "doc_id", scan_texts(sanitize_text()).alias("reading")
    ).select("doc_id", "reading.*")
    scanned_df = stage(scanned_df.withColumn("row_no", monotonically_increasing_id()))
    block_matches = containment_join(
        scanned_df.select("row_no", inline("blocks")),
        matcher.templates,
        settings.threshold,
    )
    match = struct(
        "start",
        _lookup_label(settings.templates, col("template")).alias("label"),
        "containment",
    )
    matches = block_matches.groupBy("row_no").agg(
        sort_array(collect_list(match)).alias("matches")
    )

    def label_mention(mention: Column) -> Column:
        return record(
            {
                "start": mention["start"],
                "label": _lookup_label(settings.phrases, mention["phrase"]),
            }
        )

    result_cols = transform("mentions", label_mention).alias("mentions"), coalesce(
        "matches", array()
    ).alias("matches")
    mention_score = when(size("mentions") > 0, settings.mention_score).otherwise(0.0)
    return (
        scanned_df.join(matches, "row_no", "left")
        .select("doc_id", "n_words", *result_cols)
        .withColumn(
            "labels", sort_array(array_union("mentions.label", "matches.label"))
        )
        .withColumn("score", greatest(array_max("matches.containment"), mention_score))
    )
