"""Encode texts to SentencePiece ids and decode them, row by row and without a shuffle.

No piece spans two words, so each batch is split into words and only the distinct words are encoded. They are
sorted to maximise reuse of the prefix table's rows, and Arrow copies their ids to every occurrence.
"""

import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, size

from reqsieve.llm.arrays import sizes_to_offsets, utf8_bytes
from reqsieve.llm.frames import pack_columns, restore_columns, sanitize_text
from reqsieve.llm.piece_model import SPACE_MARK, PieceModel, PrefixTable
from reqsieve.operators.batches import slice_batches

# Larger batches contain more duplicate words, but need several times their size in memory.
BATCH_BYTES = 16 << 20
WORD_SLICE_BYTES = 256 << 10
UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


def split_words_with_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words with their leading spaces, and each text's offset into that array."""
    texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    dummy_prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    data, offsets = utf8_bytes(pc.binary_join_element_wise(dummy_prefix, texts, ""))
    is_space = data == ord(" ")
    is_start = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_start[1:-1])
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return words, np.searchsorted(starts, offsets)


class BatchCodec:
    """Encodes and decodes the Arrow batches of one task."""

    def __init__(self, model: PieceModel):
        self._table = PrefixTable(model)
        self._is_control = np.array([not surface for surface in model.surfaces])
        # The second half of the surface table is used for a text's first piece and omits the dummy prefix.
        first_piece_surfaces = list(model.surfaces)
        for piece, piece_id in model.ids.items():
            first_piece_surfaces[piece_id] = piece.removeprefix(" ").encode()
        self._surfaces = pa.array(model.surfaces + first_piece_surfaces)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the ids of each text, one slice at a time. Only dictionary-encoded words are held for the whole batch."""
        word_slices = [
            (pc.dictionary_encode(words), offsets)
            for words, offsets in map(split_words_with_spaces, slice_batches([texts]))
        ]
        batch_words = pc.dictionary_encode(
            pa.concat_arrays(words.dictionary for words, _ in word_slices)
        )
        ids = self._encode_words(batch_words.dictionary)
        starts = sizes_to_offsets([len(words.dictionary) for words, _ in word_slices])
        for (words, text_offsets), start in zip(word_slices, starts):
            ids_per_word = ids.take(batch_words.indices[start:].take(words.indices))
            yield pa.ListArray.from_arrays(
                ids_per_word.offsets.take(text_offsets), ids_per_word.values
            )

    def decode(self, id_lists: pa.ListArray) -> Iterator[pa.Array]:
        """Decode each list of ids to text, one slice at a time."""
        return map(self._decode_slice, slice_batches([id_lists]))

    def round_trip(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        """Yield the ``ids`` of each text and the text ``decoded`` from them, one slice at a time."""
        for ids in self.encode(texts):
            yield pa.StructArray.from_arrays(
                [ids, self._decode_slice(ids)], ["ids", "decoded"]
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words).to_numpy()
        ids = array("i")
        offsets = array("i", [0])
        for word_slice in slice_batches([words.take(order)], WORD_SLICE_BYTES):
            for word in word_slice.to_numpy(zero_copy_only=False):
                ids.extend(self._table.encode(word))
                offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids)).take(
            np.argsort(order)
        )

    def _decode_slice(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._is_control)
        is_visible = (
            (ids >= 0) & (ids < vocab_size) & ~self._is_control.take(ids, mode="clip")
        )
        offsets = sizes_to_offsets(is_visible)[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        ids = ids[is_visible]
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        texts = (value.as_py().decode(errors="surrogateescape") for value in data)
        return pa.array(
            (
                text if text.isascii() else UNDECODED_BYTE.sub("�", text)
                for text in texts
            ),
            pa.string(),
        )


def _make_codec_udf(
    model: PieceModel,
    codec_method: Callable[[BatchCodec, pa.Array], Iterator[pa.Array]],
    return_type: str,
) -> Callable:
    @arrow_udf(return_type)
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BatchCodec(model)
        for batch in slice_batches(batches, BATCH_BYTES):
            yield from codec_method(codec, batch)
            # Workers are reused across tasks, and Arrow's allocator would otherwise retain its peak memory.
            pa.default_memory_pool().release_unused()

    return convert


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode a text to the same ids as the sentencepiece library, without BOS or EOS ids.

    A null or empty text gives no ids. Control strings such as ``<s>`` are treated as ordinary text, and
    merges with equal scores are applied leftmost first.
    """
    return _make_codec_udf(model, BatchCodec.encode, "array<int>")(sanitize_text(text))


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of ids to text. Each byte id that is not part of a valid UTF-8 sequence becomes U+FFFD.

    Control ids, nulls and ids outside the vocabulary are skipped, and a null array gives an empty text.
    """
    return _make_codec_udf(model, BatchCodec.decode, "string")(ids.cast("array<int>"))


def tokenize(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and the text ``decoded`` from the ids to rows with a ``text``.

    Combines ``encode`` and ``decode`` in one pass. Each row is processed independently, including duplicates.
    """
    round_trip = _make_codec_udf(
        model, BatchCodec.round_trip, "struct<ids: array<int>, decoded: string>"
    )
    tokenized = pack_columns(docs, coded=round_trip(sanitize_text()))
    ids = col("coded.ids")
    return restore_columns(
        tokenized,
        docs,
        ids=ids,
        n_tokens=size(ids).cast("long"),
        decoded=col("coded.decoded"),
    )
