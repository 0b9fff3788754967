"""Count SentencePiece tokens when the token ids themselves aren't needed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from reqsieve.llm.arrays import dictionary_encode, sizes_to_offsets
from reqsieve.llm.frames import sanitize_text
from reqsieve.llm.piece_codec import WORD_SLICE_BYTES, split_words_with_spaces
from reqsieve.operators.batches import slice_batches

COUNTING_SLICE_BYTES = 8 << 20


def count_pieces(text: Column | str, serialized_model: bytes) -> Column:
    """Return a text's token count, or 0 if it is null or empty. The model must be one ``read_model_file`` accepts.

    Tokens in such a model never cross word boundaries, so each distinct word in a batch is encoded only once.
    """

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=serialized_model)
        for texts in slice_batches(batches, COUNTING_SLICE_BYTES):
            words, word_offsets = split_words_with_spaces(texts)
            (word_ids, vocabulary), token_counts = dictionary_encode(words), []
            # SentencePiece's dummy prefix restores the stripped leading space, unless the word was only that space.
            for word_batch in slice_batches(
                [pc.utf8_slice_codeunits(vocabulary, 1)], WORD_SLICE_BYTES
            ):
                token_counts += map(
                    len,
                    processor.encode(
                        word_batch.to_numpy(zero_copy_only=False).tolist(),
                        num_threads=1,
                    ),
                )
            yield pa.array(
                np.diff(
                    sizes_to_offsets(np.maximum(token_counts, 1)[word_ids])[
                        word_offsets
                    ]
                )
            )

    return count(sanitize_text(text))
