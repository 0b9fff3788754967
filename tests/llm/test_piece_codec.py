import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from reqsieve.llm import queries
from reqsieve.llm.piece_codec import BatchCodec, decode, encode, tokenize
from reqsieve.llm.piece_model import read_piece_model
from reqsieve.llm.token_counts import count_pieces
from tests.llm.support import (
    create_df,
    edge_case_documents,
    add_clashing_columns,
    check_and_drop_clashing_columns,
)
from tests.support.tables import assert_rows_equal, collect_tuples

# Runs of spaces all have the same merge score, and some of these characters are out of vocabulary.
FRAGMENTS = [
    " ",
    "  ",
    " " * 9,
    "a",
    "aa",
    "th",
    "e",
    "ing",
    "=",
    "-",
    "\n",
    "▁",
    "é",
    "漢",
    "𐍈",
    "<s>",
    "<0x41>",
    "1",
]


def values(slices) -> list:
    return [value for chunk in slices for value in chunk.to_pylist()]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE))
    )


@pytest.fixture(scope="module")
def model():
    return queries.load_piece_model()


@pytest.fixture(scope="module")
def codec(model):
    return BatchCodec(model)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert values(codec.encode(pa.array(texts))) == library.encode(texts, num_threads=1)


def test_encode_matches_sentencepiece_for_entire_vocabulary(codec, library, model):
    texts = [piece + piece[::-1] for piece in model.ids] + list(model.ids)
    assert values(codec.encode(pa.array(texts * 5))) == library.encode(texts) * 5


@settings(deadline=None, max_examples=300)
@given(
    ids=st.lists(st.integers(3, 300) | st.integers(3, 31_999) | st.just(0), max_size=12)
)
def test_decode_matches_sentencepiece(codec, library, ids):
    ids_with_bos_eos = [1, *ids, 2]
    assert (
        values(codec.decode(pa.array([ids, ids_with_bos_eos], pa.list_(pa.int32()))))
        == [library.decode(ids_with_bos_eos)] * 2
    )


def test_tokenize_handles_edge_cases(spark, model, library):
    rows = [*edge_case_documents(), (1, " " * 5_000 + "end")]
    docs = add_clashing_columns(create_df(spark, rows), "ids")
    expected = [
        (*row, ids, len(ids), row[1] or "")
        for row in rows
        for ids in [library.encode(row[1] or "")]
    ]
    assert_rows_equal(check_and_drop_clashing_columns(tokenize(docs, model)), expected)
    assert tokenize(docs.limit(0), model).isEmpty()


def test_token_count_from_distinct_words_matches_full_encoding_length(spark, library):
    rng = random.Random(1)
    token_count = count_pieces("text", library.serialized_model_proto())
    rows = [
        *edge_case_documents(),
        *((n, "".join(rng.choices(FRAGMENTS, k=n % 12))) for n in range(600)),
    ]
    for input_rows in (rows, [(1, None), (2, "")]):
        expected = [(*row, len(library.encode(row[1] or ""))) for row in input_rows]
        assert_rows_equal(
            create_df(spark, input_rows).withColumn("n", token_count), expected
        )


def test_encode_and_decode_columns_handle_null_and_invalid_input(spark, model):
    df = create_df(
        spark,
        [(None, b"a\xffb"), ([None, -1, 264, 99_999], None)],
        "ids array<int>, data binary",
    )
    result = df.select(
        decode(col("ids"), model),
        decode(encode(col("data").cast("string"), model), model),
    )
    assert collect_tuples(result) == [("", "a�b"), ("a", "")]


def test_rejects_model_with_unsupported_normalizer(library, tmp_path):
    altered = ModelProto.FromString(library.serialized_model_proto())
    altered.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "altered.model").write_bytes(altered.SerializeToString())
    with pytest.raises(ValueError, match="normalisation"):
        read_piece_model(str(tmp_path / "altered.model"))


def test_job_digests_match_sentencepiece(spark, sample, library):
    def compute_digests(text: str | None) -> tuple:
        ids = library.encode(text or "")
        hash_inputs = ",".join(map(str, ids)), library.decode(ids)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    expected = [(doc.doc_id, *compute_digests(doc.text)) for doc in sample.documents]
    assert_rows_equal(queries.sentencepiece_round_trip(spark, sample.dir), expected)
