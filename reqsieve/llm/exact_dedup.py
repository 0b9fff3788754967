"""Exact deduplication using composable polynomial fingerprints.

The fingerprint of the bytes ``b`` is their length and the sum of ``b[i] * BASE^i`` modulo a prime. A
chunk starting at ``offset`` contributes its own hash times ``BASE^offset``, so the chunks of a large
document can be hashed in separate tasks and summed in any order. Matching fingerprints only identify
candidates. Each is then compared with its group's representative chunk by chunk, so a hash collision
can't merge different texts and no task holds a group or even two whole documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    length,
    lit,
    sequence,
    struct,
    substring,
)

from reqsieve.llm.arrays import HASH_BASE
from reqsieve.llm.frames import (
    DOC_KEY_TYPE,
    pack_columns,
    document_key,
    is_first_occurrence,
    restore_columns,
    stage,
    sanitize_text,
    join_with_texts,
)
from reqsieve.operators.joins import join_salted

# A chunk's hash is summed in two halves of this many bits to avoid 64-bit overflow.
HALF_BITS = 31
MAX_CHUNK_BYTES = 1 << 24
BYTES_PER_SALT = 64 << 20


def normalized_bytes(text: Column | str = "text") -> Column:
    """Normalize text for comparison: return its UTF-8 bytes with only ASCII A-Z lowercased."""
    return _lowercase_ascii(sanitize_text(text).cast("binary"))


def _lowercase_ascii(data: Column) -> Column:
    @arrow_udf("binary")
    def lower(values: pa.Array) -> pa.Array:
        return pa.array((value.as_py().lower() for value in values), pa.binary())

    return lower(data)


@dataclass(frozen=True)
class FingerprintSettings:
    """Chunk size and prime modulus for fingerprinting. Neither affects which texts are considered equal."""

    chunk_bytes: int = 1 << 16
    modulus: int = (1 << 61) - 1

    def __post_init__(self):
        if not (
            0 < self.chunk_bytes <= MAX_CHUNK_BYTES
            and 1 < self.modulus < 1 << 2 * HALF_BITS
        ):
            raise ValueError(
                f"a chunk has 1 to {MAX_CHUNK_BYTES} bytes and the modulus at most {2 * HALF_BITS} bits"
            )

    def chunks(self, texts: DataFrame) -> DataFrame:
        """Explode ``data`` to one row per chunk, with its ``offset``. Empty data yields one empty chunk."""
        offsets = sequence(
            lit(0), greatest(length("data") - 1, lit(0)), lit(self.chunk_bytes)
        )
        chunk = substring("data", col("offset") + 1, self.chunk_bytes)
        return texts.withColumn("offset", explode(offsets)).withColumn("data", chunk)

    def fingerprints(self, texts: DataFrame) -> DataFrame:
        """Compute the ``fingerprint`` of the lowercased ``data`` and the row count ``n_rows`` for each ``doc``."""
        is_multi_chunk = length("data") > self.chunk_bytes
        repartitioned = self.chunks(texts.where(is_multi_chunk)).repartition(
            "doc", "offset"
        )
        chunks = self.chunks(texts.where(~is_multi_chunk)).unionByName(repartitioned)
        terms = chunks.mapInArrow(
            self._terms, f"doc {DOC_KEY_TYPE}, offset int, end int, term long"
        )
        # Each duplicate row of a document adds all its terms again, so divide the sum by the row count.
        n_rows = count_if(col("offset") == 0)
        hash_value = F.sum(col("term").cast("decimal(19)")) / n_rows % self.modulus
        fingerprint = struct(
            F.max("end").alias("n_bytes"), hash_value.cast("long").alias("value")
        )
        return terms.groupBy("doc").agg(
            fingerprint.alias("fingerprint"), n_rows.alias("n_rows")
        )

    def _terms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = accumulate(
            repeat(HASH_BASE, self.chunk_bytes - 1),
            lambda acc, x: acc * x % self.modulus,
            initial=1,
        )
        power_halves = np.array(
            np.divmod(np.fromiter(powers, np.int64), 1 << HALF_BITS)
        )
        for batch in batches:
            ends, terms = [], []
            for chunk, offset in zip(batch["data"], batch["offset"].to_pylist()):
                data = np.frombuffer(chunk.as_py().lower(), np.uint8)
                high, low = np.einsum(
                    "hi,i", power_halves[:, : len(data)], data.astype(np.int64)
                ).tolist()
                ends.append(offset + len(data))
                terms.append(
                    ((high << HALF_BITS) + low)
                    * pow(HASH_BASE, offset, self.modulus)
                    % self.modulus
                )
            term_cols = {
                "end": pa.array(ends, pa.int32()),
                "term": pa.array(terms, pa.int64()),
            }
            yield pa.record_batch(
                {"doc": batch["doc"], "offset": batch["offset"]} | term_cols
            )


def _find_duplicate_candidates(pending: DataFrame) -> DataFrame:
    """Return documents whose fingerprint occurs in multiple rows, with the group's largest ``doc`` as ``leader``."""
    groups = pending.groupBy("fingerprint").agg(
        F.max("doc").alias("leader"), F.sum("n_rows").alias("n_suspects")
    )
    return join_salted(
        pending,
        stage(groups.where("n_suspects > 1")),
        ["fingerprint"],
        "n_suspects",
        "doc",
    )


def _compare_with_representatives(
    candidates: DataFrame, settings: FingerprintSettings
) -> DataFrame:
    """Flag each candidate as ``same`` if every chunk of its ``data`` matches its group's representative."""
    chunks = stage(
        settings.chunks(candidates).withColumn("data", _lowercase_ascii(col("data")))
    )
    expected = chunks.where("doc = leader").select(
        "leader", "offset", "n_suspects", col("data").alias("expected")
    )
    chunks_per_salt = BYTES_PER_SALT // settings.chunk_bytes
    joined = join_salted(
        chunks.drop("n_suspects"),
        expected.distinct(),
        ["leader", "offset"],
        "n_suspects",
        "doc",
        chunks_per_salt,
    )
    all_chunks_match = bool_and(col("data") == col("expected")).alias("same")
    return joined.groupBy("doc", "fingerprint", "n_rows", "leader").agg(
        all_chunks_match
    )


def mark_exact_duplicates(
    docs: DataFrame, settings: FingerprintSettings = FingerprintSettings()
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows of ``doc_id`` and ``text``.

    Texts are compared by ``normalized_bytes``, so null and empty texts form one group. Exactly one row
    per group is kept: the one with the largest id, with null ids ranked lowest and ties broken
    arbitrarily. ``group_size`` counts rows.
    """
    texts = docs.select(
        document_key().alias("doc"), sanitize_text().cast("binary").alias("data")
    )
    pending = stage(settings.fingerprints(texts))
    confirmed = []
    # Another pass is only needed after a hash collision. The mismatched documents get a new representative.
    while not confirmed or not pending.isEmpty():
        compared = stage(
            _compare_with_representatives(
                join_with_texts(_find_duplicate_candidates(pending), texts), settings
            )
        )
        confirmed.append(compared.where("same"))
        pending = compared.where("not same").select(pending.columns)
    members = reduce(DataFrame.unionByName, confirmed)
    sizes = stage(members.groupBy("leader").agg(F.sum("n_rows").alias("group_size")))
    groups = join_salted(
        members.select("doc", "leader"), sizes, ["leader"], "group_size", "doc"
    )
    representative = coalesce("leader", "doc")
    return restore_columns(
        pack_columns(docs, doc=document_key()).join(groups, "doc", "left"),
        docs,
        keep_id=representative["doc_id"],
        group_size=coalesce("group_size", lit(1)),
        kept=(representative == col("doc")) & is_first_occurrence("doc"),
    )
