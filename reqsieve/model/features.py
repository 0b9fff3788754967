"""The feature space: word TF-IDF, character TF-IDF and hand-crafted features, concatenated into one vector."""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    sequence,
    struct,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructType

from reqsieve.concurrency import map_concurrently
from reqsieve.functions.numbers import percentage
from reqsieve.functions.structure import FEATURE_NAMES, extract_structural_features
from reqsieve.operators.batches import slice_batches
from reqsieve.operators.frames import record
from reqsieve.operators.ngrams import CHAR_ANALYZER, WORD_ANALYZER
from reqsieve.operators.terms import (
    CHAR_RULE,
    WORD_RULE,
    SparseEntries,
    Vocabulary,
    VocabularyRule,
    fit_vocabulary,
)
from reqsieve.storage import files

FEATURE_SPACE_FILE = "feature_space.json"
MANUAL = "manual"
ANALYZERS = (WORD_ANALYZER, CHAR_ANALYZER)


def _build_feature_inputs(text: Column) -> Column:
    """Build a struct of each analyzer's preprocessed text and the structural features, before term counting."""
    prepared = [analyzer.prepare(text).alias(analyzer.name) for analyzer in ANALYZERS]
    return struct(*prepared, array(*extract_structural_features(text)).alias(MANUAL))


def _compute_unscaled_cells(
    vocabularies: Sequence[Vocabulary], inputs: pa.StructArray
) -> SparseEntries:
    blocks, column_offset = [], 0
    for vocabulary in vocabularies:
        row, term_no, weight = vocabulary.weigh(inputs.field(vocabulary.analyzer.name))
        blocks.append((row, column_offset + term_no, weight))
        column_offset += len(vocabulary.terms)
    manual_features = (
        inputs.field(MANUAL).flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    row, feature_no = np.nonzero(manual_features)
    blocks.append((row, column_offset + feature_no, manual_features[row, feature_no]))
    return tuple(map(np.concatenate, zip(*blocks)))


def cells_to_sparse_vectors(
    cells: SparseEntries, n_rows: int, scales: np.ndarray
) -> pa.StructArray:
    """Scale sparse matrix cells and convert them to Spark ML's sparse vector layout."""
    row, column, value = cells
    order = np.argsort(row << 32 | column, kind="stable")
    offsets = pa.array(
        np.append(0, np.cumsum(np.bincount(row, minlength=n_rows))), pa.int32()
    )
    fields = {
        "type": np.zeros(n_rows, np.int8),
        "size": np.full(n_rows, len(scales), np.int32),
        "indices": pa.ListArray.from_arrays(offsets, column[order].astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, (value / scales[column])[order]),
    }
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def sparse_vectors_to_cells(vectors: pa.StructArray) -> SparseEntries:
    """Convert a batch of ``features_as_struct`` values to sparse matrix cells, ordered by row and then column."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    row = np.repeat(np.arange(len(vectors)), indices.value_lengths())
    return (
        row,
        indices.flatten().to_numpy().astype(np.int64),
        values.flatten().to_numpy(),
    )


def _isolate_failures(
    encode: Callable[[pa.Array], pa.Array], inputs: pa.Array, fallback: pa.Array
) -> pa.Array:
    """Return ``struct<vector, failed>`` per row, bisecting a failing batch to isolate the bad rows."""
    try:
        vectors, failed = encode(inputs), False
    except Exception:
        if len(inputs) > 1:
            halves = inputs[: len(inputs) // 2], inputs[len(inputs) // 2 :]
            return pa.concat_arrays(
                [_isolate_failures(encode, half, fallback) for half in halves]
            )
        logging.getLogger(__name__).exception("a text could not be vectorised")
        vectors, failed = fallback, True
    return pa.StructArray.from_arrays(
        [vectors, np.full(len(vectors), failed)], names=["vector", "failed"]
    )


def fit_vocabularies(
    documents: DataFrame,
    n_documents: int,
    rules: Sequence[VocabularyRule] = (WORD_RULE, CHAR_RULE),
) -> list[Vocabulary]:
    """Fit the word and character vocabularies on the ``payload`` column."""
    return map_concurrently(
        documents.sparkSession,
        lambda rule: fit_vocabulary(documents, rule, n_documents),
        rules,
    )


def block_widths(vocabularies: Sequence[Vocabulary]) -> dict[str, int]:
    """Return the number of matrix columns in each feature block, in column order."""
    return {v.analyzer.name: len(v.terms) for v in vocabularies} | {
        MANUAL: len(FEATURE_NAMES)
    }


def profile_columns(
    documents: DataFrame, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    """Compute the maximum (``peak``) and non-zero count (``n_nonzero``) per ``column_no`` of the unscaled matrix."""
    n_features = sum(block_widths(vocabularies).values())

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        max_values = np.zeros(n_features)
        nonzero_counts = np.zeros(n_features, np.int64)
        for batch in slice_batches(batches):
            _, column, value = _compute_unscaled_cells(vocabularies, batch["inputs"])
            np.maximum.at(max_values, column, value)
            nonzero_counts += np.bincount(column, minlength=n_features)
        yield pa.record_batch(
            {
                "column_no": np.arange(n_features),
                "peak": max_values,
                "filled": nonzero_counts,
            }
        )

    return (
        documents.select(_build_feature_inputs(col("payload")).alias("inputs"))
        .mapInArrow(profile_partition, "column_no long, peak double, filled long")
        .groupBy("column_no")
        .agg(F.max("peak").alias("peak"), F.sum("filled").alias("n_nonzero"))
    )


def compute_block_statistics(documents: DataFrame, n_documents: int) -> DataFrame:
    """Compute the shape and density of each ``block`` of the feature matrix, and of the whole matrix ('all')."""
    vocabularies = fit_vocabularies(documents, n_documents)
    widths = block_widths(vocabularies)

    def summarize_block(block: str, offset: int, width: int) -> Column:
        n_nonzero = F.sum(
            when(col("column_no").between(offset, offset + width - 1), col("n_nonzero"))
        )
        shape = {
            "block": block,
            "n_rows": lit(n_documents).cast("long"),
            "n_columns": width,
        }
        return record(shape | {"n_nonzero": coalesce(n_nonzero, lit(0))})

    offsets = accumulate(widths.values(), initial=0)
    blocks = [
        *map(summarize_block, widths, offsets, widths.values()),
        summarize_block("all", 0, sum(widths.values())),
    ]
    density = percentage(col("n_nonzero"), col("n_rows") * col("n_columns"))
    return (
        profile_columns(documents, vocabularies)
        .agg(inline(array(*blocks)))
        .withColumn("density_pct", density)
    )


@dataclass(frozen=True)
class FeatureSpace:
    """The fitted vocabularies and scales used to vectorize text. Training and scoring share one instance."""

    vocabularies: Sequence[Vocabulary]
    scales: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        rules: Sequence[VocabularyRule] = (WORD_RULE, CHAR_RULE),
    ) -> "FeatureSpace":
        """Fit on the ``payload`` column. A feature's scale is its maximum value, or 1 if it is always zero."""
        vocabularies = fit_vocabularies(documents, documents.count(), rules)
        max_values = (
            profile_columns(documents, vocabularies)
            .toArrow()
            .sort_by("column_no")["peak"]
            .to_numpy()
        )
        return cls(vocabularies, np.where(max_values > 0, max_values, 1.0))

    @property
    def width(self) -> int:
        """The number of columns in the feature matrix."""
        return len(self.scales)

    def encode(self, inputs: pa.StructArray) -> pa.StructArray:
        """Vectorize one Arrow batch of preprocessed texts. Runs on the executors."""
        return pa.concat_arrays(
            cells_to_sparse_vectors(
                _compute_unscaled_cells(self.vocabularies, texts),
                len(texts),
                self.scales,
            )
            for texts in slice_batches([inputs])
        )

    def vectorize(self, text: Column) -> Column:
        """Convert text to a sparse Spark ML vector. Nothing is refitted, so values may exceed 1."""

        @arrow_udf(VectorUDT())
        def encode_batch(inputs: pa.Array) -> pa.Array:
            return self.encode(inputs)

        return encode_batch(_build_feature_inputs(text))

    def try_vectorize(
        self,
        text: Column,
        postprocess: Callable[[pa.StructArray], pa.StructArray] | None = None,
    ) -> Column:
        """Return ``struct<vector, failed>``, flagging texts that can't be vectorized instead of raising.

        ``postprocess``, if given, maps each batch of vectors to new vectors within the same task.
        """
        zero_vector = cells_to_sparse_vectors(
            tuple(np.empty((3, 0), np.int64)), 1, self.scales
        )

        @arrow_udf(StructType().add("vector", VectorUDT()).add("failed", "boolean"))
        def try_encode_batch(inputs: pa.Array) -> pa.Array:
            vectors, failed = _isolate_failures(
                self.encode, inputs, zero_vector
            ).flatten()
            return pa.StructArray.from_arrays(
                [postprocess(vectors) if postprocess else vectors, failed],
                names=["vector", "failed"],
            )

        return try_encode_batch(_build_feature_inputs(text))

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` column by vectorizing ``payload``."""
        return df.withColumn("features", self.vectorize(col("payload")))

    def to_json(self) -> str:
        """Serialize both vocabularies, their IDF weights and the column scales to JSON."""
        data = {
            v.analyzer.name: {"terms": v.terms.to_pylist(), "idf": v.idf.tolist()}
            for v in self.vocabularies
        }
        return json.dumps(data | {"scales": self.scales.tolist()})

    @classmethod
    def from_json(cls, text: str) -> "FeatureSpace":
        """Deserialize the output of ``to_json``."""
        data = json.loads(text)
        vocabularies = [
            Vocabulary(
                a,
                pa.array(data[a.name]["terms"], pa.string()),
                np.array(data[a.name]["idf"]),
            )
            for a in ANALYZERS
        ]
        return cls(vocabularies, np.array(data["scales"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the feature space to a single JSON file."""
        files.write_text(spark, path, self.to_json())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureSpace":
        """Load a feature space written by ``save``."""
        return cls.from_json(
            files.read_text(spark, files.require(spark, path, "the fitted features"))
        )


class PackedRows(NamedTuple):
    """``rows`` of ``label``, ``row_id`` and ``packed``, a column that is shuffled in place of the feature vector.

    After the shuffle, Spark applies ``prepare`` to that column, and ``unpack`` converts each batch to vectors.
    """

    rows: DataFrame
    prepare: Callable[[Column], Column]
    unpack: Callable[[pa.StructArray], pa.StructArray]

    @classmethod
    def of_vectors(cls, matrix: DataFrame) -> "PackedRows":
        """Pack the precomputed ``features`` unchanged."""
        return cls(
            matrix.select("label", "row_id", features_as_struct().alias("packed")),
            lambda c: c,
            lambda batch: batch,
        )

    @classmethod
    def of_texts(cls, corpus: DataFrame, space: FeatureSpace) -> "PackedRows":
        """Pack the raw ``payload``, which yields a bit-identical vector and is about twenty times smaller."""
        return cls(
            corpus.select("label", "row_id", col("payload").alias("packed")),
            _build_feature_inputs,
            space.encode,
        )


def features_as_struct() -> Column:
    """Return the sparse ``features`` as a plain ``struct<size, indices, values>``."""
    return unwrap_udt("features")


def get_sparse_parts() -> Column:
    """Like ``features_as_struct``, but also supports dense ``features``."""
    size, indices, values = (
        features_as_struct()[name] for name in ("size", "indices", "values")
    )
    indices = coalesce(indices, sequence(lit(0), F.size(values) - 1))
    return record(
        {"size": coalesce(size, F.size(values)), "indices": indices, "values": values}
    )


class VectorSource(NamedTuple):
    """How tasks obtain vectors: Spark computes ``prepared()`` from ``column``, and tasks ``unpack`` each batch."""

    column: str
    prepared: Callable[[], Column]
    unpack: Callable[[pa.StructArray], pa.StructArray]
    width: int | None = None

    @classmethod
    def of_texts(cls, space: FeatureSpace, column: str = "payload") -> "VectorSource":
        """Vectorize text in the consuming task, so vectors are never stored, shuffled or held by the JVM."""
        return cls(
            column,
            lambda: _build_feature_inputs(col(column)),
            space.encode,
            space.width,
        )


PRECOMPUTED_VECTORS = VectorSource("features", get_sparse_parts, lambda batch: batch)


def vector_summary_columns() -> list[Column]:
    """Return the non-zero ``indices`` and the ``value_sum`` of ``features``."""
    value_sum = aggregate(
        features_as_struct()["values"], lit(0.0), lambda acc, value: acc + value
    )
    return [
        features_as_struct()["indices"].alias("indices"),
        value_sum.alias("value_sum"),
    ]
