"""Score toxicity with a support vector machine on a subsequence string kernel.

The kernel of two sentences is the sum of the kernels of their words, so a toxic word still matches with letters
inserted, dropped or spaced out. A Nystroem approximation embeds each sentence as a short vector, on which a linear
SVM is trained. Its margin is then a sum over words, so scoring evaluates the kernel only once per distinct word
in a task and needs no shuffle.

Labels are per document, and most sentences of a toxic document are harmless. Negative examples therefore come
from clean documents, and positive examples are the sentences that contain a toxic document's most discriminative
words. Finally, a logistic regression maps the margins of a document's sentences to its score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_overlap,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    exp,
    explode,
    first,
    greatest,
    length,
    lit,
    overlay,
    row_number,
    sequence,
    sort_array,
    sqrt,
    substring,
    transform,
    when,
)

from reqsieve.functions.draws import SEED, Draw
from reqsieve.llm.arrays import (
    enumerate_runs,
    dictionary_encode,
    sizes_to_offsets,
    matrix_to_list_array,
)
from reqsieve.llm.frames import pack_columns, restore_columns, stage, sanitize_text
from reqsieve.llm.sentences import split_sentences
from reqsieve.llm.shingles import compute_minhash_signatures
from reqsieve.llm.string_kernel import Landmarks, SubsequenceKernel
from reqsieve.operators.batches import slice_batches
from reqsieve.operators.frames import spread

THRESHOLD = 0.3
SCORING_SLICE_BYTES = 8 << 20
# Each task caches the margin contributions of its first N distinct words, which include the common ones.
WORD_CACHE_SIZE = 1_000_000
EMBEDDING_SLICE_BYTES = 256 << 10
# A word's lift is the highest lift among its character n-grams of this length, which rare inflections share.
STEM_LETTERS = 5


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The two ``per_label`` limits cap the training data; scoring reads all rows.

    ``landmarks`` is the maximum number of landmark words: two thirds discriminative, the rest similar but harmless.
    A toxic document's sentences are labelled using at most ``telling_words`` of its words, each with a lift of at
    least ``telling_share`` times the document's highest.
    """

    documents_per_label: int = 2_000
    sentences_per_label: int = 40_000
    landmarks: int = 240
    telling_words: int = 8
    telling_share: float = 0.3
    kernel: SubsequenceKernel = SubsequenceKernel()
    regularization: float = 1e-4
    seed: int = SEED


def _prepare_training_rows(df: DataFrame, features: Column) -> DataFrame:
    return stage(df.select("label", features.alias("features"))).withColumn(
        "features", array_to_vector("features")
    )


@dataclass(frozen=True)
class SentenceClassifier:
    """Sentence-level SVM. The margin is ``bias`` plus each word's landmark kernel values dotted with ``weights``."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, sentences: DataFrame, landmarks: Landmarks, regularization: float
    ) -> Self:
        """Train on sentences with a ``words`` array and a ``label`` of 0 or 1."""
        nystroem_map = landmarks.nystroem_map()

        @arrow_udf("array<float>")
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for word_lists in slice_batches(batches, EMBEDDING_SLICE_BYTES):
                word_ids, vocab = dictionary_encode(word_lists.flatten())
                starts = sizes_to_offsets(word_lists.value_lengths().to_numpy())[:-1]
                yield matrix_to_list_array(
                    np.add.reduceat(
                        landmarks.project(vocab, nystroem_map)[word_ids], starts
                    )
                )

        estimator = LinearSVC(
            regParam=regularization, standardization=False, maxIter=50, tol=1e-4
        )
        svm = estimator.fit(_prepare_training_rows(spread(sentences), embed("words")))
        return cls(
            landmarks,
            (nystroem_map @ svm.coefficients.toArray()).astype(np.float32),
            svm.intercept,
        )

    def evidence(self, text: Column) -> Column:
        """Return a text's features: clipped maximum margin, log1p of summed positive margins, log sentence count."""

        @arrow_udf("array<double>")
        def compute_margin_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cached_words = pa.array([], pa.string())
            cached_scores = np.empty(0)
            for texts in slice_batches(batches, SCORING_SLICE_BYTES):
                split = split_sentences(texts.cast(pa.string()))
                cached_words = cached_words[:WORD_CACHE_SIZE]
                cached_scores = cached_scores[:WORD_CACHE_SIZE]
                new_words = split.vocabulary.filter(
                    pc.invert(pc.is_in(split.vocabulary, cached_words))
                )
                cached_words = pa.concat_arrays([cached_words, new_words])
                cached_scores = np.append(
                    cached_scores, self.landmarks.project(new_words, self.weights)
                )
                word_scores = cached_scores[
                    pc.index_in(split.vocabulary, cached_words).to_numpy()
                ]
                margins = (
                    np.bincount(split.sentence, word_scores[split.word]) + self.bias
                )
                starts = split.offsets[:-1]
                max_margin = np.maximum.reduceat(margins, starts)
                positive_sum = np.add.reduceat(margins.clip(0), starts)
                yield matrix_to_list_array(
                    np.stack(
                        [
                            max_margin.clip(-1, 1),
                            np.log1p(positive_sum),
                            np.log(np.diff(split.offsets)),
                        ],
                        1,
                    )
                )

        return compute_margin_features(text)


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return ``family, label, text`` for a bounded sample of documents, deduplicated by MinHash and label."""

    @arrow_udf("long")
    def compute_minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            yield pa.array(
                compute_minhash_signatures(texts, 1, settings.seed)
                .ravel()
                .view(np.int64)
            )

    labels = labels.select("doc_id", col("toxic").cast("int").alias("label")).dropna()
    sample_key = Draw.of(col("doc_id"), "toxicity sample", settings.seed).bits
    clean, toxic = (
        labels.where(col("label") == label)
        .orderBy(sample_key)
        .limit(settings.documents_per_label)
        for label in (0, 1)
    )
    sampled = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    return sampled.groupBy(compute_minhash("text").alias("family"), "label").agg(
        F.min("text").alias("text")
    )


def _explode_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        split = split_sentences(batch["text"])
        parent_rows = batch.drop_columns("text").take(
            enumerate_runs(np.diff(split.offsets))[0]
        )
        yield parent_rows.append_column("words", split.as_lists())


def _find_discriminative_words(
    sentences: DataFrame, n_documents: dict[int, int], settings: ToxicitySettings
) -> tuple[DataFrame, DataFrame]:
    """Return the highest-lift ``word`` rows of each toxic ``family``, and each word's document counts by label."""
    doc_words = (
        sentences.select("family", "label", explode("words").alias("word"))
        .where("word != ''")
        .distinct()
    )
    count_exprs = F.sum("label").alias("n_toxic"), F.sum(1 - col("label")).alias(
        "n_clean"
    )
    word_counts = stage(doc_words.groupBy("word").agg(*count_exprs))
    padded = concat(lit(" "), "word", lit(" "))
    starts = sequence(lit(1), greatest(length(padded) - STEM_LETTERS + 1, lit(1)))
    word_stems = array_distinct(
        transform(starts, lambda start: substring(padded, start, STEM_LETTERS))
    )
    stems = word_counts.withColumn("stem", explode(word_stems))
    expected = F.sum("n_clean") * n_documents[1] / n_documents[0]
    stem_lifts = stems.groupBy("stem").agg(
        (F.sum("n_toxic") / (expected + 1)).alias("lift")
    )
    word_lifts = (
        stems.join(stem_lifts, "stem").groupBy("word").agg(F.max("lift").alias("lift"))
    )
    lift_window = Window.partitionBy("family").orderBy(desc("lift"), "word")
    rank_cols = {
        "rank": row_number().over(lift_window),
        "share": col("lift") / first("lift").over(lift_window),
    }
    ranked = (
        doc_words.where("label = 1").join(word_lifts, "word").withColumns(rank_cols)
    )
    top_words = ranked.where(
        (col("rank") <= settings.telling_words)
        & (col("share") >= settings.telling_share)
    )
    return stage(top_words.select("family", "word")), word_counts


def _choose_landmarks(
    top_words: DataFrame, word_counts: DataFrame, settings: ToxicitySettings
) -> Landmarks:
    def collect_top_words(df: DataFrame, score: Column, limit: int) -> list[str]:
        top_rows = (
            df.select("word", score.alias("merit"))
            .orderBy(desc("merit"), "word")
            .limit(limit)
        )
        return [row.word for row in top_rows.collect()]

    toxic_words = collect_top_words(
        top_words.groupBy("word").count(), col("count"), settings.landmarks * 2 // 3
    )
    toxic_landmarks = Landmarks(toxic_words, settings.kernel)

    @arrow_udf("float")
    def compute_similarity(batch: pa.Array) -> pa.Array:
        return pa.array(
            toxic_landmarks.project(batch, np.ones(len(toxic_words), np.float32))
        )

    clean_words = spread(
        word_counts.where((col("n_clean") > 0) & ~col("word").isin(toxic_words))
    )
    hard_negatives = collect_top_words(
        clean_words,
        compute_similarity("word") * sqrt("n_clean"),
        settings.landmarks // 3,
    )
    return Landmarks(toxic_words + hard_negatives, settings.kernel)


def _build_training_sentences(
    sentences: DataFrame, top_words: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample training sentences, augmented so that the margin tolerates obfuscation.

    Each toxic sentence gets a copy with a gap character inserted into its discriminative words.
    """

    def insert_gap(word: Column) -> Column:
        position = (
            Draw.of(col("family"), "toxicity gaps", settings.seed)
            .next(word)
            .between(1, length(word))
        )
        return when(
            array_contains("telling", word), overlay(word, lit("*"), position, 0)
        ).otherwise(word)

    words_by_family = top_words.groupBy("family").agg(
        collect_list("word").alias("telling")
    )
    toxic = (
        sentences.where("label = 1")
        .join(words_by_family, "family")
        .where(arrays_overlap("words", "telling"))
    )
    toxic = toxic.withColumn(
        "words", explode(array("words", transform("words", insert_gap)))
    )
    sample_key = Draw.of(sort_array("words"), "toxicity sentences", settings.seed).bits
    clean, toxic = (
        df.select("label", "words")
        .orderBy(sample_key)
        .limit(settings.sentences_per_label)
        for df in (sentences.where("label = 0"), toxic)
    )
    return clean.union(toxic)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on the margin features of a sentence SVM. Scores are constant if ``machine`` is None."""

    machine: SentenceClassifier | None
    slopes: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> Self:
        """Train on the ``text`` of ``docs``, joined on ``doc_id`` to the ``toxic`` flag (1 or 0) in ``labels``.

        Null ids and other labels are ignored. Duplicates count once, and a document with both labels counts once for
        each. Without both clean documents and toxic documents that contain words, the model falls back to a constant
        score: the fraction of toxic documents, smoothed with one extra clean document.
        """
        sample = spread(stage(_sample_labelled_documents(docs, labels, settings)))
        n_documents = {0: 0, 1: 0} | dict(sample.groupBy("label").count().collect())
        constant_model = cls(
            None, (), float(np.log((n_documents[1] + 1e-6) / (n_documents[0] + 1)))
        )
        if not all(n_documents.values()):
            return constant_model
        sentences = stage(
            sample.mapInArrow(
                _explode_sentences, "family long, label int, words array<string>"
            )
        )
        top_words, word_counts = _find_discriminative_words(
            sentences, n_documents, settings
        )
        if top_words.isEmpty():
            return constant_model
        landmarks = _choose_landmarks(top_words, word_counts, settings)
        training_sentences = stage(
            _build_training_sentences(sentences, top_words, settings)
        )
        classifier = SentenceClassifier.fit(
            training_sentences, landmarks, settings.regularization
        )
        features_df = _prepare_training_rows(sample, classifier.evidence(col("text")))
        logistic_model = LogisticRegression(regParam=0.01, tol=1e-4).fit(features_df)
        return cls(
            classifier,
            tuple(logistic_model.coefficients.toArray().tolist()),
            logistic_model.intercept,
        )

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a ``score`` from 0 to 1, and ``predicted``: 1 at or above the threshold, otherwise 0.

        The score depends only on the row's full ``text``, so duplicates score the same, as do null and empty texts.
        """
        features_df = pack_columns(
            docs,
            evidence=(
                self.machine.evidence(sanitize_text()) if self.machine else array()
            ),
        )
        terms = (
            coefficient * col("evidence")[i]
            for i, coefficient in enumerate(self.slopes)
        )
        score = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return restore_columns(
            features_df, docs, score=score, predicted=(score >= threshold).cast("int")
        )
