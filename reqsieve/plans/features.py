"""Extract features from payloads and profile them by class."""

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from reqsieve.functions.structure import FEATURE_NAMES, extract_structural_features
from reqsieve.model.detector import saved_feature_space
from reqsieve.model.features import (
    FEATURE_SPACE_FILE,
    FeatureSpace,
    compute_block_statistics,
    features_as_struct,
    vector_summary_columns,
)
from reqsieve.operators import profiles, sequences, terms
from reqsieve.operators.curation import deduplicate, filter_labelled
from reqsieve.operators.frames import spread
from reqsieve.operators.ngrams import CHAR_ANALYZER, WORD_ANALYZER
from reqsieve.operators.sampling import count_rows_by_label
from reqsieve.operators.terms import CHAR_RULE, WORD_RULE, VocabularyRule
from reqsieve.operators.traffic import request_texts
from reqsieve.sources.tables import read_table
from reqsieve.stages.vectorize import vectorize
from reqsieve.storage import files
from reqsieve.storage.releases import Releases
from reqsieve.storage.workspace import materialize


def _read_all_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "payloads").select("row_id", "payload"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(read_table(spark, data_dir, "payloads")).select(
        "row_id", "label", "payload"
    )


def build_feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage 3: write the scaled sparse matrix and fitted feature space, and return a summary of each row."""
    with Releases.of_job(spark, "build_feature_matrix", out_dir).publish() as release:
        matrix = vectorize(release, read_table(spark, data_dir, "payloads"))
    return matrix.select(
        "row_id",
        "label",
        "label_num",
        features_as_struct()["size"].alias("n_features"),
        *vector_summary_columns()
    )


def manual_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 15 structural features (counts and flags) from each raw payload."""
    return _read_all_texts(spark, data_dir).select(
        "row_id", *extract_structural_features(col("payload"))
    )


def scale_manual_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Divide each structural feature by its maximum and save the scale factors as ``scales.json``."""
    features = materialize(
        spread(_read_documents(spark, data_dir)).select(
            "row_id", *extract_structural_features(col("payload"))
        )
    )
    max_values = features.agg(
        *[F.max(name).alias(name) for name in FEATURE_NAMES]
    ).first()
    scales = {name: max_values[name] or 1 for name in FEATURE_NAMES}
    with Releases.of_job(spark, "scale_manual_features", out_dir).publish() as release:
        files.write_text(
            spark, release.path("scales.json"), json.dumps(scales, indent=2)
        )
    return features.withColumns(
        {name: col(name) / scale for name, scale in scales.items()}
    )


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class statistics for each structural feature to show which ones separate the classes."""
    return profiles.profile_features(spread(_read_documents(spark, data_dir)))


def keyword_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each keyword matches per class, and how often only as a substring of a longer word."""
    return profiles.count_keyword_hits(spread(_read_documents(spark, data_dir)))


def word_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word unigrams and bigrams per row."""
    return terms.term_counts(_read_all_texts(spark, data_dir), WORD_ANALYZER)


def char_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count character n-grams of length 3 to 5 per row. Many of these are robust to obfuscation."""
    return terms.term_counts(_read_all_texts(spark, data_dir), CHAR_ANALYZER)


def _build_vocabulary_table(documents: DataFrame, rule: VocabularyRule) -> DataFrame:
    # An unpartitioned window is safe here: the rule limits the vocabulary to a few thousand terms.
    term_no = (row_number().over(Window.orderBy("term")) - 1).alias("term_no")
    vocabulary = terms.select_vocabulary_terms(
        spread(documents), rule, documents.count()
    )
    return vocabulary.select("term", term_no, "total_count", "doc_count", "idf")


def word_vocabulary(
    spark: SparkSession, data_dir: str, rule: VocabularyRule = WORD_RULE
) -> DataFrame:
    """Return the most frequent word n-grams with their matrix column index and IDF."""
    return _build_vocabulary_table(_read_documents(spark, data_dir), rule)


def char_vocabulary(
    spark: SparkSession, data_dir: str, rule: VocabularyRule = CHAR_RULE
) -> DataFrame:
    """Return the most frequent character n-grams with their IDF and index within the feature block."""
    return _build_vocabulary_table(_read_documents(spark, data_dir), rule)


def approx_char_vocabulary(
    spark: SparkSession, data_dir: str, size: int = CHAR_RULE.size
) -> DataFrame:
    """Estimate the most frequent character n-grams when there are too many to count exactly."""
    return profiles.estimate_frequent_terms(
        spread(_read_documents(spark, data_dir)), CHAR_ANALYZER, size
    )


def _weights(documents: DataFrame, rule: VocabularyRule) -> DataFrame:
    texts = spread(documents.drop("label"))
    return terms.term_weights(
        texts, terms.fit_vocabulary(texts, rule, documents.count())
    )


def word_tfidf(
    spark: SparkSession, data_dir: str, rule: VocabularyRule = WORD_RULE
) -> DataFrame:
    """Compute TF-IDF weights over the word n-gram vocabulary for each labelled row."""
    return _weights(_read_documents(spark, data_dir), rule)


def char_tfidf(
    spark: SparkSession, data_dir: str, rule: VocabularyRule = CHAR_RULE
) -> DataFrame:
    """Compute TF-IDF weights over the character n-gram vocabulary for each labelled row."""
    return _weights(_read_documents(spark, data_dir), rule)


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shape and density of each feature block without building the matrix."""
    documents = _read_documents(spark, data_dir)
    return compute_block_statistics(spread(documents), documents.count())


def vectorize_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Vectorize live requests using a saved feature space and return a summary of each vector.

    ``model_dir`` is the output of a job that fitted a feature space; if omitted, one is fitted and saved first.
    """
    releases = Releases.of_job(spark, "feature_space", model_dir)
    if model_dir is None:
        with releases.publish() as release:
            FeatureSpace.fit(spread(_read_documents(spark, data_dir))).save(
                spark, release.path(FEATURE_SPACE_FILE)
            )
    feature_space = saved_feature_space(releases.require("the fitted features"))
    requests = spread(request_texts(read_table(spark, data_dir, "live_requests")))
    return feature_space.with_features(requests).select(
        "request_id", *vector_summary_columns()
    )


def attack_token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequences of two or three tokens with at least 2% support in an attack class, and their benign frequency."""
    documents = materialize(
        deduplicate(read_table(spark, data_dir, "payloads")).select("label", "payload")
    )
    return sequences.mine_frequent_sequences(spread(documents))


def class_marker_terms(
    spark: SparkSession, data_dir: str, top: int = profiles.TOP_DISCRIMINATIVE_TERMS
) -> DataFrame:
    """Find the most discriminative word n-grams for each class, which can reveal spurious correlations."""
    documents = _read_documents(spark, data_dir)
    return profiles.find_discriminative_terms(
        spread(documents), count_rows_by_label(documents), top
    )
