"""Identify a document's language by combining evidence from its text, markup and URL.

    posterior(language) ~ P(text | language) * P(declared language | language) * P(language | host)

The text likelihood comes from a byte trigram model. The other terms are estimated from the input rows, each of
which contributes its text-only language probabilities as soft *votes*. Priors are smoothed hierarchically: host
towards domain, domain towards suffix, and suffix towards the corpus. A host with one page therefore backs off to
its parent's prior, while a host with many pages relies on its own votes. The reliability of a declared language
is estimated in the same way. These estimates are leave-one-out, so a row's own text is not counted twice.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    count,
    element_at,
    exists,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from reqsieve.functions.text import null_to_empty
from reqsieve.llm.arrays import HASH_BASE, matrix_to_list_array, utf8_bytes
from reqsieve.llm.frames import (
    DOCUMENTS_PER_SALT,
    pack_columns,
    restore_columns,
    row_hash,
    stage,
    sanitize_text,
)
from reqsieve.llm.html_lines import CHROME, extract_page_lines
from reqsieve.llm.urls import extract_domain, extract_tld
from reqsieve.operators.batches import slice_batches, limit_arrow_batch_size
from reqsieve.operators.frames import (
    collect_at_most,
    nested_literal,
    evaluate_once,
    with_column_evaluated_once,
)
from reqsieve.operators.joins import (
    compute_rows_per_salt,
    join_group_aggregates,
    join_salted,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
BUCKET_BITS = 16
N_BUCKETS = 1 << BUCKET_BITS
# Fraction of each language's trigrams treated as uniform noise, which caps the penalty for a foreign word.
NOISE_SHARE = 0.1
# Each byte is in three trigrams, so each trigram counts as a third of an observation.
TRIGRAM_WEIGHT = 1 / 3
# Lookup table that keeps ASCII letters and non-ASCII bytes and maps everything else to a space.
LETTER_BYTES = np.array(
    [byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint32,
)

# Country-code TLDs that hint at each language before any of their pages have been observed.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr mc",
}
PRIOR_LEVELS = ("declared", "suffix", "domain", "host")


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram around each byte (``N_BUCKETS`` for non-letters) and text start offsets."""
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts).cast(pa.string()), "")
    )
    letters = LETTER_BYTES[np.pad(data, 1)]
    buckets = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * (
        HASH_BASE >> 32
    ) >> (32 - BUCKET_BITS)
    return (
        np.where(letters[1:-1] == ord(" "), N_BUCKETS, buckets).astype(np.intp),
        offsets[:-1],
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(N_BUCKETS, np.int64))
    for batch in slice_batches(batches):
        for language in pc.unique(batch["lang"]).to_pylist():
            buckets, _ = _trigram_buckets(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts[language] += np.bincount(buckets, minlength=N_BUCKETS)[:N_BUCKETS]
            if len(counts) > MAX_LANGUAGES:
                raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    for language, bucket_counts in counts.items():
        (seen,) = np.nonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen)),
                "bucket": seen,
                "n": bucket_counts[seen],
            }
        )


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios per language and trigram bucket, relative to a uniform baseline.

    The last entry in ``languages`` is ``UNDETERMINED``. It represents the baseline and scores highest for text
    that resembles none of the known languages.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "TextModel":
        """Fit the model on the trigram counts of ``text``, using the rows with a known, non-null ``lang``."""
        train_df = labelled_df.select("lang", sanitize_text().alias("text")).where(
            col("lang") != UNDETERMINED
        )
        counts = train_df.mapInArrow(
            _count_trigrams, "lang string, bucket long, n long"
        )
        totals = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        histograms = totals.groupBy("lang").agg(
            collect_list(struct("bucket", "n")).alias("cells")
        )
        per_language = histograms.select("lang", "cells.bucket", "cells.n")
        with limit_arrow_batch_size(labelled_df.sparkSession):
            language_rows = sorted(
                collect_at_most(per_language, MAX_LANGUAGES, "languages")
            )
        frequencies = np.zeros((len(language_rows), N_BUCKETS))
        for i, (_, buckets, bucket_counts) in enumerate(language_rows):
            frequencies[i, buckets] = np.array(bucket_counts) / sum(bucket_counts)
        log_ratios = TRIGRAM_WEIGHT * np.log(
            (1 - NOISE_SHARE) * frequencies * N_BUCKETS + NOISE_SHARE
        )
        return cls(
            (*(row.lang for row in language_rows), UNDETERMINED),
            np.pad(log_ratios, (0, 1)).astype(np.float32),
        )

    def log_likelihoods(self, text: Column | str) -> Column:
        """Return an array with one log-likelihood per language, or all zeros if the text has no letters."""

        @arrow_udf("array<double>")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in slice_batches(batches):
                buckets, starts = _trigram_buckets(texts)
                scores = np.zeros((len(texts), len(self.languages)))
                for i, ratios in enumerate(self.log_ratios[:-1]):
                    scores[:, i] = np.add.reduceat(
                        ratios.take(buckets), starts, dtype=np.float64
                    )
                yield matrix_to_list_array(scores)

        return score(sanitize_text(text))


def declared_language(html: Column | str) -> Column:
    """Extract the language code declared on a page's ``html`` element, without the region subtag."""
    tag = regexp_extract(sanitize_text(html), r"(?i)<html\b[^<>]*+", 0)
    return nullif(
        lower(regexp_extract(tag, r"""(?i)[\s:]lang\s*=\s*["']?([a-z]{2,3})\b""", 1)),
        lit(""),
    )


def content_text(html: Column | str) -> Column:
    """Extract a page's text, excluding menus, ads and other boilerplate identified by the markup."""

    @arrow_udf("string")
    def strip_markup(pages: pa.Array) -> pa.Array:
        per_page = (extract_page_lines(page.as_py()) for page in pages)
        return pa.array(
            [
                "\n".join(text for text, label in lines if label != CHROME)
                for lines in per_page
            ],
            pa.string(),
        )

    return strip_markup(sanitize_text(html))


@dataclass(frozen=True)
class FusionSettings:
    """Evidence weights and row acceptance criteria.

    A parent level's prior has the weight of ``prior_rows`` votes. A declared language or country suffix initially
    multiplies its language's odds by ``hint_odds``. If ``accepted`` is None, all known languages are accepted.
    """

    prior_rows: float = 10.0
    hint_odds: float = 20.0
    min_confidence: float = 0.5
    accepted: tuple[str, ...] | None = None


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        sum_expr = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return evaluate_once(
            sum_expr, lambda total: transform(values, lambda x: x / total)
        )

    return evaluate_once(weights, normalize)


def _softmax(logs: Column) -> Column:
    return _normalize_weights(
        evaluate_once(
            array_max(logs), lambda max_log: transform(logs, lambda x: exp(x - max_log))
        )
    )


def _aggregate_site_votes(
    df: DataFrame, n_languages: int
) -> tuple[DataFrame, list[float]]:
    """Return the vote totals at each of the ``PRIOR_LEVELS`` per declared language and host, and the corpus prior."""
    vote_sums = array(*[zeroifnull(F.sum(col("votes")[i])) for i in range(n_languages)])
    sites = df.groupBy("declared", "host").agg(
        vote_sums.alias("votes"), count("*").alias("n_rows")
    )
    parent_cols = {
        "domain": null_to_empty(extract_domain(col("host"))),
        "suffix": null_to_empty(extract_tld(col("host"))),
    }
    enriched = sites = stage(sites.withColumns(parent_cols))
    sites_per_salt = compute_rows_per_salt(
        sites.withColumn("n_sites", lit(1)), "n_sites"
    )
    for level in PRIOR_LEVELS:
        totals = stage(
            sites.groupBy(level).agg(
                vote_sums.alias(f"{level}_votes"), count("*").alias("n_sites")
            )
        )
        enriched = join_group_aggregates(
            enriched, totals, [level], "n_sites", "host", sites_per_salt
        ).drop("n_sites")
    corpus_votes = np.array(sites.agg(vote_sums).first()[0]) + 1
    return stage(enriched.drop("votes")), (corpus_votes / corpus_votes.sum()).tolist()


def identify_languages(
    df: DataFrame,
    model: TextModel,
    log_likelihoods: Column,
    declared: Column | None = None,
    host: Column | None = None,
    fusion: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Add the most likely ``language``, its ``confidence``, the text-only ``text_language`` and a ``kept`` flag.

    ``log_likelihoods`` must come from ``model``. Unless the caller has materialized them, they are evaluated twice:
    once for the votes and once for the prediction. ``host`` may also be a source name. A null or empty host or
    declared language contributes no evidence. A text without letters is ``UNDETERMINED`` with confidence 0, as is
    every text if the model has no languages, and undetermined rows are never kept. Ties are broken alphabetically.
    Duplicate rows each contribute a vote and get the same prediction.
    """
    evidence = {
        "logs": log_likelihoods,
        "declared": null_to_empty(lit(declared)),
        "host": null_to_empty(lit(host)),
    }
    votes_df = pack_columns(df, **evidence)
    has_letters = exists("logs", lambda x: x != 0)
    zeros = array_repeat(lit(0.0), len(model.languages))
    votes_df = with_column_evaluated_once(
        votes_df, "votes", when(has_letters, _softmax(col("logs"))).otherwise(zeros)
    )
    sites, corpus_prior = _aggregate_site_votes(votes_df, len(model.languages))
    languages, corpus_prior = lit(list(model.languages)), lit(corpus_prior)

    def apply_hint(language: Column) -> Column:
        def boost_prior(prior: Column, candidate: Column) -> Column:
            return prior * when(candidate == language, fusion.hint_odds).otherwise(1.0)

        return _normalize_weights(zip_with(corpus_prior, languages, boost_prior))

    def smooth(level: str, parent_prior: Column) -> Column:
        other_votes = zip_with(
            f"{level}_votes",
            "votes",
            lambda total, own: greatest(total - own, lit(0.0)),
        )
        other_votes = when(col(level) != "", other_votes).otherwise(zeros)
        return _normalize_weights(
            zip_with(
                other_votes,
                parent_prior,
                lambda votes, p: votes + fusion.prior_rows * p,
            )
        )

    tld_to_lang = {
        suffix: language
        for language, suffixes in COUNTRY_SUFFIXES.items()
        for suffix in suffixes.split()
    }
    tld_language = try_element_at(
        nested_literal(tld_to_lang, "map<string, string>"), col("suffix")
    )
    host_prior = smooth(
        "host", smooth("domain", smooth("suffix", apply_hint(tld_language)))
    )
    declared_likelihood = zip_with(
        smooth("declared", apply_hint(col("declared"))),
        corpus_prior,
        lambda p, prior: p / prior,
    )
    log_context = zip_with(
        host_prior,
        declared_likelihood,
        lambda prior, likelihood: log(prior * likelihood),
    )
    posterior = evaluate_once(
        zip_with("logs", log_context, lambda x, y: x + y), _softmax
    )

    def predict_language(probs_col: str) -> Column:
        position = array_position(probs_col, array_max(probs_col)).cast("int")
        return when(has_letters, element_at(languages, position)).otherwise(
            UNDETERMINED
        )

    keyed_df = votes_df.withColumn("row", row_hash(votes_df))
    joined_df = join_salted(
        keyed_df, sites, ["declared", "host"], "n_rows", "row", DOCUMENTS_PER_SALT
    )
    scored_df = with_column_evaluated_once(joined_df, "posterior", posterior)
    language = predict_language("posterior")
    confidence = when(has_letters, array_max("posterior")).otherwise(0.0)
    accepted = [
        name
        for name in model.languages[:-1]
        if fusion.accepted is None or name in fusion.accepted
    ]
    is_kept = language.isin(accepted) & (confidence >= fusion.min_confidence)
    return restore_columns(
        scored_df,
        df,
        language=language,
        confidence=confidence,
        text_language=predict_language("votes"),
        kept=is_kept,
    )
