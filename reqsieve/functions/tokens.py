"""Tokenize text and extract word and character n-grams."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from reqsieve.functions.text import SPACE, WORD, null_to_empty

# Punctuation that attacks depend on; each character is a separate token.
SYMBOL_TOKENS = "<>'\";()%="
CHAR_NGRAM_SIZES = range(3, 6)


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase words and ``SYMBOL_TOKENS``, preserving order."""
    return regexp_extract_all(
        lower(null_to_empty(text)), lit(f"{WORD}++|[{SYMBOL_TOKENS}]"), 0
    )


def pad_words(text: Column) -> Column:
    """Lowercase the text and put exactly one space before, between and after its whitespace-delimited words."""
    padded = concat(lit(" "), lower(null_to_empty(text)), lit(" "))
    return regexp_replace(padded, f"{SPACE}++", " ")


def word_ngrams(tokens: Column) -> list[Column]:
    """Return all unigrams and bigrams from the output of ``tokenize_words``."""
    bigrams = transform(
        tokens, lambda token, i: concat(token, lit(" "), get(tokens, i + 1))
    )
    return [tokens, array_compact(bigrams)]


def char_ngrams(pieces: Column) -> list[Column]:
    """Return the character n-grams within each word of ``pad_words`` output, per size in ``CHAR_NGRAM_SIZES``.

    A lookahead finds overlapping n-grams in one pass, whereas ``substring`` would rescan from the start each time.
    """
    return [
        regexp_extract_all(pieces, lit(f"(?s)(?=(.[^ ]{{{size - 2}}}.))."), 1)
        for size in CHAR_NGRAM_SIZES
    ]
