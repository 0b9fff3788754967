"""Filter documents by configurable quality thresholds, compiled into one projection of built-in functions.

Requires no shuffle or Python UDFs, and only computes the metrics that a rule references.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    col,
    explode,
    get,
    least,
    left,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reqsieve.functions.numbers import safe_divide
from reqsieve.llm.frames import pack_columns, restore_columns, sanitize_text
from reqsieve.operators.frames import evaluate_once, record

SYMBOL = "[#*$%&|<>]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}


class Rule(NamedTuple):
    """Inclusive lower and upper bounds for the metric named by ``measure``."""

    measure: str
    at_least: float = -math.inf
    at_most: float = math.inf


# Based on the filters of Rae et al. (2021), with thresholds that suit all four languages.
RULES = (
    Rule("mean_word_length", at_least=3, at_most=12),
    Rule("symbols_per_word", at_most=0.1),
    Rule("stop_word_share", at_least=0.04),
    Rule("stutter_share", at_most=0.3),
    Rule("dup_line_share", at_most=0.5),
    Rule("bullet_line_share", at_most=0.9),
    Rule("ellipsis_line_share", at_most=0.3),
)


def _skip_first(values: Column, n: int) -> Column:
    return F.slice(values, n + 1, size(values))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _matching_share(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return safe_divide(size(F.filter(values, predicate)), size(values))


def _stop_word_share(doc: Column, _: Column) -> Column:
    stop_words = " ".join(STOP_WORDS.values())
    return _matching_share(
        doc["words"],
        lambda word: word.isin(
            sorted({*stop_words.split(), *stop_words.title().split()})
        ),
    )


def _stutter_share(doc: Column, _: Column) -> Column:
    return _matching_share(
        doc["words"], lambda word, i: word == get(doc["words"], i - 1)
    )


# Each metric takes a document struct (``words`` and ``lines``) and a struct of its counts.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda _, counts: counts["n_words"],
    "mean_word_length": lambda _, counts: safe_divide(
        counts["word_chars"], counts["n_words"]
    ),
    "symbols_per_word": lambda _, counts: safe_divide(
        counts["n_symbols"], counts["n_words"]
    ),
    "stop_word_share": _stop_word_share,
    "stutter_share": _stutter_share,
    "repeat_word_share": lambda _, counts: safe_divide(
        counts["n_repeat_words"], counts["n_words"]
    ),
    "dup_line_share": lambda doc, counts: safe_divide(
        counts["n_dup_lines"], size(doc["lines"])
    ),
    "bullet_line_share": lambda doc, _: _matching_share(
        doc["lines"], lambda line: left(ltrim(line), lit(1)).isin(*"-*•")
    ),
    "ellipsis_line_share": lambda doc, _: _matching_share(
        doc["lines"], lambda line: line.endswith("...") | line.endswith("…")
    ),
}


def _may_repeat_a_window(words: Column) -> Column:
    """Return false if all n-gram hashes are distinct, as in most texts. Each pass doubles the n-gram size."""
    hashes = words
    for width in (1 << step for step in range(int(math.log2(WINDOW_WORDS)))):
        hashes = evaluate_once(
            hashes,
            lambda prev: zip_with(
                prev, _skip_first(prev, width), lambda a, b: xxhash64(a, b)
            ),
        )
    return evaluate_once(hashes, _count_duplicates) > 0


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams to make duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        return record(
            {
                "words": array_join(F.slice(words, start, WINDOW_WORDS), " "),
                "start": start,
            }
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, i - 1)["words"], get(ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = zip_with(
            starts,
            _skip_first(starts, 1),
            lambda start, next_start: least(next_start - start, lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda total, n: total + n)

    ngrams = sort_array(
        transform(sequence(lit(1), size(words) - WINDOW_WORDS + 1), build_ngram)
    )
    needs_sort = (size(words) > WINDOW_WORDS) & _may_repeat_a_window(words)
    return when(
        needs_sort,
        evaluate_once(
            evaluate_once(ngrams, find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)


def _split_text(text: Column) -> Column:
    words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return record({"text": text, "words": words, "lines": lines})


def _count(doc: Column) -> Column:
    counts = (
        size(doc["words"]),
        length(array_join(doc["words"], "")),
        regexp_count(doc["text"], lit(SYMBOL)),
        _count_duplicates(doc["lines"]),
        _count_words_in_repeated_windows(doc["words"]),
    )
    return record(
        {name: count.cast("long") for name, count in zip(COUNT_COLUMNS, counts)}
    )


def compile_rules(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Build a struct expression with a text's counts, ``base_failed`` flag and ``failed_rules`` metric names."""
    if unknown := [rule.measure for rule in rules if rule.measure not in MEASURES]:
        raise ValueError(f"unknown measures {unknown}; there are {list(MEASURES)}")

    def evaluate_rules(doc: Column, counts: Column) -> Column:
        def check_rule(rule: Rule) -> Column:
            in_range = evaluate_once(
                MEASURES[rule.measure](doc, counts),
                lambda value: value.between(rule.at_least, rule.at_most),
            )
            return when(~in_range, rule.measure)

        too_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        failed_rules = array_compact(
            array(*map(check_rule, rules)).cast("array<string>")
        )
        results = {
            "base_failed": (counts["n_words"] < MIN_WORDS) | too_repetitive,
            "failed_rules": failed_rules,
        }
        return record({name: counts[name] for name in COUNT_COLUMNS} | results)

    return evaluate_once(
        evaluate_once(text, _split_text),
        lambda doc: evaluate_once(
            _count(doc), lambda counts: evaluate_rules(doc, counts)
        ),
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add counts, ``base_failed``, ``failed_rules`` and ``kept`` to a DataFrame with a ``text`` column.

    Words are delimited by ASCII whitespace, and blank lines are ignored.

    - ``n_words``, ``word_chars``: number of words and their total length in code points.
    - ``n_symbols``: number of characters matching ``SYMBOL``.
    - ``n_dup_lines``: number of lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by repeated 8-grams, including first occurrences.

    Regardless of ``rules``, a text fails the base check if it has fewer than 20 words (including null and empty
    texts) or if over 30% of its words are in repeated 8-grams. It is kept if it passes the base check and every rule.
    Thresholds are inclusive, and a ratio with a zero denominator is 0. Rows, even duplicates, are evaluated independently.
    """
    # Wrap the result in a generator so it is computed once even if the caller filters on its fields.
    evaluated = pack_columns(
        docs, verdict=explode(array(compile_rules(sanitize_text(), rules)))
    )
    results = {
        name: col("verdict")[name]
        for name in (*COUNT_COLUMNS, "base_failed", "failed_rules")
    }
    return restore_columns(
        evaluated,
        docs,
        **results,
        kept=~results["base_failed"] & (size(results["failed_rules"]) == 0),
    )
