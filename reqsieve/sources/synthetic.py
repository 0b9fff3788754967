"""Generate synthetic rows from hand-written templates.

Each row is a deterministic function of its ID and the seed, so any number of rows can be generated
without a shuffle, and a retried task produces exactly the same rows.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array_join, col, concat, get, lit, transform, when

from reqsieve.functions.draws import HEX_ALPHABET, SEED, TOKEN_ALPHABET, Draw
from reqsieve.functions.labels import BENIGN, XSS
from reqsieve.functions.requests import sample_context, embed_in_context
from reqsieve.operators.frames import collect_at_most, nested_literal
from reqsieve.sources.tables import read_tables

TEMPLATE_TABLES = ("payload_templates", "slot_words")
BENIGN_ROWS = 150_000
XSS_ROWS = 200_000
BENIGN_SOURCE = "synthetic_legit"
XSS_SOURCE = "augmented_xss"
MIN_BENIGN_TEMPLATES = 40
# Templates and slot words are sent to every task, so their counts are limited.
MAX_TEMPLATES = 10_000
MAX_SLOT_WORDS = 500_000
ROWS_PER_TASK = 2_000_000

_SLOT = re.compile(r"\{([^{}]*)\}")
_SLOT_ALPHABETS = {"token": TOKEN_ALPHABET, "hex": HEX_ALPHABET}

Options = Sequence[str] | range


def _slot_options(slot: str, words: dict[str, tuple[str, ...]]) -> list[Options]:
    if slot in words:
        return [words[slot]]
    if int_match := re.fullmatch("int:(-?[0-9]+):(-?[0-9]+)", slot):
        if int_range := range(int(int_match[1]), int(int_match[2]) + 1):
            return [int_range]
    if alphabet_match := re.fullmatch("(token|hex):([0-9]+)", slot):
        return [_SLOT_ALPHABETS[alphabet_match[1]]] * int(alphabet_match[2])
    return [("{" + slot + "}",)]


def _parse_pattern(
    pattern: str, words: dict[str, tuple[str, ...]]
) -> Iterator[Options]:
    """Parse a pattern into independent choices; literal text is a choice with a single option."""
    for index, segment in enumerate(_SLOT.split(pattern)):
        if index % 2:
            yield from _slot_options(segment, words)
        elif segment:
            yield (segment,)


def _numbered(spark: SparkSession, n_rows: int) -> DataFrame:
    n_partitions = max(spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK)
    return spark.range(0, max(n_rows, 0), numPartitions=n_partitions).toDF("gen_id")


@dataclass(frozen=True)
class Templates:
    """Patterns with slots ``{NAME}``, ``{int:A:B}``, ``{token:K}`` and ``{hex:K}``, and the words that fill them."""

    spark: SparkSession
    patterns: list[Row]
    words: dict[str, tuple[str, ...]]

    @classmethod
    def load(cls, payload_templates: DataFrame, slot_words: DataFrame) -> "Templates":
        """Collect both tables to the driver, sorted so the result doesn't depend on storage order."""
        patterns = collect_at_most(
            payload_templates, MAX_TEMPLATES, "payload_templates"
        )
        patterns.sort(key=lambda template: (template.category, template.template_id))
        words = defaultdict(list)
        for slot, word in sorted(
            collect_at_most(
                slot_words.select("slot", "word"), MAX_SLOT_WORDS, "slot_words"
            )
        ):
            words[slot].append(word)
        return cls(
            payload_templates.sparkSession,
            patterns,
            {slot: tuple(values) for slot, values in words.items()},
        )

    def generate_benign(
        self, n_rows: int = BENIGN_ROWS, seed: int = SEED, series: str = "corpus"
    ) -> DataFrame:
        """Generate benign requests that resemble attacks, each from a uniformly sampled template.

        Each ``series`` uses its own random stream, so rows added later don't repeat the earlier ones.
        """
        templates = self._labelled(BENIGN, at_least=MIN_BENIGN_TEMPLATES)
        draw = Draw.of(col("gen_id"), f"benign {series}", seed)
        rows = self._fill(n_rows, templates, draw.below(len(templates)), draw)
        return rows.select(
            "gen_id",
            "template_id",
            "payload",
            lit(BENIGN).alias("label"),
            lit(BENIGN_SOURCE).alias("source"),
        )

    def generate_xss(self, n_rows: int = XSS_ROWS, seed: int = SEED) -> DataFrame:
        """Generate XSS payloads embedded in request contexts, balanced across categories."""
        templates = self._labelled(XSS, at_least=1)
        indices_by_category = defaultdict(list)
        for index, template in enumerate(templates):
            indices_by_category[template.category].append(index)
        gen_id = col("gen_id")
        draw = Draw.of(gen_id, "xss traffic", seed)
        is_round_robin = gen_id < n_rows - n_rows % len(indices_by_category)
        category_no = when(is_round_robin, gen_id % len(indices_by_category)).otherwise(
            draw.below(len(indices_by_category))
        )
        candidates = get(
            nested_literal(list(indices_by_category.values()), "array<array<int>>"),
            category_no.cast("int"),
        )
        rows = self._fill(
            n_rows, templates, draw.next("template").one_of(candidates), draw
        )
        return rows.withColumn("context", sample_context(draw)).select(
            "gen_id",
            "template_id",
            "context",
            embed_in_context(col("payload"), col("context"), draw).alias("payload"),
            lit(XSS).alias("label"),
            concat(lit(f"{XSS_SOURCE}_"), "category").alias("source"),
        )

    def _labelled(self, label: str, at_least: int) -> list[Row]:
        templates = [template for template in self.patterns if template.label == label]
        if len(templates) < at_least:
            raise ValueError(
                f"at least {at_least} {label} templates are needed, found {len(templates)}"
            )
        return templates

    def _fill(
        self, n_rows: int, templates: list[Row], template_index: Column, draw: Draw
    ) -> DataFrame:
        """Generate numbered rows with the chosen template's ``template_id``, ``category`` and rendered ``payload``."""
        vocabulary: list[str] = []
        offsets: dict[Options, int] = {}

        def encode_options(options: Options) -> dict:
            """Encode options as inclusive bounds on either an integer value or an index into ``vocabulary``."""
            if isinstance(options, range):
                return {
                    "low": options.start,
                    "high": options.stop - 1,
                    "is_text": False,
                }
            if options not in offsets:
                offsets[options] = len(vocabulary)
                vocabulary.extend(options)
            return {
                "low": offsets[options],
                "high": offsets[options] + len(options) - 1,
                "is_text": True,
            }

        def get_template_value(values: list, data_type: str) -> Column:
            return get(
                nested_literal(values, f"array<{data_type}>"),
                template_index.cast("int"),
            )

        def sample_option(bounds: Column, choice_no: Column) -> Column:
            number = draw.next(choice_no).between(bounds["low"], bounds["high"])
            text = get(nested_literal(vocabulary, "array<string>"), number.cast("int"))
            return when(bounds["is_text"], text).otherwise(number.cast("string"))

        bounds = [
            [
                encode_options(options)
                for options in _parse_pattern(t.pattern, self.words)
            ]
            for t in templates
        ]
        choices = get_template_value(
            bounds, "array<struct<low: long, high: long, is_text: boolean>>"
        )
        return _numbered(self.spark, n_rows).select(
            "gen_id",
            get_template_value([t.template_id for t in templates], "long").alias(
                "template_id"
            ),
            get_template_value([t.category for t in templates], "string").alias(
                "category"
            ),
            array_join(transform(choices, sample_option), "").alias("payload"),
        )


def load_templates(spark: SparkSession, data_dir: str) -> Templates:
    """Load the templates and slot words from a data folder."""
    return Templates.load(*read_tables(spark, data_dir, *TEMPLATE_TABLES))
