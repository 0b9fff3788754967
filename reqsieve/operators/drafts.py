"""Generalise false positives into draft templates, so that similar benign rows can be generated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from reqsieve.functions.causes import classify_false_positive
from reqsieve.functions.labels import BENIGN
from reqsieve.functions.text import WORD, is_long_enough
from reqsieve.operators.curation import clean_payloads
from reqsieve.storage.workspace import materialize

# Matches a maximal sequence of word characters that isn't a parameter name.
VALUE_PATTERN = f"(?<!{WORD}){WORD}++(?!=)"
SMALL_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"


def draft_patterns(false_positives: DataFrame) -> DataFrame:
    """Build one ``pattern`` per likely cause and ``shape`` (the cleaned payload with each value masked as ``w``).

    A value stays literal if it is the same at that position in all payloads of the shape. Otherwise it becomes
    the placeholder ``{int:A:B}`` if all values at that position are integers, or ``{word}`` if not.
    """
    text, value = col("payload"), col("value")
    examples = materialize(
        clean_payloads(false_positives.select("row_id", "payload"))
        .where(is_long_enough(text))
        .groupBy("payload")
        .agg(F.min("row_id").alias("row_id"))
        .withColumns(
            {
                "fp_group": classify_false_positive(text),
                "shape": regexp_replace(text, VALUE_PATTERN, "w"),
            }
        )
        # Use a hash as the key to avoid repeating the full shape for every exploded value.
        .withColumn("draft", sha2(concat_ws(" ", "fp_group", "shape"), 256))
    )
    number = when(value.rlike(SMALL_NUMBER_PATTERN), value.try_cast("long"))
    replacement = (
        when(F.min(value) == F.max(value), F.min(value))
        .when(
            count(number) == count("*"),
            format_string("{int:%d:%d}", F.min(number), F.max(number)),
        )
        .otherwise("{word}")
    )
    replacements = (
        examples.select(
            "draft",
            posexplode(regexp_extract_all(text, lit(VALUE_PATTERN), 0)).alias(
                "place", "value"
            ),
        )
        .groupBy("draft", "place")
        .agg(replacement.alias("filling"))
        .groupBy("draft")
        .agg(
            sort_array(collect_list(struct("place", "filling")))["filling"].alias(
                "fillings"
            )
        )
    )
    agg_exprs = count("*").alias("n_texts"), F.min("row_id").alias("first_row_id")
    drafts = (
        examples.groupBy("draft", "fp_group", "shape")
        .agg(*agg_exprs)
        .join(replacements, "draft", "left")
    )
    segments = zip_with(
        split("shape", VALUE_PATTERN),
        coalesce("fillings", array()),
        lambda a, b: concat_ws("", a, b),
    )
    return drafts.select(
        "fp_group",
        "shape",
        array_join(segments, "").alias("pattern"),
        "n_texts",
        "first_row_id",
    )


def drafts_to_templates(drafts: DataFrame) -> DataFrame:
    """Convert drafts to the ``payload_templates`` schema, using each draft's ``first_row_id`` as its template ID."""
    return drafts.select("first_row_id", lit(BENIGN), "fp_group", "pattern").toDF(
        "template_id", "label", "category", "pattern"
    )
