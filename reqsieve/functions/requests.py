"""Extract payloads from HTTP requests and embed raw payloads in synthetic requests."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when

from reqsieve.functions.draws import TOKEN_ALPHABET, Draw
from reqsieve.functions.text import decode_utf8, is_utf8, null_to_empty, strip

METHODS_WITH_BODY = ("POST", "PUT", "PATCH")
# Query and form parameters that are common injection points.
PARAMETER_NAMES = (
    "q",
    "search",
    "name",
    "input",
    "value",
    "data",
    "text",
    "comment",
    "message",
    "title",
    "content",
    "body",
    "redirect",
    "url",
    "ref",
    "src",
    "href",
    "page",
    "next",
    "return",
)
# Sampling weight of each injection context, out of 20.
CONTEXT_WEIGHTS = {"raw": 11, "qs": 3, "form": 3, "path": 3}


def _inspected_body() -> Column:
    return when(col("method").isin(*METHODS_WITH_BODY), col("body"))


def request_payload() -> Column:
    """Return the request's ``query``, plus its ``body`` if ``method`` supports one. Never null."""
    return strip(
        concat(
            null_to_empty("query"),
            lit(" "),
            null_to_empty(decode_utf8(_inspected_body())),
        )
    )


def has_invalid_utf8_body() -> Column:
    """Return true if the request method supports a body and the body is not valid UTF-8."""
    return coalesce(~is_utf8(_inspected_body()), lit(False))


def sample_context(draw: Draw) -> Column:
    """Sample a payload's injection context according to ``CONTEXT_WEIGHTS``."""
    weighted_contexts = [
        context for context, weight in CONTEXT_WEIGHTS.items() for _ in range(weight)
    ]
    return draw.next("context").one_of(weighted_contexts)


def embed_in_context(text: Column, context: Column, draw: Draw) -> Column:
    """Embed the text verbatim in a synthetic query string, form or path; 'raw' returns it as is."""
    parameters = concat(
        draw.next("carrier").one_of(PARAMETER_NAMES),
        lit("="),
        text,
        lit("&"),
        draw.next("neighbour").one_of(PARAMETER_NAMES),
        lit("="),
        draw.next("value").between(1, 9999).cast("string"),
    )
    path_segment = draw.next("folder").characters(TOKEN_ALPHABET, 5)
    return (
        when(context == "qs", concat(lit("?"), parameters))
        .when(context == "form", concat(parameters, lit("&action=submit")))
        .when(context == "path", concat(lit("/app/"), path_segment, lit("/"), text))
        .otherwise(text)
    )
