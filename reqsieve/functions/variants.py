"""Generate obfuscated attack payloads to augment training data with filter evasion techniques."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    upper,
    when,
)

from reqsieve.functions.labels import SQLI, XSS
from reqsieve.functions.text import DIGIT

# Captures the text before the next script element that only calls alert(<digits>), and those digits. Other
# script tags are consumed whole; searching inside them would take quadratic time on unclosed tags.
_NEXT_ALERT_SCRIPT = (
    rf"(?i)\G((?:[^<]++|<(?!script)|<script[^>]*+(?!>alert\({DIGIT}++\)</script>))*+)"
    rf"<script[^>]*+>alert\(({DIGIT}++)\)</script>"
)


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def generate_sqli_variants(text: Column) -> Column:
    """Return eight obfuscated variants of an SQL injection payload. The variant number is the index + 1."""
    return array(
        upper(text),
        lower(text),
        _replace(text, " ", "/**/"),
        _replace(text, " ", "\t"),
        _replace(_replace(text, "'", "%27"), " ", "%20"),
        _replace(text, "'", "%2527"),
        concat(text, lit(" -- -")),
        concat(text, lit(" #")),
    )


def generate_xss_variants(text: Column) -> Column:
    """Return six obfuscated variants of an XSS payload. The variant number is the index + 1."""
    return array(
        regexp_replace(text, "<(?i)script", "<SCRIPT"),
        regexp_replace(text, "<(?i)script", "<scr\x00ipt"),
        _replace(text, "alert", r"al\u0065rt"),
        regexp_replace(text, _NEXT_ALERT_SCRIPT, "$1<img src=x onerror=alert($2)>"),
        regexp_replace(text, "(?i)javascript:", "JaVaScRiPt:"),
        regexp_replace(text, "<(?i:script|img|svg|body)", '<div id="x">$0'),
    )


def generate_variants(text: Column, label: Column) -> Column:
    """Return the variants for the label's attack type, or null if benign. Some may equal the original text."""
    return when(label == SQLI, generate_sqli_variants(text)).when(
        label == XSS, generate_xss_variants(text)
    )
