"""Payload normalisation: enough to compare texts, without erasing what marks an attack."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    btrim,
    ceil,
    coalesce,
    is_valid_utf8,
    length,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sequence,
    struct,
    try_url_decode,
    when,
)

MIN_PAYLOAD_LENGTH = 4

# Unicode's White_Space characters and the four information separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Invisible characters used to break up keywords: zero-width space, non-joiner and joiner,
# byte order mark, soft hyphen and word joiner.
ZERO_WIDTH = "\u200b\u200c\u200d\ufeff\u00ad\u2060"

# Character classes for regular expressions; Java's own \s, \w and \d only know ASCII.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
WORD = r"[\p{L}\p{N}_]"
NOT_WORD = r"[^\p{L}\p{N}_]"
DIGIT = r"\p{Nd}"
WORD_START = rf"(?:\A|{NOT_WORD})"
WORD_END = rf"(?!{WORD})"


def null_to_empty(text: Column | str) -> Column:
    """The text, with null read as the empty text."""
    return coalesce(text, lit(""))


def strip(text: Column | str) -> Column:
    """Remove Unicode white space from both ends."""
    return btrim(text, lit(WHITE_SPACE))


def is_long_enough(text: Column | str) -> Column:
    """True if the text has enough code points to be worth learning from."""
    return length(text) >= MIN_PAYLOAD_LENGTH


def percent_decode(text: Column) -> Column:
    """Undo one layer of form encoding; never raises.

    ``+`` becomes a space and runs of ``%XX`` are read as UTF-8, with one U+FFFD per maximal
    ill-formed subpart. A ``%`` that starts no escape stays.
    """
    # Java's decoder rejects a stray percent sign, and reports an encoded surrogate as one error
    # where Unicode counts one per byte. %FF is a byte that is always an error of its own.
    well_formed = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    return try_url_decode(regexp_replace(well_formed, "%[Ee][Dd](?=%[ABab])", "%FF"))


def remove_zero_width(text: Column) -> Column:
    """Remove the invisible characters in ``ZERO_WIDTH``."""
    return regexp_replace(text, f"[{ZERO_WIDTH}]", "")


def collapse_spaces(text: Column) -> Column:
    """Reduce each run of U+0020 to one. Tabs and line breaks stay: they are evasion signals."""
    return regexp_replace(text, "  +", " ")


def clean_text(text: Column) -> Column:
    """Decode once, remove invisible characters, collapse spaces and strip; null stays null."""
    is_ascii = length(text) == octet_length(text)
    is_plain = is_ascii & ~(
        text.contains("%") | text.contains("+") | text.contains("  ")
    )
    rewritten = collapse_spaces(remove_zero_width(percent_decode(text)))
    return strip(when(is_plain, text).otherwise(rewritten))


def clean_until_stable(text: Column) -> Column:
    """Clean repeatedly until nothing changes; gives ``struct<stable_text, rounds>``.

    The loop runs inside the row, without a job per pass. Only a text with an escape needs a second
    pass, and decoding an escape shortens it, so its length bounds the passes. Since a fold can't
    stop early, passes come in runs of 1, 2, 4, ... and a stable text skips whole runs.
    """

    def state(current: Column, changes: Column) -> Column:
        return struct(
            current.alias("text"),
            clean_text(current).alias("next"),
            changes.alias("changes"),
        )

    def unless_stable(now: Column, later: Column) -> Column:
        return when(now["text"] == now["next"], now).otherwise(later)

    def one_pass(now: Column, _: Column) -> Column:
        return unless_stable(now, state(now["next"], now["changes"] + 1))

    def one_run(now: Column, run_no: Column) -> Column:
        return unless_stable(
            now,
            aggregate(
                array_repeat(lit(0), F.pow(2, run_no).cast("int")), now, one_pass
            ),
        )

    def result(last: Column) -> Column:
        return struct(
            last["text"].alias("stable_text"), last["changes"].alias("rounds")
        )

    last_run = when(text.contains("%"), ceil(log2(length(text)))).otherwise(0)
    return aggregate(sequence(lit(0), last_run), state(text, lit(0)), one_run, result)


def is_utf8(data: Column) -> Column:
    """True if the bytes are well-formed UTF-8."""
    return is_valid_utf8(data.cast("string"))


def decode_utf8(data: Column) -> Column:
    """Read bytes as UTF-8, with one U+FFFD per maximal ill-formed subpart."""
    return make_valid_utf8(data.cast("string"))
