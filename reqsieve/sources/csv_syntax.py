"""Regular expressions for parsing third-party CSV files.

All quantifiers are possessive, so matching takes linear time and needs no backtracking stack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    decode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    when,
)

UTF8, LATIN1 = "utf-8", "latin-1"
# The JVM's name for Latin-1, which maps each byte to one character.
BYTEWISE_ENCODING = "ISO-8859-1"

# A quote opens a quoted section only at the start of a field; text may follow the closing quote.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"[^,\r\n]*+"
_FIELD = f'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED_TEXT}'
_CLOSED_FIELD = f'(?:"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED_TEXT}'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'


def decode_content(content: Column, encoding: Column, is_file_start: Column) -> Column:
    """Decode bytes to text, removing any byte order mark at the start of a UTF-8 file."""
    utf8_text = content.cast("string")
    without_bom = when(
        is_file_start, regexp_replace(utf8_text, r"\A\x{FEFF}", "")
    ).otherwise(utf8_text)
    return when(encoding == UTF8, without_bom).otherwise(
        decode(content, BYTEWISE_ENCODING)
    )


def extract_records(text: Column) -> Column:
    """Extract all records without their line terminators, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def extract_first_record(text: Column) -> Column:
    """Return the first record, or null if there is none."""
    return regexp_substr(text, lit(_RECORD))


def second_record_offset(text: Column) -> Column:
    """Return the length of the leading record, including the line terminators after it."""
    return length(regexp_extract(text, rf"\A{_RECORD}[\r\n]*+", 0))


def has_closed_quotes(record: Column) -> Column:
    """Return false if the record ends inside a quoted field."""
    return record.rlike(_CLOSED_RECORD)


def extract_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes from a raw field and unescape doubled quotes."""
    quoted_text, suffix = (
        regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    ).otherwise(field)
