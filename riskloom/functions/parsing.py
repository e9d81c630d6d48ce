"""Strict parsing of text lines and numbers.

Spark's CSV parser and casts are permissive: they repair stray quotes, trim whitespace and parse
``1d`` as a number. Validation must detect these errors, so the accepted formats are defined
explicitly here. Possessive quantifiers keep matching linear and prevent stack overflows on lines of
any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from riskloom.functions.columns import column

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# RFC 4180: a field is either quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD = rf"\A(?>{_FIELD})(?:,(?>{_FIELD}))*+\z"


def parse_long(text: Column | str) -> Column:
    """Parse an optionally signed 64-bit integer, returning NULL if invalid or out of range."""
    text = column(text)
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_double(text: Column | str) -> Column:
    """Parse a decimal number with an optional exponent, returning NULL if invalid."""
    text = column(text)
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_csv_fields(line: Column | str) -> Column:
    """Split a single-line CSV record into unquoted fields, returning NULL on malformed quoting."""
    line = column(line)
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
