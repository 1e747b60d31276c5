"""String cleaning, splitting and formatting."""

import functools
import operator
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    format_string,
    greatest,
    isnull,
    length,
    lit,
    lpad,
    nullif,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    upper,
    when,
)

from beatbook.functions import ColumnLike, as_column

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

# Escape sequences for characters that cannot appear in a single-quoted, single-line string.
_ESCAPES = {"'": r"\'", "\n": r"\n", "\r": r"\r"}


def strip_whitespace(text: ColumnLike) -> Column:
    """Strip surrounding ASCII whitespace. Spark's ``trim`` would leave tabs and line breaks."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def is_blank(text: ColumnLike) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return isnull(text) | ~as_column(text).rlike(r"\S")


def zero_pad(text: ColumnLike, width: int = 5) -> Column:
    """Left-pad with zeros to ``width``. Unlike ``lpad``, this never truncates."""
    return lpad(text, greatest(length(text), lit(width)), "0")


def split_once(text: ColumnLike, separator: str = " ") -> Column:
    """Split on the first separator, returning a single-element array if there is none."""
    return split(text, re.escape(separator), 2)


def split_tokens(text: ColumnLike, separator: str = " ") -> Column:
    """Split into non-empty tokens, preserving order. Null input returns an empty array."""
    return array_remove(split(coalesce(text, lit("")), re.escape(separator)), "")


def normalize_address(address: ColumnLike) -> Column:
    """Trim and uppercase an address and collapse its whitespace; return null if blank."""
    address = as_column(address)
    # Few addresses have irregular whitespace, and checking for it is far cheaper than replacing.
    whitespace_checks = (
        address.contains(ws) for ws in ("  ", *ASCII_WHITE_SPACE.strip(" "))
    )
    collapsed = regexp_replace(address, r"\s+", " ")
    cleaned = when(
        functools.reduce(operator.or_, whitespace_checks), collapsed
    ).otherwise(address)
    return nullif(upper(trim(cleaned)), lit(""))


def format_row(template: str, *columns: ColumnLike) -> Column:
    """Format columns with a ``printf`` template, using a decimal point regardless of locale."""
    return format_string(template, *columns)


def escape_quoted(text: ColumnLike) -> Column:
    """Backslash-escape text for use in a single-quoted, single-line string."""
    escaped = replace(text, lit("\\"), lit("\\\\"))
    for char, escape in _ESCAPES.items():
        escaped = replace(escaped, lit(char), lit(escape))
    return escaped


def unescape_quoted(text: ColumnLike) -> Column:
    """Undo :func:`escape_quoted`."""

    def unescape(segment: Column) -> Column:
        for char, escape in _ESCAPES.items():
            segment = replace(segment, lit(escape), lit(char))
        return segment

    return array_join(transform(split(text, re.escape("\\\\")), unescape), "\\")
