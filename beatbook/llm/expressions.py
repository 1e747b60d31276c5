"""Column expressions for the words and spans of a text. All of them run inside the JVM."""

import codecs
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    zip_with,
)

# Words are delimited either by ASCII whitespace or by any non-alphanumeric ASCII character.
# Java regex checks enumerated characters with one bitmap, but ranges one by one and far slower.
WHITESPACE_WORD_PATTERN = r"\S+"
ALPHANUMERIC_WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{c:02x}" for c in range(128) if not chr(c).isalnum())
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if used in a higher-order function."""
    return transform(array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from each leftmost non-overlapping match."""
    return regexp_extract_all(text, lit(pattern), group)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the leftmost non-overlapping matches of ``pattern``."""
    return regexp_count(text, lit(pattern)).cast("long")


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of an integer array, starting with 0 and ending with the total.

    Appending copies the array, so the sums are built in blocks of about sqrt(n) elements.
    """

    def extend(totals: Column, block: Column) -> Column:
        sums = aggregate(
            block,
            array(element_at(totals, -1)),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return concat(totals, F.slice(sums, 2, size(block)))

    def accumulate_blocks(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1
        return aggregate(
            sequence(lit(1), size(values) + 1, block_size),
            array(lit(0)),
            lambda acc, start: let(
                F.slice(values, start, block_size), lambda b: extend(acc, b)
            ),
        )

    return let(numbers, accumulate_blocks)


def match_spans(text: Column, pattern: str) -> Column:
    """Return each match's ``start`` and ``end`` in code points. Matches must not be empty."""
    matches = find_all(text, pattern)
    segment_lengths = zip_with(
        split(text, pattern),
        matches,
        lambda gap, match: array(length(gap), length(match)),
    )

    def build_spans(offsets: Column) -> Column:
        return transform(
            matches,
            lambda _, i: struct(
                offsets[2 * i + 1].alias("start"), offsets[2 * i + 2].alias("end")
            ),
        )

    return let(prefix_sums(flatten(segment_lengths)), build_spans)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Spans must be sorted and non-overlapping.

    The text is sliced as fixed-width UTF-32, so locating a code point does not require a scan.
    """

    def rewrite(utf32: Column, span_array: Column) -> Column:
        def slice_after(span: Column, end: Column) -> Column:
            start = coalesce(span["end"], lit(0))
            raw_bytes = substring(utf32, 4 * start + 1, 4 * (end - start))
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            return decode(concat(lit(codecs.BOM_UTF32_BE), raw_bytes), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            return concat(
                slice_after(get(span_array, i - 1), span.start), span.replacement
            )

        tail = slice_after(
            try_element_at(span_array, lit(-1)), shiftright(length(utf32), 2)
        )
        return concat(array_join(transform(span_array, build_segment), ""), tail)

    return let(
        encode(text, "UTF-32"), lambda utf32: let(spans, lambda s: rewrite(utf32, s))
    )
