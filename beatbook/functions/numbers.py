"""Numeric parsing, division and rounding."""

import math
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    lit,
    nullif,
    translate,
    try_divide,
    when,
)

from beatbook.functions import ColumnLike, as_column

Rounding = Literal["half_up", "half_even"]

# A failed cast throws a costly exception internally, so these patterns reject nearly all invalid
# strings before the cast.
_INTEGER_PATTERN = r"\A\s*+[+-]?+0*[0-9]{1,10}+\s*+\z"
_NUMBER_PATTERN = r"\A\s*+[+-]?+[0-9.]++(?:[eE][+-]?+[0-9]++)?+\s*+\z"
_ROUNDING_FUNCTIONS = {"half_up": F.round, "half_even": bround}


def to_integer(text: ColumnLike) -> Column:
    """Parse a signed 32-bit integer, ignoring surrounding whitespace. ``24.9`` returns null."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def to_number(text: ColumnLike) -> Column:
    """Parse a finite decimal string to a double, ignoring surrounding whitespace; null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1f`` and hexadecimal strings.
    """
    text = as_column(text)
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def parse_currency(text: ColumnLike) -> Column:
    """Parse an amount such as ``$47,425`` to a double. ``---`` and ``$250,000+`` return null."""
    return to_number(translate(text, "$,", ""))


def round_to(value: ColumnLike, scale: int = 6, mode: Rounding = "half_up") -> Column:
    """Round to ``scale`` decimal places using half-up (away from zero) or half-even rounding."""
    if mode not in _ROUNDING_FUNCTIONS:
        raise ValueError(
            f"mode must be one of {sorted(_ROUNDING_FUNCTIONS)}, not {mode!r}"
        )
    return _ROUNDING_FUNCTIONS[mode](value, scale)


def ratio(
    numerator: ColumnLike,
    denominator: ColumnLike,
    scale: int = 6,
    mode: Rounding = "half_up",
) -> Column:
    """Return the rounded quotient, or null if the denominator is zero."""
    return round_to(try_divide(numerator, denominator), scale, mode)


def percentage(
    count: ColumnLike, total: ColumnLike, scale: int = 6, mode: Rounding = "half_up"
) -> Column:
    """Compute ``100 * count / total`` for two counts, rounding the exact quotient only once.

    As a double, 23 / 2560 falls just below its rounding midpoint, and decimal division would cause
    double rounding. Instead, integer division truncates the quotient after one guard digit, and a
    sticky digit records any non-zero remainder, which is enough to round correctly.
    """
    scaled = as_column(count).cast("decimal(19,0)") * 10 ** (scale + 3)
    divisor = nullif(total, lit(0))
    digits = call_function("div", scaled, divisor) * 10 + (scaled % divisor != 0).cast(
        "int"
    )
    return round_to(digits, -2, mode) / 10.0 ** (scale + 2)
