"""Parse dates and times of day from strings, independently of time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    make_dt_interval,
    replace,
    substring_index,
    when,
)

from beatbook.functions import ColumnLike, as_column

# Nearly all timestamps are at midnight, so match that literal first as a fast path.
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{1,2}+/[0-9]{1,2}+/(?!0000)[0-9]{4} "
    r"(?:12:00:00 AM|(?:0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm])\z"
)
_HHMM_PATTERN = r"\A(?:(?:[01]?[0-9]|2[0-3])?[0-5])?[0-9]\z"


def parse_report_date(text: ColumnLike) -> Column:
    """Parse ``M/d/yyyy h:mm:ss AM`` to a date; return null for other formats and invalid dates.

    The format is validated with a regex because Spark's date patterns accept longer fields and
    signed years, and depend on the session's parser policy.
    """
    year = substring_index(substring_index(text, " ", 1), "/", -1)
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    parsed_date = concat_ws("-", year, month_and_day).try_cast("date")
    return when(as_column(text).rlike(_TIMESTAMP_PATTERN), parsed_date)


def minute_of_day(text: ColumnLike) -> Column:
    """Parse ``HHMM`` (leading zeros optional) to minutes since midnight, or null if invalid."""
    text = as_column(text)
    hhmm = text.try_cast("int")
    return when(text.rlike(_HHMM_PATTERN), (hhmm / 100).cast("int") * 60 + hhmm % 100)


def timestamp_at_minute(date: ColumnLike, minute: ColumnLike) -> Column:
    """Return the ``timestamp_ntz`` that is ``minute`` minutes after midnight on ``date``."""
    return as_column(date).cast("timestamp_ntz") + make_dt_interval(mins=minute)
