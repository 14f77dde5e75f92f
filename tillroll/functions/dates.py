"""Column expressions for dates and timezone-naive timestamps (``timestamp_ntz``).

``timestamp_diff``, ``date_trunc`` and ``date_format`` convert naive timestamps through the session
time zone, which shifts them around daylight saving transitions. These expressions avoid them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    ceil,
    concat,
    dayofyear,
    floor,
    get,
    lit,
    reverse,
    split,
    substring,
    trunc,
    when,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_SHORT_DATE_PATTERN = r"\A\d\d?/\d\d?/\d\d\z"


def parse_timestamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``; null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_short_date(text: Column) -> Column:
    """Parse a ``d/M/yy`` string as a date from 1970 to 2069; null if invalid."""
    century = when(substring(text, -2, 2) >= "70", "19").otherwise("20")
    ymd_text = concat(century, array_join(reverse(split(text, "/")), "-"))
    return when(text.rlike(_SHORT_DATE_PATTERN), ymd_text.try_cast("date"))


def weekday_name(weekday: Column) -> Column:
    """Return the English name of a weekday number (Monday is 0), space-padded to a fixed width."""
    width = max(map(len, WEEKDAYS))
    return get(lit([name.ljust(width) for name in WEEKDAYS]), weekday)


def week_block(day: Column) -> Column:
    """Return the week of the year (1 to 53), where week 1 is always 1 to 7 January."""
    return ceil(dayofyear(day) / 7).cast("int")


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or naive timestamp."""
    return trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month for a date or naive timestamp."""
    return trunc(timestamp.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional wall-clock minutes from ``start`` to ``end`` as a double."""
    return seconds_between(start, end).cast("double") / 60


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a naive timestamp to exact epoch seconds so that timestamps can be summed."""
    return seconds_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def time_bucket(timestamp: Column, minutes: int) -> Column:
    """Return the index of the ``minutes``-long tumbling window that contains ``timestamp``."""
    return floor(floor(to_epoch_seconds(timestamp)).cast("long") / (60 * minutes))
