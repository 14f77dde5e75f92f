"""Parse free-text feed columns: missing values, delimited ID lists and measurements with units."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    lit,
    nullif,
    regexp_replace,
    size,
    split,
    when,
)

# The null sentinel and list delimiter used by the feeds.
NULL_TEXT = "null"
LIST_SEPARATOR = ", "

MEASURE_TYPE = "decimal(12,3)"


def is_missing(text: Column) -> Column:
    """Return true for null, ``''`` or exactly ``'null'``. The result is never null."""
    return text.isNull() | text.isin("", NULL_TEXT)


def split_list(text: Column) -> Column:
    """Split a delimited string into its unmodified items, in order; empty if it is missing."""
    # Most lists have a single item, so skip the regex split for those.
    return (
        when(is_missing(text), array().cast("array<string>"))
        .when(text.contains(LIST_SEPARATOR), split(text, LIST_SEPARATOR))
        .otherwise(array(text))
    )


def join_list(items: Column) -> Column:
    """Join an array into a delimited string, or return null if it is empty."""
    return when(size(items) > 0, array_join(items, LIST_SEPARATOR))


def parse_measure(text: Column) -> Column:
    """Parse a measurement such as ``'6.2 km'`` by stripping everything except digits and dots.

    Return null if there are no digits, there are multiple dots or the value overflows.
    """
    digits = regexp_replace(text, "[^0-9.]+", "")
    # Failed casts throw internally, which is slow, so map the common no-digits case to null first.
    return nullif(digits, lit("")).try_cast(MEASURE_TYPE)
